"""Streaming jobs that process files as they arrive.

Each job writes a `BatchedOutput` and checkpoints to `<output>/_checkpoint`. When restarted with the
same output, it resumes from the checkpoint without data loss or duplicates. Watermarks are not
used, because late-arriving files must never be dropped.
"""
