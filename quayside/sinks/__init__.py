"""Data sinks. No sink overwrites or deletes the output of a previous run."""
