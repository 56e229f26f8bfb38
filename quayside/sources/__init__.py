"""Data sources: files matching a pattern, tables of archived files, and previous job output."""
