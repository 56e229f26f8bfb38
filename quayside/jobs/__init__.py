"""Batch jobs that read input files and publish output.

Unless a job documents otherwise:

* `source` is a glob pattern or a DataFrame of files, and `output` is a path or storage URI with
  no existing output;
* `compression` is `auto` (inferred from the extension), `gzip` (regardless of name) or `none`;
* rejected lines and files are written to `<output>_quarantine` with their path; with `strict`,
  the first reject fails the run and nothing is published;
* conversion jobs return their output, read back from storage.
"""
