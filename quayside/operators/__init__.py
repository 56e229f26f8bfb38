"""DataFrame-to-DataFrame transformations. None of them publishes output.

The operators share these schemas:

* listings: `file_path` and `size_bytes`, without file content;
* files: `file_path` and `raw_bytes`, which is null for an unreadable file;
* documents: `file_path` and the decoded `raw_text`, which is null for an unreadable file;
* lines: `file_path` and `line_text`, where a single null line marks an unreadable file;
* blocks: `file_path`, `block_no` and `raw_bytes`, holding byte ranges of large files, where a
  null block marks an unreadable file;
* parsed rows: `file_path`, the layout's fields and `problem`, which is null unless the row
  represents a rejected line, record or file.
"""
