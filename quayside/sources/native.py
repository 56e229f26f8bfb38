"""Native Spark file scans. Paths are escaped because Hadoop globbing fails on some file names."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.paths import matches_glob, parent_folder
from quayside.functions.text import decode_utf8
from quayside.sources.listing import split_pattern

_SKIPPED_FILES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "millis": pa.int64()}
)


def scan_paths(spark: SparkSession, file_format: str, *paths: str) -> DataFrame:
    """Scan `paths` recursively and add each row's `file_path`.

    Empty files and names starting with `_` or `.` are skipped.
    """
    reader = spark.read.format(file_format).option("recursiveFileLookup", True)
    scan = reader.load([*map(storage.literal, paths)])

    # Spark's URI is percent-encoded, except for plus signs, and may omit an empty authority.
    # This is evaluated per row, so URIs that need no normalization take a fast path.
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    uri = F.when(uri.contains("%"), decoded_uri).otherwise(uri)
    qualified_uri = F.overlay(uri, F.lit("://"), F.instr(uri, ":"), 1)
    uri = F.when(uri.contains("://"), uri).otherwise(qualified_uri)
    return scan.withColumn("file_path", uri)


def _as_files(
    df: DataFrame, size: Column, modified_at: Column, content: Column
) -> DataFrame:
    return df.select(
        "file_path",
        parent_folder(F.col("file_path")).alias("folder"),
        size.alias("size_bytes"),
        modified_at.alias("modified_at"),
        content.alias("raw_bytes"),
    )


def scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a fully qualified pattern into `raw_bytes`, without decompressing.

    Used for stores that only Hadoop supports. The store's listing is checked for files that the
    scan skips: empty files are added to the result, while non-empty hidden files cannot be read
    and raise `OSError`. A pattern with no matches raises `FileNotFoundError`.
    """
    base_uri, _ = split_pattern(pattern)
    store = storage.Store(spark, pattern)
    matches_pattern = matches_glob(F.col("file_path"), pattern)
    if not store.exists(base_uri):
        raise FileNotFoundError(f"Nothing matches {pattern}")
    entries = [
        dict(zip(_SKIPPED_FILES_SCHEMA.names, entry))
        for entry in store.empty_or_hidden_files(base_uri)
    ]
    skipped_files = spark.createDataFrame(
        pa.Table.from_pylist(entries, _SKIPPED_FILES_SCHEMA)
    ).filter(matches_pattern)
    if hidden_file := skipped_files.filter(F.col("size_bytes") > 0).first():
        raise OSError(
            f"Hidden files cannot be read from this store: {hidden_file.file_path}"
        )
    scan = scan_paths(spark, "binaryFile", base_uri).filter(matches_pattern)
    files = _as_files(
        scan, *map(F.col, ("length", "modificationTime", "content"))
    ).unionByName(
        _as_files(
            skipped_files, F.col("size_bytes"), F.timestamp_millis("millis"), F.lit(b"")
        )
    )
    if files.isEmpty():
        raise FileNotFoundError(f"Nothing matches {pattern}")
    return files


def scan_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read `file_path` and `line_text` from the uncompressed files at or under `paths`."""
    scan = scan_paths(spark, "text", *paths)
    return scan.select("file_path", decode_utf8(F.col("value")).alias("line_text"))
