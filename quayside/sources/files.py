"""Read sources as whole files, lines or blocks.

A `Source` is either a glob pattern (a path or storage URI) or a DataFrame. The DataFrame can be a
file listing with `file_path`, `size_bytes` and `modified_at`, or already contain the file content
in one of the schemas described in `quayside.operators`. Jobs accept any of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import blocks, text
from quayside.operators.compression import Compression, resolve_codec, decompress
from quayside.sources.fetch import (
    BLOCK_BYTES,
    fetch_blocks,
    fetch_files,
    fetch_lines,
    refresh_file_sizes,
)
from quayside.sources.listing import list_files, qualify_pattern
from quayside.sources.native import scan_files, scan_lines
from quayside.sources.stores import ArrowStores

Source = str | DataFrame

# Spark's native scan keeps its file index on the driver, so only the largest files are sent to it.
MAX_SCANNED_FILES = 100_000

# File names that Spark skips, cannot represent as a path, or maps to one of its own codecs.
_SPARK_UNSUPPORTED_NAME_REGEX = (
    r"(?is)/[_.][^/]*\z|\._COPYING_|://[^/]*/.*:|\.(gzip|lz4|snappy|zstd?)\z"
)
# URIs that Spark would normalize to a different string.
_NON_CANONICAL_URI_REGEX = r"\A(?![a-z][a-z0-9+.-]*://)|\Afile://[^/]|://.*//|/\.\.?/"


def _is_uncompressed(compression: Compression) -> Column:
    return resolve_codec(F.col("file_path"), compression) == "none"


def is_listing(files: DataFrame) -> bool:
    """Return whether `files` is a listing with no content columns."""
    return not {"raw_bytes", "raw_text", "line_text"}.intersection(files.columns)


def needs_read_or_decompression(files: DataFrame, compression: Compression) -> bool:
    """Return whether `files` need reading or decompressing, and so may not fit in one row each."""
    if "raw_bytes" in files.columns and "raw_text" not in files.columns:
        return compression != "none"
    return is_listing(files)


def find_files(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve a source to a DataFrame that can be filtered before any file is opened.

    A pattern resolves to a listing, or to a native Spark scan if only Hadoop supports the store.
    """
    if isinstance(source, DataFrame):
        return source
    pattern = qualify_pattern(spark, source)
    discover_files = (
        list_files if ArrowStores.of(spark).reaches(pattern) else scan_files
    )
    return discover_files(spark, pattern)


def read_files(
    spark: SparkSession, source: Source, compression: Compression = "auto"
) -> DataFrame:
    """Return one row per file with decompressed `raw_bytes`, null if unreadable or too large."""
    files = find_files(spark, source)
    if is_listing(files):
        return fetch_files(files, compression)
    return decompress(files, compression).drop("codec")


def read_documents(
    spark: SparkSession, source: Source, compression: Compression = "auto"
) -> DataFrame:
    """Return one row per file with its decoded `raw_text`."""
    files = find_files(spark, source)
    if "raw_text" in files.columns:
        return files
    return text.to_documents(read_files(spark, files, compression))


def read_blocks(
    spark: SparkSession,
    source: Source,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read files of any size as numbered `raw_bytes` blocks, with a null block if unreadable."""
    files = find_files(spark, source)
    if "block_no" in files.columns:
        return files
    if is_listing(files) or compression != "none":
        return fetch_blocks(files, compression, block_bytes).drop("n_before")
    return files.select(
        "file_path", F.lit(0).cast("long").alias("block_no"), "raw_bytes"
    )


def read_lengths(
    spark: SparkSession,
    source: Source,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute `n_bytes` and `n_chars` for files of any size in one pass, or report a `problem`."""
    files = find_files(spark, source)
    if "block_no" in files.columns:
        return blocks.measure_files(files).withColumn(
            "problem", F.lit(None).cast("string")
        )
    if not is_listing(files):
        if compression == "none":
            return text.measure_files(files)
        return text.measure_compressed_files(files, compression)
    fetch_options = {"boundary": blocks.CHARACTER_BOUNDARY, "check_first": False}
    block_lengths = text.measure_files(
        fetch_blocks(files, compression, block_bytes, **fetch_options)
    )
    problem = F.max("problem")
    totals = (
        F.when(problem.isNull(), F.sum(name)).alias(name)
        for name in ("n_bytes", "n_chars")
    )
    return block_lengths.groupBy("file_path").agg(*totals, problem.alias("problem"))


def _scan_lines_with_fallback(
    listing: DataFrame, compression: Compression, block_bytes: int
) -> DataFrame:
    """Read lines with Spark's text scan where it is reliable, falling back to `fetch_lines`."""
    files = refresh_file_sizes(listing)
    path = F.col("file_path")
    size = F.col("size_bytes")
    is_scannable = (
        _is_uncompressed(compression)
        & _is_uncompressed("auto")
        & ~path.rlike(_SPARK_UNSUPPORTED_NAME_REGEX)
    )
    is_scannable &= size.isNotNull() & ~path.rlike(_NON_CANONICAL_URI_REGEX)
    # The native scan deduplicates paths, so files listed more than once use the fallback.
    files = files.withColumn("n_listed", F.count("*").over(Window.partitionBy(path)))
    is_scannable &= F.col("n_listed") == 1
    files_by_size = (
        files.filter(is_scannable).select(size, path).orderBy(size.desc(), path)
    )
    files_to_scan = files_by_size.take(MAX_SCANNED_FILES)
    if not files_to_scan:
        return fetch_lines(files, compression, block_bytes).drop("line_no")
    scanned_lines = scan_lines(
        listing.sparkSession, *(file.file_path for file in files_to_scan)
    )
    cutoff_size, cutoff_path = files_to_scan[-1]
    is_past_cutoff = (size < cutoff_size) | (size == cutoff_size) & (path > cutoff_path)
    fallback_files = files.filter(~is_scannable | is_past_cutoff)
    if fallback_files.isEmpty():
        return scanned_lines
    return scanned_lines.unionByName(
        fetch_lines(fallback_files, compression, block_bytes).drop("line_no")
    )


def read_lines(
    spark: SparkSession,
    source: Source,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read files of any size as `file_path` and `line_text`, with a null line if unreadable.

    Uncompressed files from a pattern or listing use Spark's native text scan after a check that
    they can be opened. A read error during that scan fails the job once retries are exhausted.
    """
    files = find_files(spark, source)
    if "line_text" in files.columns:
        return files
    if "block_no" in files.columns:
        return blocks.to_lines(files)
    if is_listing(files) and compression != "gzip":
        return _scan_lines_with_fallback(files, compression, block_bytes)
    return read_numbered_lines(spark, files, compression, block_bytes).drop("line_no")


def read_numbered_lines(
    spark: SparkSession,
    source: Source,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read lines like `read_lines`, including each line's `line_no`."""
    files = find_files(spark, source)
    if "line_no" in files.columns:
        return files
    if "block_no" in files.columns:
        return blocks.to_numbered_lines(files)
    if needs_read_or_decompression(files, compression):
        return fetch_lines(files, compression, block_bytes)
    return text.to_lines(
        read_documents(spark, files, compression).select("file_path", "raw_text")
    )
