"""Convert files to documents, lines and words, and compute per-file metrics, without shuffling."""

from __future__ import annotations

import codecs
import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions.text import (
    BYTE_ORDER_MARK,
    count_occurrences,
    decode_utf8,
    split_lines,
    split_words,
    utf16_length,
)
from quayside.operators.compression import (
    READ_ERRORS,
    Compression,
    flat_map_files,
    open_raw_bytes,
    iter_decompressed_chunks,
)
from quayside.operators.rejects import UNREADABLE

log = logging.getLogger(__name__)


def _unreadable_if_null(column: str) -> Column:
    return F.when(F.col(column).isNull(), UNREADABLE)


def _coalesce_null_array(array_col: Column) -> Column:
    return F.coalesce(array_col, F.array(F.lit(None).cast("string")))


def to_documents(files: DataFrame) -> DataFrame:
    """Replace `raw_bytes` with the decoded `raw_text`."""
    return files.withColumn("raw_text", decode_utf8(F.col("raw_bytes"))).drop(
        "raw_bytes"
    )


def number_lines(
    df: DataFrame, lines: Column, line_offset: Column | int = 0
) -> DataFrame:
    """Explode `lines` into `line_text` and `line_no`, numbering from `line_offset + 1`.

    A null array produces one null line, so unreadable files are not silently dropped.
    """
    numbered = df.select(
        "*", F.posexplode(_coalesce_null_array(lines)).alias("line_no", "line_text")
    )
    return numbered.withColumn(
        "line_no", F.col("line_no").cast("long") + line_offset + 1
    )


def to_lines(documents: DataFrame) -> DataFrame:
    """Explode `raw_text` into one row per `line_text`, with a 1-based `line_no`."""
    return number_lines(documents, split_lines(F.col("raw_text"))).drop("raw_text")


def to_words(documents: DataFrame) -> DataFrame:
    """Tokenize documents into one row per `word`, plus one rejected row per unreadable file."""
    words = documents.withColumn(
        "word", F.explode(_coalesce_null_array(split_words(F.col("raw_text"))))
    )
    return words.drop("raw_text").withColumn("problem", _unreadable_if_null("word"))


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines. Whitespace-only lines are retained."""
    return lines.filter(~F.col("line_text").eqNullSafe(""))


def flag_unreadable(files: DataFrame, content_col: str = "raw_bytes") -> DataFrame:
    """Add a `problem` column that marks rows with a null `content_col` as unreadable."""
    return files.withColumn("problem", _unreadable_if_null(content_col))


def measure_files(files: DataFrame) -> DataFrame:
    """Compute each file's length in bytes and UTF-16 code units. Unreadable files are rejected."""
    raw = F.col("raw_bytes")
    return flag_unreadable(files).select(
        "file_path",
        F.octet_length(raw).cast("long").alias("n_bytes"),
        utf16_length(decode_utf8(raw)).alias("n_chars"),
        "problem",
    )


def _measure_compressed_file(
    path: str, codec: str, raw: bytes | None
) -> Iterator[tuple]:
    n_bytes = 0

    def iter_counted_chunks() -> Iterator[bytes]:
        nonlocal n_bytes
        for chunk in iter_decompressed_chunks(open_raw_bytes(raw), codec):
            n_bytes += len(chunk)
            yield chunk

    try:
        decoded_chunks = codecs.iterdecode(
            iter_counted_chunks(), "utf-8", errors="replace"
        )
        n_chars = sum(len(text.encode("utf-16-be")) // 2 for text in decoded_chunks)
    except READ_ERRORS as error:
        log.warning("Cannot read %s: %s", path, error)
        yield None, None, UNREADABLE
    else:
        yield n_bytes, n_chars, None


def measure_compressed_files(
    files: DataFrame, compression: Compression = "auto"
) -> DataFrame:
    """Like `measure_files`, but for decompressed content, which is streamed to handle any size."""
    metrics_schema = DataType.fromDDL("n_bytes BIGINT, n_chars BIGINT, problem STRING")
    file_contents = files.select("file_path", "raw_bytes")
    return flat_map_files(
        file_contents, compression, _measure_compressed_file, metrics_schema
    ).drop("codec")


def compute_file_statistics(files: DataFrame) -> DataFrame:
    """Compute byte, character, word and line counts and maximum line length per readable file."""
    text = F.col("raw_text")
    readable = files.filter(F.col("raw_bytes").isNotNull())
    with_size = readable.withColumn("n_bytes", F.octet_length("raw_bytes").cast("long"))
    max_line_length = F.array_max(F.transform("lines", utf16_length))
    return (
        to_documents(with_size)
        .withColumn("lines", split_lines(text))
        .select(
            "file_path",
            "n_bytes",
            utf16_length(text).alias("n_chars"),
            F.size(split_words(text)).cast("long").alias("n_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(max_line_length, F.lit(0)).alias("longest_line"),
        )
    )


def audit_encoding(files: DataFrame) -> DataFrame:
    """Report what reading each readable file as UTF-8 lines alters: invalid bytes, BOM, newlines."""
    raw, text = F.col("raw_bytes"), F.col("raw_text")
    readable = files.filter(raw.isNotNull())
    return (
        to_documents(
            readable.withColumn("valid_utf8", F.is_valid_utf8(raw.cast("string")))
        )
        .withColumn("n_crlf", count_occurrences(text, "\r\n"))
        .select(
            "file_path",
            "valid_utf8",
            text.startswith(BYTE_ORDER_MARK).alias("has_bom"),
            "n_crlf",
            (count_occurrences(text, "\n") - F.col("n_crlf")).alias("n_lf"),
            (count_occurrences(text, "\r") - F.col("n_crlf")).alias("n_cr"),
            (text.endswith("\n") | text.endswith("\r")).alias("last_line_ended"),
        )
    )
