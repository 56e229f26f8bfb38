"""Jobs that process text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.text import BYTE_ORDER_MARK, decode_utf8, format_line
from quayside.operators.compression import Compression
from quayside.operators.counting import count_values_with_rejects
from quayside.operators.rejects import group_with_rejects
from quayside.operators.text import flag_unreadable, to_words
from quayside.session import overridden
from quayside.sinks.quarantine import (
    diverting_rejects,
    new_run_folder,
    quarantine_rejects,
    screened,
)
from quayside.sinks.text import as_lines, write_lines, write_verbatim
from quayside.sources.fetch import fetch_blocks
from quayside.sources.files import (
    Source,
    find_files,
    needs_read_or_decompression,
    read_documents,
    read_files,
    read_lengths,
    read_lines,
)
from quayside.sources.shards import read_text_shards
from quayside.workspace import checkpoint, new_work_folder


def count_characters(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Write a `path,length` line for each file, with the length in UTF-16 code units.

    Returns the `file_path`, `n_chars` and output `line_text` of each readable file.
    """
    storage.require_unused(spark, output)
    file_lengths = checkpoint(read_lengths(spark, source, compression))
    with screened(
        file_lengths, output, strict=strict, suspects=file_lengths
    ) as readable_files:
        line = format_line(",", "file_path", "n_chars")
        char_counts = readable_files.select(
            "file_path", "n_chars", line.alias("line_text")
        )
        write_lines(char_counts, output)
    return char_counts


def count_words(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Write a `word,count` line for each distinct word (a sequence of Unicode letters).

    Returns each `word` with its `n_occurrences`. Words are case-sensitive and not normalized.
    """
    storage.require_unused(spark, output)
    if isinstance(source, str) or needs_read_or_decompression(source, compression):
        # Words never span lines, so read line by line to support files of any size.
        texts = read_lines(spark, source, compression).withColumnRenamed(
            "line_text", "raw_text"
        )
    else:
        texts = read_documents(spark, source, compression)
    raw_counts = checkpoint(
        count_values_with_rejects(to_words(texts), "word", name="n_occurrences")
    )
    with screened(raw_counts, output, strict=strict, suspects=raw_counts) as counts:
        write_lines(as_lines(counts, ",", "word", "n_occurrences"), output)
    return counts.select("word", "n_occurrences")


def scan_text(
    spark: SparkSession, source: Source, *, compression: Compression = "auto"
) -> DataFrame:
    """Read and decode every file, discard the text, and return a single row of totals.

    Unreadable files are counted and logged without failing the scan.
    """
    size_columns = ("n_bytes", "n_chars")
    file_lengths = read_lengths(spark, source, compression)
    subtotals = checkpoint(
        group_with_rejects(file_lengths).agg(
            F.count("*").alias("n_files"),
            *(F.sum(name).alias(name) for name in size_columns),
        )
    )
    quarantine_rejects(subtotals, new_work_folder(spark, "scan"))

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    n_unreadable = F.count("problem").alias("n_unreadable")
    return subtotals.agg(
        sum_or_zero("n_files"), n_unreadable, *map(sum_or_zero, size_columns)
    )


def _split_into_chunks(files: DataFrame, compression: Compression) -> DataFrame:
    """Split each file at line feeds into consecutive rows within a single task.

    The line feed at each split point is dropped here and restored by the sink.
    """
    blocks = fetch_blocks(files, compression, boundary=r"(?=\n)", divide=False)
    return blocks.withColumn(
        "raw_bytes", F.substr("raw_bytes", F.sign("block_no").cast("int") + 1)
    )


def copy_text(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
) -> DataFrame:
    """Copy each file's decoded text into shared shards, contiguously and followed by LF.

    Files may be of any size. Unreadable files are quarantined and copied as empty text. Leading
    byte-order marks are preserved in the shards but stripped from the returned lines.
    """
    storage.require_unused(spark, output)
    files = find_files(spark, source)
    if needs_read_or_decompression(files, compression):
        chunks = _split_into_chunks(files, compression)
    else:
        chunks = read_files(spark, files, compression)
    text = F.coalesce(decode_utf8(F.col("raw_bytes")), F.lit(""))
    with (
        diverting_rejects(flag_unreadable(chunks), new_run_folder(output)) as chunks,
        overridden(spark, {"spark.sql.files.maxRecordsPerFile": "0"}),
    ):
        write_verbatim(chunks.select(text), output)
    line_without_bom = F.ltrim("line_text", F.lit(BYTE_ORDER_MARK))
    return read_text_shards(spark, output).select(line_without_bom.alias("line_text"))
