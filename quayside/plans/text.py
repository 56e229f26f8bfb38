"""Queries over `text_files`, whose files are uncompressed regardless of their extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import utf16_length
from quayside.jobs import text as jobs
from quayside.operators import text
from quayside.operators.counting import estimate_frequent
from quayside.operators.rejects import accepted
from quayside.sinks.quarantine import quarantine_rejects
from quayside.sources.tables import read_file_table, read_table
from quayside.workspace import new_work_folder


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_file_table(spark, tables, "text_files")


def _load_readable_documents(spark: SparkSession, tables: str) -> DataFrame:
    return text.to_documents(
        _files(spark, tables).filter(F.col("raw_bytes").isNotNull())
    )


def file_char_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the characters of every readable file and write them as `path,length` lines."""
    output = new_work_folder(spark, "lengths")
    return jobs.count_characters(
        spark, _files(spark, tables), output, compression="none"
    )


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count words across all files and write them as `word,count` lines."""
    output = new_work_folder(spark, "words")
    return jobs.count_words(spark, _files(spark, tables), output, compression="none")


def scan_text(spark: SparkSession, tables: str) -> DataFrame:
    """Read every file in full and return the total file, byte and character counts."""
    return jobs.scan_text(spark, _files(spark, tables), compression="none")


def text_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the text of all files into shards in one folder, and read the lines back."""
    output = new_work_folder(spark, "copy")
    return jobs.copy_text(spark, _files(spark, tables), output, compression="none")


def read_whole_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's path and text. Unreadable files are logged and returned with null text."""
    files = read_table(spark, tables, "text_files")
    quarantine_rejects(text.flag_unreadable(files), new_work_folder(spark, "documents"))
    return text.to_documents(files).select(
        "file_path",
        F.col("raw_text").isNotNull().alias("readable"),
        F.col("raw_text").alias("file_text"),
    )


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return every line of every readable file with its source path."""
    return text.to_lines(_load_readable_documents(spark, tables)).drop("line_no")


def text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Return each readable file's length in both code points and UTF-16 code units."""
    return _load_readable_documents(spark, tables).select(
        "file_path",
        F.length("raw_text").cast("long").alias("n_code_points"),
        utf16_length(F.col("raw_text")).alias("n_chars"),
    )


def text_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute byte, character, word, line and longest-line statistics for each readable file."""
    return text.compute_file_statistics(_files(spark, tables))


def text_encoding_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit files for invalid bytes, byte-order marks and mixed line endings."""
    return text.audit_encoding(_files(spark, tables))


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of all words."""
    words = accepted(text.to_words(_load_readable_documents(spark, tables)))
    frequent_words = estimate_frequent(words, "word", min_share=0.001)
    return frequent_words.toDF("word", "approx_occurrences", "total_words")
