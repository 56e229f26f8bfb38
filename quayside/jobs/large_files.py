"""Jobs for files that are too large for a single task and are read as byte ranges.

The conversion jobs already handle files of any size, so they have no variant here. An unreadable
file fails these jobs, except for `scan_xml`, which counts it in `n_damaged` by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.layouts import PERSON_XML, XmlLayout
from quayside.operators import xml_blocks
from quayside.operators.compression import Compression
from quayside.operators.rejects import accepted, fail_on_reject
from quayside.operators.text import flag_unreadable
from quayside.operators.xml_audits import compute_control_totals
from quayside.sinks.text import as_lines, write_lines
from quayside.sources.files import Source, read_blocks, read_lengths, read_lines
from quayside.sources.shards import read_text_shards
from quayside.workspace import checkpoint


def count_characters(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
) -> DataFrame:
    """Count UTF-16 code units in files of any size, and write one `path,length` line per file.

    Returns each `file_path` with its `n_bytes` and `n_chars`.
    """
    storage.require_unused(spark, output)
    lengths = checkpoint(
        accepted(fail_on_reject(read_lengths(spark, source, compression)))
    )
    write_lines(as_lines(lengths, ",", "file_path", "n_chars"), output)
    return lengths


def copy_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
) -> DataFrame:
    """Copy files of any size into independently readable shards of complete LF-terminated lines."""
    lines = flag_unreadable(read_lines(spark, source, compression), "line_text")
    write_lines(fail_on_reject(lines), output)
    return read_text_shards(spark, output)


def scan_xml(
    spark: SparkSession,
    source: Source,
    *,
    layout: XmlLayout = PERSON_XML,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Parse XML exports of any size and return one row of control totals without writing output."""
    parsed = xml_blocks.parse_pieces(read_blocks(spark, source, compression), layout)
    totals = compute_control_totals(
        fail_on_reject(parsed) if strict else parsed, layout
    )
    return totals.drop("n_files").withColumnRenamed("n_unsound", "n_damaged")
