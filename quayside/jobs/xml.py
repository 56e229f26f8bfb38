"""Jobs that process XML files.

Files may be of any size, and an invalid file is rejected in full. With `split`, validation is per
record instead of per file, so only the corrupt records are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import format_line
from quayside.layouts import (
    PERSON_XML,
    RECORD_XML,
    XML_RECORD_NAME,
    AvroLayout,
    XmlLayout,
)
from quayside.operators.compression import Compression
from quayside.operators.counting import count_values_with_rejects
from quayside.operators.rejects import accepted, fail_on_reject
from quayside.operators.xml_audits import compute_control_totals
from quayside.sinks.avro import write_avro
from quayside.sinks.quarantine import read_latest_rejects, quarantine_rejects, screened
from quayside.sinks.text import (
    as_lines,
    require_unused_prefix,
    write_lines,
    write_lines_with_prefix,
)
from quayside.sources.files import Source
from quayside.sources.records import read_parsed, read_records
from quayside.sources.shards import read_avro, read_text_shards
from quayside.workspace import checkpoint


def count_records(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = RECORD_XML,
    key: str = "name",
    compression: Compression = "auto",
    split: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Count records by `key` and write `value,count` shards named `<output>-00000-of-0000N`.

    Returns each value with its `n_records` and output `line_text`. Records missing the field
    form a single null group, which is written as `null`.
    """
    require_unused_prefix(spark, output)
    records = read_records(spark, source, layout.only(key), compression, split=split)
    if strict:
        records = fail_on_reject(records)
    raw_counts = checkpoint(count_values_with_rejects(records, key, name="n_records"))
    counts = accepted(raw_counts) if strict else quarantine_rejects(raw_counts, output)
    counts = counts.select(
        key, "n_records", format_line(",", key, "n_records").alias("line_text")
    )
    write_lines_with_prefix(counts, output)
    return counts


def scan_xml(
    spark: SparkSession,
    source: Source,
    *,
    layout: XmlLayout = PERSON_XML,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Parse every field of every record and return only a single row of control totals."""
    parsed = read_parsed(spark, source, layout, compression)
    return compute_control_totals(fail_on_reject(parsed) if strict else parsed, layout)


def xml_to_csv(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    separator: str = ";",
    compression: Compression = "auto",
    split: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Convert XML records to unquoted delimited lines.

    Missing strings are written as `null`, and separators and line breaks in values are not escaped.
    Use `xml_audits.audit_text_round_trip` to measure the resulting data loss.
    """
    parsed = read_records(spark, source, layout, compression, split=split)
    with screened(parsed, output, strict=strict) as records:
        write_lines(as_lines(records, separator, *layout.schema.names), output)
    return read_text_shards(spark, output)


def xml_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
    split: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Convert XML records to Avro records."""
    avro_layout = AvroLayout(layout.schema, record_name)
    parsed = read_records(spark, source, layout, compression, split=split)
    with screened(parsed, output, strict=strict) as records:
        write_avro(records, output, avro_layout)
    return read_avro(spark, output, layout=avro_layout)


def checked_xml_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
    strict: bool = False,
) -> DataFrame:
    """Convert each XML file to Avro in full or reject it, and report rejects in the result.

    Returns the written records, plus one row per invalid file with its `rejected_path` and
    `problem`.
    """
    options = {"layout": layout, "record_name": record_name, "compression": compression}
    records = xml_to_avro(spark, source, output, **options, strict=strict)
    null_string = F.lit(None).cast("string")
    records = records.withColumns(
        {"rejected_path": null_string, "problem": null_string}
    )
    if strict:
        return records
    rejects = read_latest_rejects(spark, output).withColumnRenamed(
        "file_path", "rejected_path"
    )
    return records.unionByName(rejects, allowMissingColumns=True)
