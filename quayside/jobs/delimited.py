"""Jobs that convert delimited text to Avro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.layouts import LINE_RECORD_NAME, PERSON_LINES, AvroLayout, DelimitedLayout
from quayside.operators.compression import Compression
from quayside.operators.delimited import (
    prefilter_suspect_lines,
    validate_files,
    parse_lines,
    exclude_files,
)
from quayside.operators.rejects import UNREADABLE, accepted, select_rejects
from quayside.sinks.avro import write_avro
from quayside.sinks.quarantine import read_latest_rejects, quarantine_rejects, screened
from quayside.sources.files import Source, read_lines, read_numbered_lines
from quayside.sources.shards import read_avro
from quayside.workspace import checkpoint


def csv_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: DelimitedLayout = PERSON_LINES,
    record_name: str = LINE_RECORD_NAME,
    compression: Compression = "auto",
    strict: bool = False,
    one_pass: bool = False,
) -> DataFrame:
    """Convert delimited lines to Avro records, skipping empty lines.

    Uncompressed text is cheap to rescan, so a separate pass validates the few suspect lines and
    quarantines the rejects, keeping all data in the JVM. Set `one_pass` when the input is
    expensive to read, as with compressed archives.
    """
    avro_layout = AvroLayout(layout.schema, record_name)
    lines = read_lines(spark, source, compression)
    suspect_rows = (
        None
        if one_pass
        else parse_lines(prefilter_suspect_lines(lines, layout), layout)
    )
    with screened(
        parse_lines(lines, layout), output, strict=strict, suspects=suspect_rows
    ) as records:
        write_avro(records, output, avro_layout)
    return read_avro(spark, output, layout=avro_layout)


def archives_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: DelimitedLayout = PERSON_LINES,
    record_name: str = LINE_RECORD_NAME,
    compression: Compression = "gzip",
) -> DataFrame:
    """Convert gzipped delimited exports of any size to Avro, regardless of file name.

    Each archive is decompressed in constant memory and fully verified before its data is published.
    Returns the written records, plus one row with the `rejected_path` of each corrupt archive.
    """
    options = {"layout": layout, "record_name": record_name, "compression": compression}
    records = csv_to_avro(spark, source, output, **options, one_pass=True)
    corrupt_files = read_latest_rejects(spark, output).filter(
        F.col("problem") == UNREADABLE
    )
    rejected_paths = corrupt_files.select(F.col("file_path").alias("rejected_path"))
    return records.unionByName(rejected_paths, allowMissingColumns=True)


def clean_files_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: DelimitedLayout = PERSON_LINES,
    record_name: str = LINE_RECORD_NAME,
    compression: Compression = "auto",
) -> DataFrame:
    """Convert delimited files to Avro, rejecting an entire file if any of its lines is invalid.

    Returns one row per `file_path` with its `accepted` flag, `n_written` record count, and the
    number and text of its first invalid line. That line is quarantined for each rejected file.
    """
    storage.require_unused(spark, output)
    lines = read_numbered_lines(spark, source, compression)
    validation_results = checkpoint(validate_files(lines, layout))
    quarantine_rejects(validation_results, output)

    valid_lines = exclude_files(
        lines, select_rejects(validation_results).select("file_path")
    )
    records = accepted(parse_lines(valid_lines, layout))
    write_avro(records, output, AvroLayout(layout.schema, record_name))

    is_valid = F.col("problem").isNull()
    return validation_results.select(
        "file_path",
        is_valid.alias("accepted"),
        F.when(is_valid, F.col("n_valid")).otherwise(0).alias("n_written"),
        F.col("line_no").alias("bad_line_no"),
        F.col("rejected_text").alias("bad_line_text"),
    )
