"""Queries over `file_blocks`, the byte ranges of files too large for one row or one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import large_files as jobs
from quayside.jobs.delimited import csv_to_avro
from quayside.jobs.xml import (
    checked_xml_to_avro,
    count_records,
    xml_to_avro,
    xml_to_csv,
)
from quayside.layouts import PERSON_XML
from quayside.operators.blocks import locate_bad_lines
from quayside.operators.partitioning import repartition_if_needed
from quayside.sources.tables import read_person_exports, read_table
from quayside.workspace import new_work_folder


def _blocks(spark: SparkSession, tables: str, suffix: str = "") -> DataFrame:
    blocks = repartition_if_needed(
        read_table(spark, tables, "file_blocks"), "file_path", "block_no"
    )
    return blocks.filter(F.col("file_path").endswith(suffix))


def large_file_char_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bytes and characters of every large file, and write `path,length` lines."""
    return jobs.count_characters(
        spark, _blocks(spark, tables), new_work_folder(spark, "lengths")
    )


def large_text_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the large delimited files into shards of whole lines, and read the lines back."""
    return jobs.copy_lines(
        spark, _blocks(spark, tables, ".csv"), new_work_folder(spark, "copy")
    )


def large_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the large delimited files to Avro, and read the records back."""
    output = new_work_folder(spark, "persons")
    return csv_to_avro(spark, _blocks(spark, tables, ".csv"), output, one_pass=True)


def large_xml_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the large XML exports to Avro, and read the records back."""
    output = new_work_folder(spark, "persons")
    return xml_to_avro(spark, _blocks(spark, tables, ".xml"), output, split=True)


def checked_xml_export_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert large and small XML exports in one run, each all or nothing; list invalid files."""
    exports = repartition_if_needed(
        read_person_exports(spark, tables), "file_path", "block_no"
    )
    return checked_xml_to_avro(spark, exports, new_work_folder(spark, "persons"))


def large_xml_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the large XML exports to `name;age` text shards, and read the lines back."""
    output = new_work_folder(spark, "lines")
    return xml_to_csv(spark, _blocks(spark, tables, ".xml"), output, split=True)


def large_xml_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count person records in the large XML exports by name, and write `name,count` lines."""
    exports = _blocks(spark, tables, ".xml")
    output = new_work_folder(spark, "names")
    return count_records(spark, exports, output, layout=PERSON_XML, split=True).drop(
        "line_text"
    )


def large_scan_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all person records in the large XML exports, and report totals and malformed records."""
    return jobs.scan_xml(spark, _blocks(spark, tables, ".xml"))


def large_file_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines of large files that would fail conversion, with their line numbers."""
    return locate_bad_lines(_blocks(spark, tables, ".csv"))
