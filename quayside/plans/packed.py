"""Queries over `packed_files`, which contains the raw bytes of mostly compressed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.delimited import csv_to_avro
from quayside.jobs.xml import count_records, xml_to_avro
from quayside.operators.compression import fingerprint_files, is_gzip
from quayside.sources.files import read_documents
from quayside.sources.tables import read_file_table
from quayside.workspace import new_work_folder


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_file_table(spark, tables, "packed_files")


def _read_files_with_layout(spark: SparkSession, tables: str, layout: str) -> DataFrame:
    files = read_file_table(spark, tables, "packed_files", "layout")
    return files.filter(F.col("layout") == layout).drop("layout")


def read_auto_decompress(spark: SparkSession, tables: str) -> DataFrame:
    """Decompress each file based on its extension, and return the content length and digest."""
    return fingerprint_files(_files(spark, tables), "auto")


def read_forced_gzip(spark: SparkSession, tables: str) -> DataFrame:
    """Read each file as gzip regardless of extension, and return the content length and digest."""
    files = _files(spark, tables).withColumn("is_gzip", is_gzip(F.col("raw_bytes")))
    return fingerprint_files(files, "gzip").drop("codec")


def read_with_placeholders(spark: SparkSession, tables: str) -> DataFrame:
    """Read each file's text, decompressing by extension. Corrupt archives yield null text."""
    return read_documents(spark, _files(spark, tables)).withColumnRenamed(
        "raw_text", "file_text"
    )


def packed_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert delimited files in mixed compression formats to Avro, and read the records back."""
    files = _read_files_with_layout(spark, tables, "csv")
    return csv_to_avro(spark, files, new_work_folder(spark, "persons"), one_pass=True)


def gzip_xml_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert gzipped person XML to Avro regardless of file extension, and read it back."""
    files = _read_files_with_layout(spark, tables, "persons")
    return xml_to_avro(
        spark, files, new_work_folder(spark, "persons"), compression="gzip"
    )


def gzip_xml_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count gzipped XML records by name regardless of file extension, and write text shards."""
    files = _read_files_with_layout(spark, tables, "records")
    counts = count_records(
        spark, files, new_work_folder(spark, "names"), compression="gzip"
    )
    return counts.drop("line_text")
