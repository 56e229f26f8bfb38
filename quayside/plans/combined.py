"""Queries that combine the delimited source with both XML sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.avro import load_sources_to_avro
from quayside.layouts import PERSON, PERSON_XML, RECORD_XML, AvroLayout
from quayside.operators.counting import count_values_by_source
from quayside.operators.delimited import parse_lines
from quayside.operators.rejects import accepted
from quayside.operators.xml import parse_records
from quayside.sources.tables import read_file_table, read_table
from quayside.workspace import new_work_folder


def _parse_sources(
    spark: SparkSession, tables: str, *fields: str
) -> dict[str, DataFrame]:
    person_files = read_file_table(spark, tables, "person_files")
    record_files = read_file_table(spark, tables, "record_files")
    return {
        "csv": parse_lines(read_table(spark, tables, "csv_lines")),
        "persons": parse_records(person_files, PERSON_XML.only(*fields)),
        "records": parse_records(record_files, RECORD_XML.only(*fields)),
    }


def all_sources_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Load person records from all three sources into one Avro dataset, and read it back."""
    sources = _parse_sources(spark, tables, *PERSON.names)
    return load_sources_to_avro(
        spark, sources, new_work_folder(spark, "persons"), layout=AvroLayout(PERSON)
    )


def name_counts_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Count each name per source, one column each, to reconcile the three sources."""
    sources = _parse_sources(spark, tables, "name")
    return count_values_by_source(
        {f"n_{src}": accepted(df) for src, df in sources.items()}, "name"
    )
