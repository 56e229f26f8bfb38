"""Queries that build one output incrementally, simulating scheduled runs over several days."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import daily
from quayside.jobs.incremental import convert_new_xml, merge_record_counts
from quayside.jobs.reload import ReloadedTable
from quayside.operators.partitioning import range_bucket_id
from quayside.plans.sql_fragments import split_lines_sql, parse_lines_sql
from quayside.sources.tables import read_file_table, read_table
from quayside.workspace import new_work_folder

FIRST_RUN_AT = datetime(2024, 3, 8, tzinfo=UTC)


def incremental_xml_to_avro(
    spark: SparkSession, tables: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Convert person files in three incremental runs, and return the stored ledger.

    The first run receives the files modified before `first_run_at`. The other two receive all
    files, so the third run is a no-op.
    """
    files = read_file_table(spark, tables, "person_files", "modified_at")
    output = new_work_folder(spark, "persons")
    convert_new_xml(spark, files.filter(F.col("modified_at") < first_run_at), output)
    convert_new_xml(spark, files, output)
    return convert_new_xml(spark, files, output)


def name_counts_merge(
    spark: SparkSession, tables: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Store name counts for files modified before `first_run_at`, then merge in the rest.

    The newer files are submitted twice to simulate a retry, but are counted only once. Returns the
    stored table.
    """
    files = read_file_table(spark, tables, "record_files", "modified_at")
    modified_at = F.col("modified_at")
    output = new_work_folder(spark, "names")
    new_files = files.filter((modified_at >= first_run_at) | modified_at.isNull())
    merge_record_counts(spark, files.filter(modified_at < first_run_at), output)
    merge_record_counts(spark, new_files, output)
    return merge_record_counts(spark, new_files, output)


def xml_to_avro_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Convert person XML to Avro partitioned by day, rerun the latest day, and read it all back."""
    files = read_file_table(spark, tables, "person_files", "modified_at")
    output = new_work_folder(spark, "persons")
    persons = daily.xml_to_avro_by_day(spark, files, output)
    if days := daily.list_delivery_dates(spark, output):
        persons = daily.rerun_day(spark, files, output, day=days[-1])
    return persons


_CURRENT_VERSIONS = """(
    SELECT * FROM inbox_files
    WHERE raw_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, arrival_id DESC) = 1
)"""

CURRENT_PERSONS_SQL = f"""
    SELECT file_path, arrival_id, name, age
    FROM {parse_lines_sql(split_lines_sql(_CURRENT_VERSIONS))}
    WHERE age IS NOT NULL
"""


def reload_rewritten_files(
    spark: SparkSession, tables: str, n_batches: int = 3
) -> DataFrame:
    """Apply inbox file events to a stored person table in batches, and return that table.

    The last batch rewrites the whole table, so its files contain no superseded rows.
    """
    events = read_table(spark, tables, "inbox_files")
    batch_no_col = range_bucket_id(events, "arrival_id", n_batches)
    table = ReloadedTable(
        spark, new_work_folder(spark, "persons"), rewrite_every=max(1, n_batches - 1)
    )
    for batch_no in range(n_batches):
        table.apply(events.filter(batch_no_col == batch_no))
    return table.read()
