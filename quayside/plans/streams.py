"""Queries that replay a table through a streaming job and return the job's output.

Except in `stream_until_idle`, the job is stopped halfway and restarted from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.sql_fragments import FIRST_EVENTS, split_lines_sql, parse_lines_sql
from quayside.sources.tables import read_person_exports, read_table
from quayside.streaming import arrivals, conversions, totals
from quayside.streaming.replay import Replay, StreamingJob
from quayside.streaming.watch import PollingConfig
from quayside.workspace import new_work_folder

# The next batch of a replay is available immediately, so short waits are enough.
REPLAY_POLLING = PollingConfig(interval=0.1, idle_limit=0.5)


def _replay_files(
    spark: SparkSession, files: DataFrame, job: StreamingJob
) -> DataFrame:
    return Replay(files).run_with_restarts(job, new_work_folder(spark, "output"))


def _replay_inbox(spark: SparkSession, tables: str, job: StreamingJob) -> DataFrame:
    replay = Replay(read_table(spark, tables, "inbox_files"), order_by="arrival_id")
    return replay.run_with_restarts(job, new_work_folder(spark, "output"))


def stream_xml_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Append person records from incoming XML files to Avro exactly once."""
    return _replay_files(
        spark, read_table(spark, tables, "person_files"), conversions.xml_to_avro
    )


def stream_xml_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Append person records from incoming XML files as `name;age` lines exactly once."""
    return _replay_files(
        spark, read_table(spark, tables, "person_files"), conversions.xml_to_csv
    )


def stream_xml_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running record counts by name as XML files arrive."""
    return _replay_files(
        spark, read_table(spark, tables, "record_files"), totals.count_records
    )


def stream_scan_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Parse person files as they arrive and maintain running scan totals per folder."""
    totals_df = _replay_files(
        spark, read_table(spark, tables, "person_files"), totals.scan_xml
    )
    renamed_df = totals_df.withColumnsRenamed(
        {"n_records": "n_persons", "name_count": "n_named"}
    )
    return renamed_df.drop("name_chars")


def stream_xml_export_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running person and age totals, by name and overall, as exports arrive."""
    totals_df = _replay_files(
        spark, read_person_exports(spark, tables), totals.total_exports
    )
    return totals_df.withColumnRenamed("n_records", "n_persons")


def stream_gzip_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Append person records from incoming gzipped CSV files to Avro, regardless of file name."""
    files = read_table(spark, tables, "packed_files").filter(F.col("layout") == "csv")
    return _replay_files(
        spark, files, partial(conversions.csv_to_avro, compression="gzip")
    )


def stream_until_idle(
    spark: SparkSession, tables: str, polling: PollingConfig = REPLAY_POLLING
) -> DataFrame:
    """Ingest lines from incoming text files until the stream is idle, then count them per file."""
    replay = Replay(read_table(spark, tables, "text_files"))
    job = partial(conversions.store_lines, compression="none")
    lines = replay.run_live(job, new_work_folder(spark, "lines"), polling)
    return lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("line_text") == "").alias("n_empty"),
    )


FIRST_EVENT_PERSONS_SQL = f"""
    SELECT name, age FROM {parse_lines_sql(split_lines_sql(FIRST_EVENTS))} WHERE age IS NOT NULL
"""


def stream_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Append persons from each path's first event to Avro, ignoring duplicates and rewrites."""
    return _replay_inbox(spark, tables, conversions.csv_to_avro)


NEW_FILES_SQL = f"""
    SELECT file_path, arrival_id, folder, landed_at AT TIME ZONE 'UTC' AS landed_at,
           strlen(raw_text) AS n_bytes
    FROM {FIRST_EVENTS}
"""


def stream_new_files(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate file events so that each path is emitted once."""
    return _replay_inbox(spark, tables, arrivals.announce_new_files)


POLL_VOLUMES_SQL = f"""
    WITH line_counts AS (
        SELECT file_path, count(age) AS n_valid, count(*) - count(age) AS n_bad
        FROM {parse_lines_sql(split_lines_sql(FIRST_EVENTS))}
        GROUP BY file_path
    )
    SELECT time_bucket(INTERVAL 30 SECOND, landed_at AT TIME ZONE 'UTC') AS poll_start,
           count(*) AS n_files,
           CAST(coalesce(sum(n_valid), 0) AS BIGINT) AS n_valid,
           CAST(coalesce(sum(n_bad), 0) AS BIGINT) AS n_bad
    FROM {FIRST_EVENTS} LEFT JOIN line_counts USING (file_path)
    GROUP BY poll_start
"""


def stream_poll_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Count new files, valid lines and invalid lines per 30-second tumbling window."""
    return _replay_inbox(spark, tables, arrivals.track_poll_volumes)


WATCH_RUNS_SQL = f"""
    WITH landings AS (
        SELECT folder, landed_at AT TIME ZONE 'UTC' AS landed FROM {FIRST_EVENTS}
    ), gaps AS (
        SELECT *, landed - lag(landed) OVER (PARTITION BY folder ORDER BY landed) AS gap
        FROM landings
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND)
                  OVER (PARTITION BY folder ORDER BY landed) AS run
        FROM gaps
    )
    SELECT folder, min(landed) AS started_at, max(landed) + INTERVAL 120 SECOND AS stopped_at,
           count(*) AS n_files
    FROM numbered
    GROUP BY folder, run
"""


def stream_watch_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each folder's file arrivals into watcher runs with a two-minute idle timeout."""
    return _replay_inbox(spark, tables, arrivals.track_watch_runs)


MISSED_REWRITES_SQL = f"""
    SELECT file_path, version_read.arrival_id AS read_arrival_id,
           count(DISTINCT report.arrival_id) AS n_changed,
           max(report.arrival_id) AS last_changed_id
    FROM inbox_files AS report JOIN {FIRST_EVENTS} AS version_read USING (file_path)
    WHERE report.raw_text IS DISTINCT FROM version_read.raw_text
    GROUP BY ALL
"""


def stream_missed_rewrites(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the files that changed in place after a watcher had read them."""
    return _replay_inbox(spark, tables, arrivals.flag_missed_rewrites)
