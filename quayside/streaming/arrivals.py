"""Streaming jobs that compute file arrival metrics from a stream of file events.

Events have an `arrival_id`, `file_path`, `folder`, `landed_at` and `raw_text`. Each job publishes
its table after every batch, and returns it on termination.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import interval_start
from quayside.layouts import PERSON_LINES, DelimitedLayout
from quayside.operators.delimited import count_lines
from quayside.operators.sessions import merge_runs, single_file_runs
from quayside.sinks.batches import (
    DATA,
    COMPACTION_INTERVAL,
    BatchedOutput,
    IncrementalTable,
)
from quayside.streaming.first_reports import run_on_first_events
from quayside.streaming.watch import DEFAULT_POLLING, PollingConfig, run_stream


def announce_new_files(
    spark: SparkSession,
    reports: DataFrame,
    output: str,
    *,
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Append one row per new path, with the metadata and size in bytes from its first event."""
    sink = BatchedOutput(spark, output)
    n_bytes = F.octet_length("raw_text").cast("long").alias("n_bytes")
    file_metadata = reports.select(
        "file_path", "arrival_id", "folder", "landed_at", n_bytes
    )

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        new_files.write.parquet(sink.folder(DATA, batch_id))

    run_on_first_events(file_metadata, sink, write_batch, polling)
    return sink.read_parquet(sink.folders(), file_metadata.schema)


def _sum_volumes(volumes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_files", "n_valid", "n_bad")]
    return volumes.groupBy("poll_start").agg(*sums)


def track_poll_volumes(
    spark: SparkSession,
    reports: DataFrame,
    output: str,
    *,
    layout: DelimitedLayout = PERSON_LINES,
    interval_seconds: int = 30,
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Count new files and their valid and invalid lines per tumbling window of `landed_at`.

    Late events still count toward their event-time window. Lines are counted before any shuffle.
    """
    sink = BatchedOutput(spark, output)
    schema = "poll_start TIMESTAMP, n_files BIGINT, n_valid BIGINT, n_bad BIGINT"
    volumes = IncrementalTable(sink, DATA, schema, _sum_volumes)
    file_metrics = count_lines(reports, layout).select(
        "file_path",
        "arrival_id",
        interval_start(F.col("landed_at"), interval_seconds).alias("poll_start"),
        F.lit(1).alias("n_files"),
        "n_valid",
        "n_bad",
    )

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        volumes.update(batch_id, new_files.drop("file_path", "arrival_id"))

    run_on_first_events(file_metrics, sink, write_batch, polling)
    return volumes.read()


def watch_runs_table(
    spark: SparkSession, output: str, quiet_seconds: int = 120
) -> IncrementalTable:
    """Return the output table of `track_watch_runs`, which can be read while the job runs."""
    schema = "folder STRING, started_at TIMESTAMP, stopped_at TIMESTAMP, n_files BIGINT"
    merge = partial(merge_runs, quiet_seconds=quiet_seconds)
    return IncrementalTable(BatchedOutput(spark, output), DATA, schema, merge)


def track_watch_runs(
    spark: SparkSession,
    reports: DataFrame,
    output: str,
    *,
    quiet_seconds: int = 120,
    polling: PollingConfig = DEFAULT_POLLING,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Sessionize each folder's new files into the runs of a watcher with an idle timeout.

    A gap of more than `quiet_seconds` between arrival times starts a new run. A late event can
    merge two runs that were published separately.
    """
    runs = watch_runs_table(spark, output, quiet_seconds)

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        runs.update(batch_id, single_file_runs(new_files, quiet_seconds), rewrite_every)

    arrivals = reports.select("file_path", "arrival_id", "folder", "landed_at")
    run_on_first_events(arrivals, runs.output, write_batch, polling)
    return runs.read()


def _sum_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("file_path", "read_arrival_id").agg(
        F.sum("n_changed").alias("n_changed"),
        F.max("last_changed_id").alias("last_changed_id"),
    )


def _count_changes(batch_df: DataFrame, high_water_mark: int | None) -> DataFrame:
    """Count a batch's events whose content differs from the version first read.

    Events with an `arrival_id` up to `high_water_mark` can only be redeliveries and are skipped.
    The batch also has one baseline row per path for the version that was read. Grouping by digest
    matches that row with the unchanged events, so even a hot key needs no join.
    """
    is_duplicate = F.coalesce(
        F.col("arrival_id") <= F.lit(high_water_mark), F.lit(False)
    )
    digest_counts = (
        batch_df.filter(~is_duplicate)
        .groupBy("file_path", "digest")
        .agg(
            F.max("read_arrival_id").alias("read_id"),
            F.count_distinct("arrival_id").alias("n_reports"),
            F.max("arrival_id").alias("last_id"),
        )
    )
    is_changed = F.col("read_id").isNull()
    change_counts = digest_counts.groupBy("file_path").agg(
        F.max("read_id").alias("read_arrival_id"),
        F.sum(F.when(is_changed, F.col("n_reports"))).alias("n_changed"),
        F.max(F.when(is_changed, F.col("last_id"))).alias("last_changed_id"),
    )
    return change_counts.filter(F.col("n_changed") > 0)


def missed_rewrites_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the output table of `flag_missed_rewrites`, which can be read while the job runs."""
    schema = "file_path STRING, read_arrival_id BIGINT, n_changed BIGINT, last_changed_id BIGINT"
    return IncrementalTable(BatchedOutput(spark, output), DATA, schema, _sum_changes)


def flag_missed_rewrites(
    spark: SparkSession,
    reports: DataFrame,
    output: str,
    *,
    polling: PollingConfig = DEFAULT_POLLING,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Flag paths whose content in a later event differs from the version a watcher first read.

    Returns the `read_arrival_id`, the number of later events that differ (`n_changed`) and the ID
    of the last one. The state is one SHA-256 digest per path.
    """
    missed_rewrites = missed_rewrites_table(spark, output)
    digests = reports.select(
        "file_path", "arrival_id", F.sha2("raw_text", 256).alias("digest")
    )
    first_event = F.min(F.struct("arrival_id", "digest"))
    baselines = digests.groupBy("file_path").agg(
        first_event["arrival_id"].alias("read_arrival_id"),
        first_event["digest"].alias("digest"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (high_water_mark,) = (
            missed_rewrites.read(batch_id - 1).agg(F.max("last_changed_id")).first()
        )
        missed_rewrites.update(
            batch_id, _count_changes(batch_df, high_water_mark), rewrite_every
        )

    events_and_baselines = digests.unionByName(baselines, allowMissingColumns=True)
    run_stream(events_and_baselines, missed_rewrites.output, write_batch, polling)
    return missed_rewrites.read()
