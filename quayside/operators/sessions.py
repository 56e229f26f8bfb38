"""Sessionize file arrivals into folder watcher runs that end after an inactivity timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import interval_start


def _merge_runs(runs: DataFrame, run_key: Column) -> DataFrame:
    merged = runs.groupBy("folder", run_key.alias("run")).agg(
        F.min("started_at").alias("started_at"),
        F.max("stopped_at").alias("stopped_at"),
        F.sum("n_files").alias("n_files"),
    )
    return merged.drop("run")


def single_file_runs(files: DataFrame, quiet_seconds: int) -> DataFrame:
    """Create one run per file, starting at `landed_at` and ending `quiet_seconds` later."""
    stop_micros = F.unix_micros("landed_at") + quiet_seconds * 1_000_000
    return files.select(
        "folder",
        F.col("landed_at").alias("started_at"),
        F.timestamp_micros(stop_micros).alias("stopped_at"),
        F.lit(1).cast("long").alias("n_files"),
    )


def merge_runs(runs: DataFrame, quiet_seconds: int) -> DataFrame:
    """Merge overlapping or adjacent runs within each folder. The result can be merged again.

    Runs that start in the same `quiet_seconds` interval always overlap, so they are pre-aggregated.
    The window then processes one row per interval, regardless of how many files a folder has.
    """
    intervals = _merge_runs(runs, interval_start(F.col("started_at"), quiet_seconds))
    window = Window.partitionBy("folder").orderBy("started_at")
    max_previous_stop = F.max("stopped_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn(
        "after_gap", F.col("started_at") > max_previous_stop
    ).withColumn("n_gaps", F.count_if("after_gap").over(window))
    return _merge_runs(sessionized, F.col("n_gaps"))
