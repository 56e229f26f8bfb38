"""Handling of rejected lines, records and files: quarantine them or fail the run."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.rejects import (
    accepted,
    reject_details_struct,
    fail_on_reject,
    select_rejects,
)
from quayside.sinks.side_outputs import with_side_outputs

log = logging.getLogger(__name__)


def get_quarantine_path(output: str) -> str:
    """Return the sibling folder of `output` that stores its rejects, with one subfolder per run."""
    return storage.get_sibling_path(output, "_quarantine")


def write_rejects(rows: DataFrame, folder: str) -> None:
    """Write the rejects in parsed `rows` to a new Parquet folder and log their count."""
    observation = Observation()
    metrics = [F.count("*").alias("n"), F.min("file_path").alias("example")]
    select_rejects(rows).hint("rebalance").observe(observation, *metrics).write.parquet(
        folder
    )
    if observation.get["n"]:
        log.warning(
            "Rejected %(n)d, as in %(example)s; see %(to)s",
            observation.get | {"to": folder},
        )


def new_run_folder(output: str) -> str:
    """Return a unique per-run subfolder of the quarantine folder for `output`."""
    return storage.join(get_quarantine_path(output), f"run={storage.unique_name()}")


def quarantine_rejects(rows: DataFrame, output: str) -> DataFrame:
    """Write rejected rows to the quarantine folder for `output` and return the accepted rows."""
    write_rejects(rows, new_run_folder(output))
    return accepted(rows)


@contextmanager
def diverting_rejects(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield all `rows`, writing rejects to `folder` as a side output of the caller's one action."""
    with with_side_outputs(rows, {folder: reject_details_struct(rows)}) as main_df:
        yield main_df
    if storage.Store(rows.sparkSession, folder).count(folder, "part-*"):
        log.warning("See %s for what was rejected", folder)


def read_latest_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejects quarantined by the latest run that wrote to `output`."""
    folder = get_quarantine_path(output)
    *_, latest_run = storage.Store(spark, folder).names(folder, "run=*")
    return spark.read.parquet(storage.literal(storage.join(folder, latest_run)))


@contextmanager
def screened(
    rows: DataFrame,
    output: str,
    *,
    strict: bool,
    suspects: DataFrame | None = None,
    replacing: bool = False,
) -> Iterator[DataFrame]:
    """Yield the accepted rows for the caller to write to `output` in a single action.

    In strict mode the first reject fails the write, so Spark commits nothing. Otherwise the write
    tasks also quarantine the rejects, which avoids a second scan or caching. If a separate pass can
    find the rejects cheaply, pass a superset of them as `suspects`. An output that is already in
    use raises an error before any work is done, unless the caller is `replacing` part of it.
    """
    if not replacing:
        storage.require_unused(rows.sparkSession, output)
    if strict:
        yield accepted(fail_on_reject(rows))
    elif suspects is None:
        with diverting_rejects(rows, new_run_folder(output)) as main_df:
            yield accepted(main_df)
    else:
        quarantine_rejects(suspects, output)
        yield accepted(rows)
