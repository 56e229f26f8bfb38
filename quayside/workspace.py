"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.session import overridden

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Let AQE coalesce cached shuffle partitions; otherwise each becomes a file, however small.
_CACHE_COALESCE_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Without this, a materialized table's shuffle files stay on disk until the next JVM GC.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default Parquet buffers 100 rows before checking the page size, and one row may be megabytes.
_LARGE_ROW_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "2"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temp folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="quayside-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared folder. Its unique parent can also hold a quarantine."""
    return storage.join(
        get_shared_folder(spark), f"quayside-{storage.unique_name()}", label
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to a new folder as Parquet, and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(storage.literal(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet for compression and downstream column pruning."""
    return write_table(rows, new_work_folder(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    shared_folder = get_shared_folder(spark)
    with storage.Store(spark, shared_folder).staging_folder(
        storage.join(shared_folder, "tables")
    ) as folder:
        yield lambda rows: write_table(
            rows, storage.join(folder, storage.unique_name())
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the context. Lost partitions are recomputed."""
    with overridden(rows.sparkSession, _CACHE_COALESCE_CONFIG):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
