"""Partitioning and join strategies based on DataFrame size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 128 * 1024 * 1024
BROADCAST_BYTES = 32 * 1024 * 1024

_MIN_TASK_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 48
_ROWS_PER_KEY = 4_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def max_useful_tasks(n_bytes: int) -> int:
    """Return the maximum number of tasks worth scheduling for `n_bytes` of stored input."""
    return max(1, n_bytes // _MIN_TASK_BYTES)


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table scan if it has too few input splits to use all cores.

    Intended for work that costs far more than reading, such as parsing. A table that already
    saturates the cluster is returned unchanged, so at most one split per core is ever shuffled.
    Passing unique `keys` avoids the sort that round-robin partitioning requires.
    """
    n_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, max_useful_tasks(n_bytes))
    if n_tasks == 1 or n_bytes >= n_cores * TASK_BYTES:
        return df
    return df.repartition(n_tasks, *keys)


def range_bucket_id(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Assign each row to one of `n_buckets` approximate quantile buckets of an integer column."""
    probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
    bounds = (
        df.approxQuantile(column, probabilities, relativeError=0.01)
        if probabilities
        else []
    )
    return sum(((F.col(column) > int(bound)).cast("int") for bound in bounds), F.lit(0))


def fits_broadcast(keys: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether the measured size of a single join key column is at most `max_bytes`."""
    (column,) = keys.columns
    (n_bytes,) = keys.agg(F.sum(F.octet_length(column) + _ROW_OVERHEAD_BYTES)).first()
    return (n_bytes or 0) <= max_bytes


def table_fits_broadcast(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether a stored table's estimated and measured sizes are at most `max_bytes`."""
    json_rows = table.select(F.to_json(F.struct("*")).alias("row"))
    return estimate_size_bytes(table) <= max_bytes and fits_broadcast(
        json_rows, max_bytes
    )


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a stored table if its measured size is at most `max_bytes`.

    A larger table uses a shuffle join. Because it is a plain scan, adaptive query execution (AQE)
    can then split skewed partitions.
    """
    return F.broadcast(table) if table_fits_broadcast(table, max_bytes) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    n_rows: int,
) -> DataFrame:
    """Join up to `n_rows` distinct rows to a lookup `table` with unique keys, salting for skew.

    At most a few million rows share a key and salt, and each lookup row is replicated only for
    the salts that occur with its key. AQE cannot handle this skew, because it skips joins where
    one side comes directly from an aggregation.
    """
    n_salts = math.ceil(n_rows / _ROWS_PER_KEY)
    if n_salts <= 1:
        return rows.join(table, keys, how)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(n_salts))
    )
    salted_lookup = salted_rows.select(*keys, "_salt").distinct().join(table, keys)
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
