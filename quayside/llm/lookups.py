"""Join against a lookup table of any size when the join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.partitioning import (
    BROADCAST_BYTES,
    broadcast_if_small,
    table_fits_broadcast,
)
from quayside.workspace import materialize

# Broadcast size budget for one hot key and its values.
_ENTRY_BYTES = 256


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    limit: int = BROADCAST_BYTES,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join `df` to a materialized `lookup_df` that has one row per `join_key` and an `n_rows`
    column with that key's row count in `df`.

    A lookup table of up to `limit` bytes is broadcast whole. Otherwise, if `limit` fits k entries,
    the hot keys that each cover at least 1/k of the rows are broadcast; there are at most k. Only
    the remaining rows, which have no hot keys, are shuffled. `n_rows` never affects the result.

    This split scans `df` twice, so put expensive transformations in `prepare`. It processes each
    row once, before any shuffle, and must pass through any columns it does not recognise.
    """
    values_df = lookup_df.drop("n_rows")
    if table_fits_broadcast(values_df, limit):
        return prepare(df).join(F.broadcast(values_df), join_key)
    (total_rows,) = lookup_df.groupBy().sum("n_rows").fillna(0).first()
    is_hot_key = F.col("n_rows") >= total_rows / max(limit // _ENTRY_BYTES, 1)
    hot_keys_df = broadcast_if_small(
        materialize(lookup_df.filter(is_hot_key).drop("n_rows")), limit
    )
    cold_joined_df = prepare(df.join(hot_keys_df, join_key, "left_anti")).join(
        values_df, join_key
    )
    return prepare(df.join(hot_keys_df, join_key)).unionByName(cold_joined_df)
