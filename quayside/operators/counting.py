"""Exact and approximate counts. All use map-side partial aggregation, so hot keys are cheap."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import normalize_text, split_words
from quayside.operators.rejects import group_with_rejects

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def count_values(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count rows for each distinct value of `keys`, including nulls."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_values_with_rejects(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Like `count_values` for parsed rows, with an extra row for each rejected file."""
    return group_with_rejects(df, *keys).agg(F.count("*").alias(name))


def count_values_by_source(sources: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Return one row per value of `keys` in any source, with a count column named after each."""
    tagged_dfs = [
        df.select(*keys, F.lit(index).alias("_source"))
        for index, df in enumerate(sources.values())
    ]
    counts = [
        F.count_if(F.col("_source") == index).alias(name)
        for index, name in enumerate(sources)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*counts)


def top_values(
    df: DataFrame, group_col: str, key: str, *, name: str, top: int = 10
) -> DataFrame:
    """Return the `top` most frequent non-null `key` values per group, breaking ties by code point.

    Each task emits only its local top values per group, so no group is ranked in full.
    """
    counts = count_values(df.filter(F.col(key).isNotNull()), group_col, key, name=name)
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(F.desc(name), key))
    return counts.select(group_col, rank.alias("place"), key, name).filter(
        F.col("place") <= top
    )


def count_normalized_values(df: DataFrame, key: str, *, name: str) -> DataFrame:
    """Count non-null `key` values after normalizing case, whitespace and Unicode form.

    Exact spellings are aggregated first, so each is normalized only once.
    """
    spelling_counts = count_values(df.filter(F.col(key).isNotNull()), key, name=name)
    return (
        spelling_counts.select(normalize_text(F.col(key)).alias(f"folded_{key}"), name)
        .groupBy(f"folded_{key}")
        .agg(F.sum(name).alias(name), F.count("*").alias("n_spellings"))
    )


def count_words_in_column(df: DataFrame, column: str) -> DataFrame:
    """Compute each `word`'s total count (`n_occurrences`) and document frequency (`n_records`)."""
    words = df.select(split_words(F.col(column)).alias("words"))
    word_lists = F.array("words", F.array_distinct("words"))
    return (
        words.select(F.posexplode(word_lists).alias("once_per_record", "words"))
        .select("once_per_record", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("once_per_record") == 0).alias("n_occurrences"),
            F.count_if(F.col("once_per_record") == 1).alias("n_records"),
        )
    )


def estimate_distinct(df: DataFrame, group_col: str, key: str) -> DataFrame:
    """Compute exact `n_rows` and `approx_distinct` keys per group, plus a grand total.

    The total has a null group and merges the per-group HLL sketches, so the input is read once.
    """
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(key), _HLL_REGISTER_BITS)
    group_sketches = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )
    total_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    return group_sketches.unionByName(
        group_sketches.agg(*total_aggs), allowMissingColumns=True
    ).select(
        group_col,
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("approx_distinct"),
    )


def estimate_frequent(df: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters making up `min_share` of the rows, without shuffling all distinct values.

    Returns each value's `approx_count` and the exact `n_rows`. Frequent-item sketches overestimate
    by less than half of `min_share`, so every value that meets the threshold is reported, and none
    below half of it. Per-partition sketches are merged in two stages so no task receives them all.
    """
    n_tracked = F.lit(math.ceil(8 / min_share))
    n_candidates = F.lit(math.ceil(2 / min_share))
    partial_sketches = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", F.col(key), n_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("n_rows"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate fails with no sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("n_rows"),
    )
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), n_candidates)
    return merged.select(
        F.inline(candidates).alias(key, "approx_count"), "n_rows"
    ).filter(F.col("approx_count") >= F.floor(F.col("n_rows") * min_share))
