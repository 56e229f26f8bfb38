"""Cluster strings that are transitively connected by single-character edits.

Deletion variants avoid pairwise comparisons. Two strings differ by one substitution if and only if
deleting the same position from both gives the same variant, and by one insertion if and only if one
is a variant of the other. Each string is keyed by its variants and linked to one match per variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.operators.partitioning import lookup_join
from quayside.workspace import checkpoint

WINDOW_CHARS = 64

_NO_DELETION = 0


def _generate_deletion_variants(texts: DataFrame, window_chars: int) -> DataFrame:
    """Generate every single-character deletion of each string, plus the unmodified string.

    A variant stores only the `window_chars` characters around the edit, and the remaining text is
    hashed. Row size is therefore bounded regardless of string length.
    """
    text = F.col("text")
    start = F.col("start")
    has_deletion = F.col("shortened")
    end = start + window_chars - F.when(has_deletion, 0).otherwise(1)
    outside_text = F.concat(F.left(text, start), F.substr(text, end + 1))
    text_windows = (
        texts.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length(text), F.lit(window_chars))),
        )
        .withColumn("shortened", F.explode(F.lit([True, False])))
        .filter(~has_deletion | (start < F.length(text)))
        .withColumn("window", F.substring(text, start + 1, end - start))
        .withColumn("outside", F.when(outside_text != "", F.sha2(outside_text, 256)))
    )
    window_text = F.col("window")
    deleted_pos = F.col("dropped")
    positions = F.when(has_deletion, F.sequence(F.lit(1), F.length(window_text)))
    variant = F.when(
        has_deletion, F.overlay(window_text, F.lit(""), deleted_pos, 1)
    ).otherwise(window_text)
    return text_windows.withColumn(
        "dropped", F.explode(positions.otherwise(F.lit([_NO_DELETION])))
    ).select("id", "dropped", variant.alias("rest"), "start", "outside")


def _build_edges(texts: DataFrame, window_chars: int) -> DataFrame:
    """Build enough edges to connect all strings at edit distance 1, at most one per variant row.

    The strings are distinct, so the alphabet size bounds how many can share a variant on any input.
    """
    variant_cols = ("rest", "start", "outside")
    # Most variants are unique, and a window over a numeric hash filters them out far more cheaply.
    candidates = (
        _generate_deletion_variants(texts, window_chars)
        .withColumn("hash", F.xxhash64(*variant_cols))
        .withColumn("n_alike", F.count("*").over(Window.partitionBy("hash")))
        .filter(F.col("n_alike") > 1)
    )
    variant_window = Window.partitionBy("hash", *variant_cols).orderBy("dropped")
    unmodified_id = F.min(F.when(F.col("dropped") == _NO_DELETION, F.col("id"))).over(
        variant_window
    )
    same_position_id = F.min("id").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return candidates.select(
        "id", F.coalesce(unmodified_id, same_position_id).alias("hub")
    )


def group_spellings(
    counts: DataFrame, key_col: str, count_col: str, *, window_chars: int = WINDOW_CHARS
) -> DataFrame:
    """Add each cluster's canonical spelling and total to counts of distinct, non-null strings.

    `group_leader` is the cluster's most frequent string, with ties broken by ascending code point
    order. `group_count` is the sum of the cluster's counts.
    """
    nodes = checkpoint(
        counts.select(key_col, count_col, F.monotonically_increasing_id().alias("id"))
    )
    edges = _build_edges(nodes.select("id", F.col(key_col).alias("text")), window_chars)
    components = connected_components(edges).withColumnRenamed("node", "id")
    groups = (
        nodes.join(components, "id")
        .groupBy("component")
        .agg(
            F.min_by(key_col, F.struct(-F.col(count_col), key_col)).alias(
                "group_leader"
            ),
            F.sum(count_col).alias("group_count"),
        )
    )
    members = lookup_join(components, groups, ["component"], n_rows=components.count())
    return nodes.join(members, "id", "left").select(
        key_col,
        count_col,
        F.coalesce("group_leader", key_col).alias("group_leader"),
        F.coalesce("group_count", count_col).alias("group_count"),
    )
