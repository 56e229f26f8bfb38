"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the edge count and converges in O(log^2 n) iterations regardless of graph diameter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.partitioning import BROADCAST_BYTES, lookup_join
from quayside.workspace import checkpoint

_EDGE_OVERHEAD_BYTES = 64

_JoinStrategy = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def _choose_join_strategy(edges: DataFrame) -> _JoinStrategy:
    """Choose an edge-to-node join strategy that avoids skew from high-degree nodes.

    No later table has more rows or longer node IDs than `edges`, so one size estimate determines
    whether all of them can be broadcast. Otherwise, a salted join is used.
    """
    id_length = F.greatest(
        *(F.octet_length(F.col(column).cast("string")) for column in edges.columns)
    )
    n_edges, max_id_length = edges.agg(F.count("*"), F.max(id_length)).first()
    if n_edges * (2 * (max_id_length or 0) + _EDGE_OVERHEAD_BYTES) <= BROADCAST_BYTES:
        return lambda df, lookup, keys, how: df.join(F.broadcast(lookup), keys, how)
    return partial(lookup_join, n_rows=n_edges)


def _large_star(edges: DataFrame, join_strategy: _JoinStrategy) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_strategy(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, join_strategy: _JoinStrategy) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_strategy(edges, min_neighbours, ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns each non-isolated `node` with its `component`, identified by the minimum node ID in it.
    Self-loops are ignored.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = checkpoint(edges.distinct())
    join_strategy = _choose_join_strategy(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(_large_star(edges, join_strategy), join_strategy)
        )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")
