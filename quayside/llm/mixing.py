"""Sample sources to target weights using hash thresholds, without sorting documents.

Each document gets a deterministic sampling hash (the `lot` column) from its ID. A source is
repeated in full as many times as its target allows, and the remainder is filled with documents
whose hash is below a threshold. The threshold is found from a histogram of word counts by source
and hash prefix. Only the bucket that straddles the target is refined, using the next bits of the
hash, until it contains a single hash value.

Because the hashes are deterministic, a larger budget yields a superset of a smaller one.
Sources, targets and thresholds are DataFrames, so even one source per website is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.lookups import look_up
from quayside.llm.words import SPACED_WORD
from quayside.operators.partitioning import BROADCAST_BYTES, broadcast_if_small
from quayside.operators.running_totals import with_running_total
from quayside.workspace import scratch_tables, materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_LOT_BITS, _BUCKET_BITS = 60, 12
# `monotonically_increasing_id` stores the row number within a partition in its low bits.
_TASK_ROW_BITS = 33


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a null weight."""
    schema = pa.schema({"name": pa.string(), "weight": pa.float64()})
    table = pa.table([list(weights), list(weights.values())], schema=schema)

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = sources.sparkSession.createDataFrame(table)
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def weight_round_robin(*weights: float) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank_columns = {
            "all": F.lit(0),
            "one": F.lit(1),
            "place": F.monotonically_increasing_id(),
        }
        ordered = materialize(
            sources.orderBy(F.asc_nulls_last("source")).withColumns(rank_columns)
        )
        ranked = with_running_total(
            ordered, "all", ["place"], "one", levels=2, range_bits=_TASK_ROW_BITS
        )
        weight_index = (F.col("preceding") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    return add_weights


def allocate_targets(sources: DataFrame, total: float, max_passes: int) -> DataFrame:
    """Split `total` by `weight` into a `target` per source. `sources` should be materialized.

    Each target is capped at `max_passes` times its `source_size`. The excess is redistributed to
    the other sources until no more reach their cap. This is Newton's method, so it needs few
    aggregations regardless of the number of sources. Sources without a positive weight get 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = max_passes * F.col("source_size")
    allocation = F.lit(0.0)
    n_capped = -1
    while True:
        is_capped = capacity <= allocation
        prev_n_capped = n_capped
        # Decimal sums are order-independent, which makes reruns exactly reproducible.
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(allocation, capacity.cast("double"))
            )
        allocation = (total - capped_total) * weight / float(uncapped_weight)


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    hash_key = F.coalesce(docs["doc_id"].cast("string"), docs["text"].cast("string"))
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), hash_key), 64 - _LOT_BITS
    ).alias("lot")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _split_targets(targets: DataFrame, budget_index: int) -> DataFrame:
    """Split each target into full `passes` over its source and a remaining word count, `wanted`."""
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    return targets.select(
        F.lit(budget_index).alias("budget"),
        _source_join_key(),
        "n_rows",
        "source_size",
        "target",
        passes.alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("wanted"),
    )


def _find_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search from its hash `prefix` to the bucket in which its target is reached.

    `wanted` is the number of words still needed from hashes with that prefix.
    """
    histogram = (
        doc_sizes.groupBy("source", F.shiftright("lot", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("lot").alias("lot"),
            F.max("lot").alias("last_lot"),
        )
        .withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
        .join(
            searches.select("budget", "source", "prefix", "wanted"),
            ["source", "prefix"],
        )
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "prefix", "budget").orderBy("bucket")
    )
    remaining = F.col("wanted") - (running_total - F.col("size"))
    buckets = histogram.withColumns(
        {"wanted": remaining, "prefix": F.col("bucket")}
    ).drop("bucket")
    return buckets.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))


def _find_sampling_thresholds(
    doc_sizes: DataFrame,
    targets: DataFrame,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the hash `threshold` per `budget` and `source` that comes closest to `wanted` words."""
    searches = targets.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    has_single_hash = F.col("lot") == F.col("last_lot")
    for shift in range(_LOT_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        buckets = materialize_temp(_find_boundary_buckets(doc_sizes, searches, shift))
        resolved.append(buckets.filter(has_single_hash))
        searches = buckets.filter(~has_single_hash)
        if searches.isEmpty():
            break
        boundaries = broadcast_if_small(searches.select("source", "prefix"))
        hashes = doc_sizes.select(
            "source", "size", "lot", F.shiftright("lot", shift).alias("prefix")
        )
        doc_sizes = materialize_temp(
            hashes.join(boundaries, ["source", "prefix"], "left_semi")
        )
    threshold = F.col("lot") + (2 * F.col("wanted") >= F.col("size")).cast("long")
    return reduce(DataFrame.union, resolved).select(
        "budget", "source", threshold.alias("threshold")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: `passes` copies per document, plus one if its hash is below `threshold`.

    Up to `broadcast_bytes` of `quotas` are broadcast, starting with the largest sources.
    """

    sized: DataFrame
    quotas: DataFrame
    seed: int
    broadcast_bytes: int = BROADCAST_BYTES

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = F.col("passes") + (F.col("lot") < F.col("threshold")).cast("long")
        joined = look_up(df, self.quotas, "source", self.broadcast_bytes)
        return joined.withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and
        sampled word count (`taken`)."""
        return self._with_copies(self.sized).select(
            "doc_id",
            F.col("source.name").alias("source"),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample `docs`, returning one row per copy with a zero-based `copy` index."""
        row = F.struct(
            *(docs[f"`{name}`"] for name in docs.drop("copy").columns)
        ).alias("row")
        with_copies = self._with_copies(
            docs.select(row, _source_join_key(), _sampling_hash(docs, self.seed))
        )
        copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
        return with_copies.filter(F.col("copies") > 0).select("row.*", copy_index)


def plan_mixtures(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Weighting,
    budgets: Sequence[float] = (1.0,),
    *,
    max_passes: int = 2,
    seed: int = 0,
) -> list[Mixture]:
    """Plan one mixture per budget. `budgets` are multiples of the total word count of `docs`.

    Words are split on ASCII whitespace. Each `source` is within half a document of the target set
    by `allocate_targets`. On a tie, the boundary document is included. Only global aggregates are
    collected to the driver, so the number of sources is not limited.

    Null text has size 0, and long text is not truncated. A null source is treated like any other.
    Rows with the same `doc_id` share a hash and are sampled together. Rows with a null `doc_id` are
    hashed by their text. Other columns are ignored. Empty input produces empty mixtures.
    """
    word_count = F.coalesce(
        F.regexp_count(docs["text"].cast("string"), F.lit(SPACED_WORD)), F.lit(0)
    )
    word_count = word_count.cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            "doc_id", _source_join_key(), word_count, _sampling_hash(docs, seed)
        )
    )
    sources = doc_sizes.groupBy(F.col("source.name").alias("source")).agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    add_weights = weights if callable(weights) else weight_by_name(weights)
    with scratch_tables(docs.sparkSession) as materialize_temp:
        sources = materialize_temp(add_weights(sources))
        (n_words,) = sources.groupBy().sum("source_size").fillna(0).first()
        allocations = (
            allocate_targets(sources, budget * n_words, max_passes)
            for budget in budgets
        )
        targets = reduce(
            DataFrame.union, (_split_targets(df, i) for i, df in enumerate(allocations))
        )
        quotas = targets.join(
            _find_sampling_thresholds(doc_sizes, targets, materialize_temp),
            ["budget", "source"],
            "left",
        )
        quotas = materialize(quotas.drop("wanted").fillna({"threshold": 0}))
    quotas_by_budget = (
        quotas.filter(F.col("budget") == i).drop("budget") for i in range(len(budgets))
    )
    return [
        Mixture(doc_sizes, budget_quotas, seed) for budget_quotas in quotas_by_budget
    ]
