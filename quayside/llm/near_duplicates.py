"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

No step enumerates all pairs within a duplicate cluster, regardless of its size:

1. Texts with identical shingle sets are deduplicated into one node.
2. Nodes whose sketches match on a full band share a bucket. Each is verified only against the
   bucket's lowest node ID, and the resulting edges are grouped into connected components.
3. Buckets that still contain multiple components are split into tiles of bounded size. Within a
   tile, pairs from different components are pruned using two bounds with no false negatives, and
   the few remaining candidates are verified.

The resulting components are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quayside.llm import sketches
from quayside.llm.arrays import bounded_slices
from quayside.llm.words import SLICE_BYTES, map_texts, apply_text_udf, text_sizes
from quayside.operators.components import connected_components
from quayside.operators.partitioning import broadcast_if_small
from quayside.workspace import scratch_tables, materialize

_SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: binary, bands: array<long>, parity: binary>"
)
_PAIR_SCHEMA = StructType().add("one", LongType()).add("other", LongType())

_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent. The sketch has `n_bands` bands of `band_bins` bins. Each side of
    a tile holds about `tile_nodes` nodes; the tile size does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 48
    band_bins: int = 6
    tile_nodes: int = 256

    @property
    def miss_chance(self) -> float:
        """Probability that a pair exactly at the threshold shares no bucket (5e-7 by default)."""
        return (1 - (self.min_percent / 100) ** self.band_bins) ** self.n_bands

    def allows(self, total_size: ArrayLike, diff_size: ArrayLike) -> ArrayLike:
        """Check the Jaccard threshold given two sets' total size and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.min_percent * (
            total_size + diff_size
        )


def _compute_sketches(similarity: SimilaritySettings, texts: pa.Array) -> pa.Array:
    shingle_sets = sketches.hashed_shingles(texts, similarity.shingle_words)
    bins = sketches.fast_sketches(
        shingle_sets, similarity.n_bands * similarity.band_bins
    )
    fields = {
        "n_shingles": pa.array(shingle_sets.sizes),
        "digest": sketches.compute_set_digests(shingle_sets),
        "bands": sketches.band_keys(bins, similarity.n_bands),
        "parity": sketches.parities(shingle_sets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _filter_similar_pairs(
    similarity: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = text_sizes(batch["one_text"]) + text_sizes(batch["other_text"])
        for chunk in bounded_slices(sizes, 2 * SLICE_BYTES):
            pairs = batch[chunk]
            texts = pa.concat_arrays(
                [pairs["one_text"], pairs["other_text"]]
            ).dictionary_encode()
            shingle_sets = sketches.exact_shingles(
                texts.dictionary, similarity.shingle_words
            ).each()
            is_similar = [
                similarity.allows(
                    len(shingle_sets[left]) + len(shingle_sets[right]),
                    len(
                        np.setxor1d(
                            shingle_sets[left], shingle_sets[right], assume_unique=True
                        )
                    ),
                )
                for left, right in texts.indices.to_numpy().reshape(2, -1).T.tolist()
            ]
            yield pairs.select(_PAIR_SCHEMA.names).filter(pa.array(is_similar))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, using unhashed shingles rebuilt from the texts."""
    for side in _PAIR_SCHEMA.names:
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return map_texts(pairs, partial(_filter_similar_pairs, similarity), _PAIR_SCHEMA)


def _link_to_bucket_pivots(
    nodes: DataFrame, materialize_temp: _Materializer
) -> DataFrame:
    """Pair the `pivot` (lowest node ID) of each `bucket` with every other `node` in it."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = broadcast_if_small(
        materialize_temp(buckets.filter(F.col("n") > 1))
    )
    return node_buckets.join(shared_buckets, "bucket").filter(
        F.col("node") != F.col("pivot")
    )


def _build_tiles(
    members: DataFrame,
    nodes: DataFrame,
    tile_nodes: int,
    materialize_temp: _Materializer,
) -> DataFrame:
    """Split multi-component buckets into blocks and return one row of `members` per block pair.

    The blocks of a bucket's largest component come last and are not paired with each other.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("n"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    n_minor = F.ceil((F.col("n") - F.col("largest.count")) / tile_nodes)
    mixed_buckets = buckets.filter(n_minor > 0).select(
        "bucket",
        F.col("largest.component").alias("major"),
        n_minor.alias("n_minor"),
        F.ceil(F.col("largest.count") / tile_nodes).alias("n_major"),
    )
    n_minor = F.col("n_minor")
    n_major = F.col("n_major")
    node_hash = F.xxhash64("node")
    in_major = F.col("component") == F.col("major")
    block = F.when(in_major, n_minor + F.pmod(node_hash, n_major)).otherwise(
        F.pmod(node_hash, n_minor)
    )
    n_partners = F.when(in_major, n_minor).otherwise(n_minor + n_major)
    member = F.struct("n_shingles", "node", "component", "parity", "block")
    return (
        members.join(broadcast_if_small(materialize_temp(mixed_buckets)), "bucket")
        .join(nodes.select("node", "n_shingles", "parity"), "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .groupBy(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        .agg(F.collect_list(member).alias("members"))
    )


class _TileBlock:
    """Members of a tile block that have the same parity bitmap width."""

    def __init__(self, members: list[tuple]) -> None:
        *numeric_columns, self.parities = zip(*members)
        self.sizes, self.nodes, self.components = map(np.array, numeric_columns)


def _find_tile_candidates(
    similarity: SimilaritySettings, low: int, high: int, members: list[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from different components that pass both the size and parity filters."""
    blocks = {low: defaultdict(list), high: defaultdict(list)}
    for *member, parity, block in map(dict.values, members):
        blocks[block][len(parity)].append((*member, parity))
    for left, right in product(
        *(map(_TileBlock, blocks[block].values()) for block in (low, high))
    ):
        size_bound = np.abs(left.sizes[:, None] - right.sizes)
        min_diff_size = np.maximum(
            size_bound,
            sketches.symmetric_difference_lower_bounds(left.parities, right.parities),
        )
        is_candidate = similarity.allows(
            left.sizes[:, None] + right.sizes, min_diff_size
        )
        is_candidate &= left.components[:, None] != right.components
        if low == high:
            is_candidate &= left.nodes[:, None] < right.nodes
        left_idx, right_idx = np.nonzero(is_candidate)
        if len(left_idx):
            yield pa.record_batch(
                [left.nodes[left_idx], right.nodes[right_idx]], _PAIR_SCHEMA.names
            )


def _find_candidate_pairs(
    similarity: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in zip(batch["low"], batch["high"], batch["members"]):
            yield from _find_tile_candidates(
                similarity, *(value.as_py() for value in tile)
            )


def _find_duplicate_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    materialize_temp: _Materializer,
) -> DataFrame:
    """Return the connected `component` of each `node` that matches at least one other node."""
    pivot_links = materialize_temp(_link_to_bucket_pivots(nodes, materialize_temp))
    pairs = materialize_temp(
        pivot_links.select("pivot", "node").toDF(*_PAIR_SCHEMA.names).distinct()
    )
    candidate_ids = materialize_temp(
        pairs.select(F.explode(F.array(*_PAIR_SCHEMA.names)).alias("doc_id")).distinct()
    )
    texts = materialize_temp(
        docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").distinct()
    )
    components = connected_components(_verify_pairs(pairs, texts, similarity))

    members = pivot_links.filter(F.col("n") > 2).join(components, "node", "left")
    members = members.select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    tiles = _build_tiles(
        materialize_temp(members), nodes, similarity.tile_nodes, materialize_temp
    )
    pairs = materialize_temp(
        tiles.mapInArrow(
            partial(_find_candidate_pairs, similarity), _PAIR_SCHEMA
        ).distinct()
    )
    edges = materialize_temp(_verify_pairs(pairs, texts, similarity))
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than the
    shingle size forms a single shingle, and long text is not truncated. `component_id` is the
    lowest `doc_id` in the connected component. As a tiebreaker, that document is marked `kept`.

    Null or blank text has no shingles. Such rows, and rows with a null `doc_id`, match nothing and
    are kept. Duplicate rows get identical results. Different texts with the same ID may merge
    their components. Empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketch = apply_text_udf(
        F.col("text"), partial(_compute_sketches, similarity), _SKETCH_SCHEMA
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with scratch_tables(docs.sparkSession) as materialize_temp:
        doc_sketches = materialize_temp(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "bands", "parity")
        )
        by_digest = doc_sketches.filter(is_matchable).groupBy("digest")
        nodes = materialize_temp(
            by_digest.agg(F.min("doc_id").alias("node"), *sketch_aggs)
        )
        components = _find_duplicate_components(
            docs, nodes, similarity, materialize_temp
        )
        digest_components = materialize_temp(
            nodes.select("digest", "node").join(components, "node", "left")
        )
        component = F.coalesce(
            F.when(is_matchable, F.coalesce("component", "node")), "doc_id"
        )
        return materialize(
            doc_sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same `doc_id` and `text` are deduplicated to one row.
    """
    id_stats = find_near_duplicates(docs, similarity).groupBy(
        F.col("doc_id").alias("id")
    )
    id_stats = id_stats.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("n_rows") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
