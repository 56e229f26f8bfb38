"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The weights are bucketed by the longest context seen in training and the log2
magnitude of its count. They are fitted by expectation-maximisation (EM) on leave-one-out counts:
each training document is excluded from the counts used to predict it.

Every n-gram of every training text is counted, and the model stays distributed. The corpus is split
into shards, and each receives only the counts of the n-grams it contains. N-grams are identified by
64-bit hashes, so even among 10^13 of them fewer than one in a million has a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    sizes_to_offsets,
    occurrence_counts,
    row_indices,
    splitmix64,
)
from quayside.llm.count_exchange import (
    BLOCK_SCHEMA,
    ButterflyRouting,
    exchange_counts,
    compress_integers,
    read_totals,
    unpack,
)
from quayside.llm.words import SPACED_WORD, Texts, map_texts, split_into_shards
from quayside.workspace import scratch_tables, materialize

MAX_ORDER = 5

_SHARD_SCHEMA = (
    "shard long, doc_ids array<long>, trains array<boolean>, lengths binary, tokens binary, "
    "hashes binary, n_tokens long, train_tokens long, train_docs long"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = 1, 2

# Held-out events are grouped by bucket and by their estimates, quantized to half a bit. This bounds
# the size of the table used to fit the weights, regardless of the number of events.
_LEVELS_PER_BIT, _N_LEVELS = 2, 128
_N_MAGNITUDES = 64


@dataclass(frozen=True)
class NgramSettings:
    """Model `order`, EM steps and work unit sizes. The sizes do not affect the result."""

    order: int = 3
    em_steps: int = 100
    shard_bytes: int = 4 * 1024 * 1024
    group_keys: int = 2_000_000
    max_fan_out: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}")


@dataclass(frozen=True)
class _CorpusStats:
    """Counts of documents, tokens and distinct tokens in the training set."""

    n_docs: int
    n_tokens: int
    n_types: int


class _Shard:
    """A batch of tokenized documents, deserialized from one stored row."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.trains = np.array(row["trains"])
        self.lengths = unpack(row["lengths"]).view(np.int64)
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.is_training = np.repeat(self.trains, self.lengths)
        self._tokens = np.frombuffer(row["hashes"], np.uint64)[unpack(row["tokens"])]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        keys = self._tokens
        for _ in range(order - 1):
            keys = splitmix64(self.previous(keys, _START)) + self._tokens
        return np.unique(keys, return_inverse=True)


def _tokenize(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, rows in split_into_shards(batches, shard_bytes):
        words = Texts.of(rows["text"]).lower_ascii().words(SPACED_WORD)
        lengths = words.counts + 1
        is_training = rows["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "trains": [is_training.tolist()],
                "lengths": [compress_integers(lengths)],
                "tokens": [
                    compress_integers(np.insert(words.ids + 1, words.bounds[1:], 0))
                ],
                "hashes": [np.insert(words.vocabulary_hashes(), 0, _END).tobytes()],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_training].sum()],
                "train_docs": [is_training.sum()],
            }
        )


def _count_ngrams(
    order: int, routes: ButterflyRouting, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            shard = _Shard(row)
            keys, key_indices = shard.ngrams(order)
            counts = np.bincount(key_indices[shard.is_training], minlength=len(keys))
            yield from routes.blocks(row["shard"], keys, counts).to_batches()


def _training_counts(
    shard: _Shard, replies: pa.Table, max_order: int, *, deleted: bool = False
) -> list[np.ndarray]:
    """Return per-order n-gram counts at each token, excluding its own document if `deleted`."""
    counts_by_order = []
    for order in range(1, max_order + 1):
        keys, key_indices = shard.ngrams(order)
        counts = read_totals(replies.filter(pc.equal(replies["order"], order)))[
            key_indices
        ]
        if deleted:
            counts -= (
                occurrence_counts(row_indices(shard.lengths) * len(keys) + key_indices)
                * shard.is_training
            )
        counts_by_order.append(counts)
    return counts_by_order


def _estimate_ngram_probabilities(
    shard: _Shard, counts: list[np.ndarray], n_docs: int, n_tokens: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimates, from unigrams upward."""
    buckets = np.where(n_tokens > 0, _N_MAGNITUDES, 0)
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for order in range(2, len(counts) + 1):
        context_counts = shard.previous(counts[order - 2], n_docs)
        estimates.append(counts[order - 1] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _N_MAGNITUDES + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _count_held_out_events(
    order: int, corpus: _CorpusStats, shard: _Shard, replies: pa.Table
) -> pa.Table:
    counts = _training_counts(shard, replies, order, deleted=True)
    n_other_tokens = corpus.n_tokens - np.repeat(
        shard.lengths * shard.trains, shard.lengths
    )
    bin_keys, estimates = _estimate_ngram_probabilities(
        shard, counts, corpus.n_docs - 1, n_other_tokens
    )
    for estimate in estimates:
        bits = -np.log2(estimate, out=np.zeros_like(estimate), where=estimate > 0)
        levels = np.rint(bits * _LEVELS_PER_BIT).astype(np.int64) + (estimate > 0)
        bin_keys = bin_keys * _N_LEVELS + levels.clip(0, _N_LEVELS - 1)
    bin_keys, n_events = np.unique(bin_keys[shard.is_training], return_counts=True)
    buckets, levels = np.divmod(bin_keys, _N_LEVELS**order)
    return pa.table({"bucket": buckets, "levels": levels, "n": n_events})


def fit_interpolation_weights(
    estimates: np.ndarray, n_events: np.ndarray, n_steps: int
) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting rows by `n_events`.

    Each column gets a pseudocount of one, so that no weight reaches 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(n_steps):
        expected_counts = weights * ((n_events / (estimates @ weights)) @ estimates) + 1
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_bucket_weights(
    events_df: DataFrame, corpus: _CorpusStats, settings: NgramSettings
) -> DataFrame:
    """Fit `weights` per `bucket`, covering the uniform distribution and the observed orders."""

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("levels"), histogram["bucket"][0].as_py()
        levels = np.unravel_index(
            histogram["levels"].to_numpy(), [_N_LEVELS] * settings.order
        )
        observed_levels = levels[: bucket // _N_MAGNITUDES]
        estimates = [
            (level > 0) * 2 ** ((1 - level) / _LEVELS_PER_BIT)
            for level in observed_levels
        ]
        estimate_matrix = np.column_stack(
            [np.full(len(histogram), 1 / (corpus.n_types + 1)), *estimates]
        )
        weights = fit_interpolation_weights(
            estimate_matrix, histogram["n"].to_numpy(), settings.em_steps
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histogram_df = events_df.groupBy("bucket", "levels").agg(F.sum("n").alias("n"))
    return histogram_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )


def _build_weight_table(weights_df: DataFrame, order: int) -> np.ndarray:
    """Collect weights by order and bucket. Buckets with no held-out events get equal weights."""
    is_observed = (
        np.arange(order + 1)[:, None]
        <= np.arange((order + 1) * _N_MAGNITUDES) // _N_MAGNITUDES
    )
    table = is_observed / is_observed.sum(axis=0)
    for bucket, weights in weights_df.take(table.shape[1]):
        table[: len(weights), bucket] = weights
    return table


def _score_shard(
    weights: np.ndarray, corpus: _CorpusStats, shard: _Shard, replies: pa.Table
) -> pa.Table:
    counts = _training_counts(shard, replies, len(weights) - 1)
    n_tokens = np.full(len(counts[0]), corpus.n_tokens)
    buckets, estimates = _estimate_ngram_probabilities(
        shard, counts, corpus.n_docs, n_tokens
    )
    components = zip(weights, [1 / (corpus.n_types + 1), *estimates])
    mixture_probs = sum(
        bucket_weights[buckets] * estimate for bucket_weights, estimate in components
    )
    unigram_probs = (counts[0] + 1) / (corpus.n_tokens + corpus.n_types + 1)
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "held_out": ~shard.trains,
            "n_tokens": shard.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, shard.firsts, dtype=np.int64),
            "train_tokens": n_tokens[shard.firsts],
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), shard.firsts),
            "score": np.add.reduceat(np.log10(mixture_probs), shard.firsts),
        }
    )


def _map_shards_with_counts(
    tokens_df: DataFrame,
    replies: DataFrame,
    func: Callable[[_Shard, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard, cogrouped with the replies containing its n-gram counts."""

    def process_shard(rows: pa.Table, shard_replies: pa.Table) -> pa.Table:
        return func(_Shard(*rows.to_pylist()), shard_replies)

    return (
        tokens_df.groupBy("shard")
        .cogroup(replies.groupBy("receiver"))
        .applyInArrow(process_shard, schema)
    )


def score_texts(
    docs_df: DataFrame,
    held_out: Column | None = None,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Train a model on the rows where `held_out` is not true, and score all rows with it.

    Texts are tokenized into words, with A to Z lower-cased, followed by one end token. Each output
    row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (the text's log10 probability), `perplexity` and a baseline `unigram_score` (the log10
    probability under a unigram model with add-one smoothing). A training text's own counts are
    part of the model, so its score is not comparable with that of a held-out text.

    A null or empty text has only the end token, and long texts are not truncated. Every row is
    counted and scored separately, including duplicates and rows with a null `doc_id`. Without
    training data, all scores are 0. Empty input produces empty output.
    """
    spark = docs_df.sparkSession
    order = settings.order
    is_training = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    docs_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        is_training.alias("trains"),
    )
    with scratch_tables(spark) as write_scratch:
        tokens_df = write_scratch(
            map_texts(docs_df, partial(_tokenize, settings.shard_bytes), _SHARD_SCHEMA)
        )
        totals_df = (
            tokens_df.groupBy().sum("n_tokens", "train_docs", "train_tokens").fillna(0)
        )
        n_tokens, train_docs, train_tokens = totals_df.first()
        n_groups = math.ceil(n_tokens / settings.group_keys)
        n_groups = max(n_groups, spark.sparkContext.defaultParallelism)
        routes = ButterflyRouting.among(n_groups, settings.max_fan_out)

        # Process orders sequentially, so that only one order's keys are on disk at a time.
        replies_by_order = []
        for n in range(1, order + 1):
            blocks_df = tokens_df.mapInArrow(
                partial(_count_ngrams, n, routes), BLOCK_SCHEMA
            )
            replies_by_order.append(
                write_scratch(
                    exchange_counts(blocks_df, routes).withColumn("order", F.lit(n))
                )
            )
        replies_df = reduce(DataFrame.union, replies_by_order)
        (n_types,) = replies_by_order[0].groupBy().sum("n_counted").fillna(0).first()
        corpus = _CorpusStats(train_docs, train_tokens, n_types)

        count_events = partial(_count_held_out_events, order, corpus)
        events_df = _map_shards_with_counts(
            tokens_df, replies_df, count_events, "bucket long, levels long, n long"
        )
        weights = _build_weight_table(
            write_scratch(_fit_bucket_weights(events_df, corpus, settings)), order
        )
        scores_df = materialize(
            _map_shards_with_counts(
                tokens_df,
                replies_df,
                partial(_score_shard, weights, corpus),
                _SCORE_SCHEMA,
            )
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
