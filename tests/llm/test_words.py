"""Tests for batching, sharding and encoding texts in Spark tasks. All texts are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries, words
from quayside.session import overridden
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS

TEXT_BYTES = 20_000


@pytest.fixture
def texts(spark):
    return spark.range(500, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )


def batch_lengths(texts_df) -> list[int]:
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    return [
        row.n for row in words.map_texts(texts_df, count_batch_rows, "n long").collect()
    ]


def test_batches_respect_default_byte_limit(spark, texts):
    spark.conf.unset(words.BATCH_BYTES_CONF_KEY)
    lengths = batch_lengths(texts)
    assert sum(lengths) == 500 and (max(lengths) - 1) * TEXT_BYTES <= words.BATCH_BYTES


def test_batches_respect_session_byte_limit(spark, texts):
    with overridden(spark, {words.BATCH_BYTES_CONF_KEY: "32m"}):
        assert batch_lengths(texts) == [500]


@pytest.mark.parametrize("batch_limit", ["1", "300k", "32m"])
def test_shards_are_filled_across_batches(spark, texts, batch_limit):
    def count_shard_rows(batches):
        for shard_id, rows in words.split_into_shards(batches, 61 * TEXT_BYTES):
            yield pa.record_batch({"shard": [shard_id], "n": [len(rows)]})

    with overridden(spark, {words.BATCH_BYTES_CONF_KEY: batch_limit}):
        shard_sizes = words.map_texts(
            texts, count_shard_rows, "shard long, n long"
        ).collect()
    assert shard_sizes == list(enumerate([60] * 8 + [20]))


@pytest.mark.parametrize(
    "some", [EDGE_CASE_TEXTS * 8, [None, ""]], ids=["several slices", "no words"]
)
def test_shard_slices_share_one_vocabulary(some):
    encoded, counts = words.encode_words(pa.array(some, pa.string()), words.PLAIN_WORD)
    pattern = words.PLAIN_WORD.encode()
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in some]
    assert counts.tolist() == list(map(len, expected))
    assert encoded.dictionary_decode().to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]
    assert len(encoded.dictionary) == len(set().union(*expected))


def test_contamination_is_independent_of_batch_size(spark, odd_corpus):
    expected = queries.benchmark_contamination(spark, odd_corpus).collect()
    with overridden(spark, {words.BATCH_BYTES_CONF_KEY: "1"}):
        assert_same_rows(queries.benchmark_contamination(spark, odd_corpus), expected)


def test_language_model_scores_are_independent_of_batch_size(spark, odd_corpus):
    def collect_scores() -> dict[int, float]:
        scored_df = queries.language_model_scores(spark, odd_corpus)
        return dict(scored_df.select("doc_id", "score").collect())

    expected = collect_scores()
    with overridden(spark, {words.BATCH_BYTES_CONF_KEY: "1"}):
        assert collect_scores() == pytest.approx(expected)
