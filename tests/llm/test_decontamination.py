from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
    measure_contamination_from_index,
)
from quayside.llm.phrase_index import build_index, find_passages
from quayside.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import BENCHMARK_TEXT, make_dataframe, make_prose

_RNG = random.Random(5)
TEXTS = [" ".join(_RNG.choices("aabbcde", k=_RNG.randint(0, 40))) for _ in range(150)]
BENCHMARK_ITEMS = [
    (n, " ".join(_RNG.choices("abcdef", k=_RNG.randint(2, 7)))) for n in range(14)
]


@pytest.fixture(scope="module")
def index(spark):
    return materialize(
        build_index(
            make_dataframe(spark, "documents", list(enumerate(TEXTS))), shard_bytes=3000
        )
    )


def test_indexes_every_word_and_shards_frequent_term_postings(index):
    n_postings = index.agg(F.sum(F.size("positions"))).first()[0]
    assert n_postings == sum(len(text.split()) for text in TEXTS)
    assert index.filter("term = binary('a')").count() > 5


@pytest.mark.parametrize(("window_words", "slop"), [(4, 0), (1, 0), (4, 1), (5, 3)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, index, window_words, slop
):
    rule = ContaminationRule(window_words, slop)
    rows = (
        measure_contamination_from_index(
            index, make_dataframe(spark, "benchmark", BENCHMARK_ITEMS), rule
        )
        .sort("doc_id")
        .collect()
    )
    expected = [
        brute_force.contamination_metrics(text, BENCHMARK_ITEMS, window_words, slop)
        for text in TEXTS
    ]
    assert [row[1:] for row in rows] == expected


def test_benchmark_block_size_does_not_affect_passages(spark, index):
    benchmark = make_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    blockwise_passages = find_passages(
        index, benchmark, window_words=3, block_bytes=200
    )
    assert_same_rows(
        blockwise_passages, find_passages(index, benchmark, window_words=3)
    )


def test_merges_overlapping_matches_within_document_boundaries(spark):
    docs = make_dataframe(
        spark, "documents", [(1, "x A, b; c d! y a b c a b"), (2, "c")]
    ).sort("doc_id")
    index = materialize(build_index(docs.coalesce(1)))
    passages = find_passages(
        index, make_dataframe(spark, "benchmark", [(7, "a b c d")]), window_words=3
    )
    assert_same_rows(passages.drop("shard", "slot"), [(1, "7", 1, 5), (1, "7", 6, 9)])


def test_evaluates_null_id_and_duplicate_rows_independently(spark):
    at_threshold = BENCHMARK_TEXT + " x" * 570
    below_threshold = BENCHMARK_TEXT + " x" * 571
    rows = [(1, at_threshold)] * 2 + [
        (2, below_threshold),
        (None, BENCHMARK_TEXT),
        (None, make_prose(1)),
        (3, None),
    ]
    docs = make_dataframe(spark, "documents", rows)
    benchmark = make_dataframe(spark, "benchmark", [(None, BENCHMARK_TEXT)])
    assert_same_rows(
        measure_contamination(docs, benchmark).selectExpr(
            "doc_id", "n_hit", "size(item_ids)"
        ),
        [(1, 30, 0), (1, 30, 0), (2, 30, 0), (None, 30, 0), (None, 0, 0), (3, 0, 0)],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), [rows[2], rows[4], rows[5]])
