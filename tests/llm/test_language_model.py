from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.count_exchange import ButterflyRouting, compress_integers, unpack
from quayside.llm.language_model import (
    NgramSettings,
    fit_interpolation_weights,
    score_texts,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe


def make_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = [rng.randrange(3), 0]
    for _ in range(rng.randint(0, 40)):
        words.append(
            (words[-1] + 2 * words[-2]) % 7 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(f"W{word}" for word in words)


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 0, 2**63]])
def test_integer_compression_round_trips(values):
    assert unpack(compress_integers(np.array(values, np.uint64))).tolist() == values


def test_routing_respects_max_fan_out():
    routing = ButterflyRouting.among(10**7, max_fan_out=4096)
    keys = np.unique(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    assert routing.n_hops == 2 and len(routing.blocks(5, keys, keys % 3)) <= 4096


def test_expectation_maximisation_recovers_known_mixture_weights():
    estimates = np.array([[0.5, 0.1], [0.4, 0.2], [0.1, 0.7]])
    weights = fit_interpolation_weights(
        estimates, 1e7 * estimates @ [0.3, 0.7], n_steps=200
    )
    assert weights == pytest.approx([0.3, 0.7], abs=1e-4)


@pytest.mark.parametrize(
    "settings",
    [
        NgramSettings(3, 20),
        NgramSettings(2, 20, shard_bytes=2000, group_keys=400, max_fan_out=2),
    ],
    ids=["one hop", "three hops"],
)
def test_scores_match_reference_deleted_interpolation(spark, settings):
    rows = [
        *((n, make_markov_text(n)) for n in range(120)),
        (3, make_markov_text(3)),
        (None, "w1 w0"),
        (200, None),
    ]
    rows += [(201, "never seen"), (202, "")]
    model = brute_force.DeletedInterpolation(
        [t for i, t in rows if (i or 0) < 100], settings.order
    )
    model.fit(settings.em_steps)
    docs = make_dataframe(spark, "documents", rows)
    scored = score_texts(docs, F.col("doc_id") >= 100, settings).collect()
    assert_same_rows(
        (row[:2] for row in scored), ((i, (i or 0) >= 100) for i, _ in rows)
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        assert row[2:6] == pytest.approx(model.unigram_measures(text))
        assert row.score == pytest.approx(model.score(text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert sum(row.score - row.unigram_score for row in scored if row.held_out) > 0


def test_scores_are_zero_without_training_data(spark):
    docs = make_dataframe(spark, "documents", [(1, "a b")])
    scored = score_texts(docs, F.lit(True), NgramSettings(order=2))
    assert_same_rows(scored, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
