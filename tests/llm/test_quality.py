from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.crf import ChainCrf, fit_crf
from quayside.llm.quality import (
    RULE_MODEL,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from quayside.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.samples import make_dataframe, make_menu_text, make_prose


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(6, 3))
    labellings = np.array(list(product((0, 1), repeat=6)))
    transition_codes = [
        [2 * a + b for a, b in pairwise(labels)] for labels in labellings
    ]
    transition_counts = np.array(
        [np.bincount(codes, minlength=4) for codes in transition_codes]
    )
    scores = (
        labellings @ features @ model.weights
        + transition_counts @ model.transitions.ravel()
    )
    assert model.decode(features) == labellings[scores.argmax()].tolist()

    probs = np.exp(scores) / np.exp(scores).sum()
    label_marginals, transition_expectations = model.expectations(features[:, None])
    assert label_marginals.ravel() == pytest.approx(probs @ labellings)
    assert transition_expectations.ravel() == pytest.approx(probs @ transition_counts)


def test_crf_learns_feature_and_transition_weights():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(2, size=(3, 200)), 5, axis=0)
    features = (labels - 0.5 + rng.normal(size=labels.shape))[..., None]
    model = fit_crf(
        features, labels, ChainCrf(np.array([-1.0]), np.zeros((2, 2))), precision=1
    )
    decoded = np.array(
        [model.decode(sequence) for sequence in features.swapaxes(0, 1)]
    ).T
    assert (decoded == labels).mean() > ((features[..., 0] > 0) == labels).mean() + 0.08


def test_quality_predictions_are_accurate_on_held_out_documents(
    spark, generated_corpus
):
    docs, labels = (
        read_corpus_table(spark, generated_corpus, n) for n in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assert model is not RULE_MODEL
    predictions = evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    by_label = predictions.filter("n_words >= 50").groupBy("quality")
    pass_rates = dict(by_label.agg(F.expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_labels_lines_and_applies_content_share_threshold(spark):
    text_with_menus = f"{make_menu_text(1, 12)}\n{make_menu_text(2, 12)}\n\n{make_prose(3, 96)}\n{make_menu_text(4, 12)}"
    docs = make_dataframe(
        spark,
        "documents",
        [(1, text_with_menus), (2, f"{make_menu_text(5)}\n{make_prose(6, 36)}")],
    )
    accepted, rejected = evaluate_quality(docs).sort("doc_id").collect()
    assert accepted.is_content == [False, False, None, *[True] * 8, False]
    assert accepted.kept and accepted.content == "\n" + make_prose(3, 96)
    assert (
        not rejected.kept
        and not rejected.rules_failed
        and 0 < rejected.content_share < 0.5
    )


def test_filter_leaves_rows_unmodified_and_evaluates_udf_once(spark):
    docs = make_dataframe(
        spark,
        "documents",
        [(1, make_prose(1)), (1, make_prose(1)), (None, make_prose(2)), (3, None)],
    )
    model = fit_line_model(
        docs, make_dataframe(spark, "labels", [(1, 1), (1, 1), (3, None), (None, 0)])
    )
    filtered = drop_low_quality(docs, model)
    assert model is RULE_MODEL and physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_same_rows(filtered, docs.filter("text IS NOT NULL"))
