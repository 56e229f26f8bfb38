"""Tests for the URL filter. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quayside import workspace
from quayside.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.helpers import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.samples import make_dataframe

WORDS = {
    BLOCK: "casino bets win pills cheap bonus".split(),
    ALLOW: "docs wiki news study".split(),
}
RULES = [UrlRule(BLOCK, "bad.example"), UrlRule(ALLOW, "good.example")]


def make_urls(verdict: str, domain: str, n_urls: int) -> list[str]:
    rng = random.Random(domain)
    paths = ("-".join(rng.choices(WORDS[verdict], k=4)) for _ in range(n_urls))
    return [f"http://{domain}.example/{path}/{n}" for n, path in enumerate(paths)]


def test_scores_match_smoothed_log_ratio_and_generalize_to_unmatched_hosts(
    spark, monkeypatch
):
    plans, write_table = [], workspace.write_table

    def write_table_spy(df, folder):
        plans.append(physical_plan(df))
        return write_table(df, folder)

    monkeypatch.setattr(workspace, "write_table", write_table_spy)
    labeled = {
        BLOCK: make_urls(BLOCK, "bad", 150),
        ALLOW: make_urls(ALLOW, "good", 150),
    }
    unmatched = {
        url: verdict for verdict in WORDS for url in make_urls(verdict, "other", 30)
    }
    urls = [
        *labeled[BLOCK],
        *labeled[ALLOW],
        *unmatched,
        *labeled[BLOCK][:1] * 100,
        "É😀\n",
    ]
    pages_df = make_dataframe(spark, "pages", list(enumerate(urls)))
    classified_df = classify_urls(pages_df, RULES, UrlModel(max_context=3))
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(classified_df) + "".join(plans)
    )

    training_set = pages_df.where(
        F.pmod(F.xxhash64(F.unhex(F.md5("url"))), F.lit(5)) != 0
    )
    training_set = {row.url for row in training_set.collect()}
    block_model, allow_model = (
        brute_force.WittenBell(list(training_set & set(labeled[v])), 3) for v in labeled
    )
    for row in classified_df.collect():
        url = urls[row.page_id]
        log_ratio = block_model.mean_log_chance(url) - allow_model.mean_log_chance(url)
        assert row.score == pytest.approx(log_ratio, abs=1e-5)
        if url in unmatched:
            assert (row.rule, row.verdict) == (None, unmatched[url])
            assert row.block_probability == pytest.approx(
                int(unmatched[url] == BLOCK), abs=0.05
            )


def test_models_too_large_to_broadcast_give_the_same_scores(spark):
    urls = (
        make_urls(BLOCK, "bad", 80)
        + make_urls(ALLOW, "good", 80)
        + make_urls(BLOCK, "new", 20)
    )
    pages_df = make_dataframe(spark, "pages", list(enumerate([*urls, None])))
    low_threshold_df = classify_urls(pages_df, RULES, UrlModel(broadcast_bytes=30_000))
    assert_same_rows(low_threshold_df, classify_urls(pages_df, RULES))


def test_tied_rules_block_and_unmatched_urls_are_allowed_without_both_classes(spark):
    rows = [
        (1, "http://a.test/"),
        (1, "http://a.test/"),
        (None, "http://b.test/"),
        (None, None),
    ]
    classified_df = classify_urls(
        make_dataframe(spark, "pages", rows),
        [UrlRule(v, "a.test") for v in (ALLOW, BLOCK)],
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict", "block_probability"),
        [(1, BLOCK, None)] * 2 + [(None, ALLOW, None)] * 2,
    )
