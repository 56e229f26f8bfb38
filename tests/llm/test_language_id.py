"""Tests for language identification. All pages and URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.language_id import (
    FusionSettings,
    identify_languages,
    identify_page_languages,
)
from quayside.llm.language_profiles import fit_profiles
from quayside.llm.markup import extract_declared_language, extract_visible_text
from quayside.llm.tables import read_corpus_table
from tests.helpers import physical_plan
from tests.llm.samples import make_dataframe


@pytest.fixture(scope="module")
def mirrored(spark):
    """Return two language profiles that assign the same likelihood to `zz`."""
    rows = [
        (1, "aaa aaa zz", "en-GB"),
        (2, "bbb bbb zz", "DE"),
        (3, None, "fr"),
        (4, "x", None),
    ]
    return fit_profiles(make_dataframe(spark, "documents", rows))


def test_text_only_identification_is_accurate_on_held_out_documents(
    spark, generated_corpus
):
    docs = read_corpus_table(spark, generated_corpus, "documents")
    profiles = fit_profiles(docs.filter("doc_id % 2 = 0"), texts_per_language=40)
    signals = {"text": F.col("text"), "declared": F.lit(None), "host": F.lit(None)}
    predictions = identify_languages(docs.filter("doc_id % 2 = 1"), profiles, **signals)
    assert (
        predictions.selectExpr("avg(int(kept AND language = lang))").first()[0] > 0.99
    )


def test_each_signal_resolves_ambiguous_text(spark, mirrored):
    english, german = "aaa " * 30, "bbb " * 30
    cases = [
        ("http://a.example/", '<html lang="de-AT">zz', "de"),
        ("http://me@shop.DE:8080/", "zz", "de"),
        ("http://de.site.test/", "zz", "de"),
        ("http://www.site.test/", "zz", "en"),
        ("http://new.verlag.test/", "zz", "de"),
        ("http://de.site.test/", f'<html lang="de">{english}', "en"),
        (None, german * 5000, "de"),
        ("http://b.example/", None, None),
        ("http://b.example/", '<html lang="en">123', None),
        ("http://b.example/", '<html lang="en">a 漢字漢字', None),
        *[("http://de.site.test/", german, "de")] * 10,
        *[("http://www.site.test/", english, "en")] * 30,
        *[("http://old.verlag.test/", german, "de")] * 10,
    ]
    pages = make_dataframe(
        spark, "pages", [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    rows = identify_page_languages(
        pages, mirrored, FusionSettings(min_confidence=0.5, accepted=("de",))
    )
    rows = rows.sort("page_id").collect()
    assert [row.language for row in rows] == [language for _, _, language in cases]
    assert all(
        row.kept == (row.language == "de") and row.host == "extra" for row in rows
    )


def test_posterior_matches_hierarchical_smoothing(spark, mirrored):
    hosts = (
        ["x.one.test"] * 2 + ["y.one.test"] * 3 + ["two.test"] * 4 + ["far.example"] * 5
    )
    texts = (
        ["bbb " * 99] * 2 + ["aaa " * 99] * 3 + ["bbb " * 99] * 4 + ["aaa " * 99] * 5
    )
    rows = [(1, f"http://{host}/", text) for host, text in zip(hosts, texts)]
    pages = make_dataframe(
        spark, "pages", [*rows, (0, "http://x.one.test/", "<html lang=en>zz")]
    )
    probs = np.array([0.5, 0.5])
    for level_counts in np.array([[0, 5], [4, 0], [0, 3], [2, 0]]):
        probs = (level_counts + 5 * probs) / (level_counts.sum() + 5)
    probs *= [0.1, 0.9]
    page = identify_page_languages(pages, mirrored).filter("page_id = 0").first()
    assert (page.language, page.text_language) == ("en", "de")
    assert page.confidence == pytest.approx(probs[1] / probs.sum())


def test_languages_are_unchanged_when_hosts_exceed_broadcast_limit(spark, mirrored):
    texts = ["aaa zz", "bbb zz", "zz", None]
    rows = [
        (n, f"http://{n if n % 3 else 'hot'}.test/", texts[n % 4]) for n in range(600)
    ]
    pages = make_dataframe(spark, "pages", [*rows, (600, None, "aaa")])
    full_broadcast, split_join = (
        identify_page_languages(pages, mirrored, settings).sort("page_id")
        for settings in (FusionSettings(), FusionSettings(broadcast_bytes=10_000))
    )
    assert "LeftAnti" in physical_plan(split_join) and "LeftAnti" not in physical_plan(
        full_broadcast
    )
    assert split_join.collect() == [
        pytest.approx(tuple(row)) for row in full_broadcast.collect()
    ]


def test_extracts_declared_language_and_strips_boilerplate(spark):
    pages = [
        "<HTML xml:lang='fr'><script>a='</p>'</script><nav>b</nav><!-- c -->text&amp;<p>more",
        '<meta content="es" http-equiv="Content-Language"><p lang="it">text more<style>open',
        "text more",
    ]
    html = F.col("html")
    pages_df = make_dataframe(
        spark, "pages", [(n, None, page) for n, page in enumerate(pages)]
    ).sort("page_id")
    rows = pages_df.select(
        extract_declared_language(html), extract_visible_text(html)
    ).collect()
    assert [(tag, text.split()) for tag, text in rows] == [
        (tag, ["text", "more"]) for tag in ("fr", "es", None)
    ]


def test_preserves_text_in_unclosed_boilerplate_and_custom_elements(spark):
    pages = [
        "<nav-bar>text</nav-bar><p>more",
        "<style-box>text</style-box><script-list>more",
        "<nav>text<footer class=a>more",
        "<nav/>text<NAV id=a>menu</nav >more",
        "<nav>text<script>a='</nav>'</script>more",
        "text<nav>a<nav>b</nav><nav-item>c</nav-item></nav>more",
        "<nav>" * 50_000 + "text<footer>" + "<a>b</a>" * 50_000 + "</footer>more",
    ]
    pages_df = make_dataframe(
        spark, "pages", [(n, None, page) for n, page in enumerate(pages)]
    ).sort("page_id")
    rows = pages_df.select(extract_visible_text(F.col("html"))).collect()
    assert [text.split() for (text,) in rows] == [["text", "more"]] * len(pages)
