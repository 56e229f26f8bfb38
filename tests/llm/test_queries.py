"""Test every corpus query against a Python reference on generated, edge-case and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pytest
from tokenizers import Tokenizer

from quayside.llm import queries
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import SCHEMAS, read_rows


def read_texts_by_id(corpus: str) -> dict[int, str | None]:
    return {doc_id: text for doc_id, text, *_ in read_rows(corpus, "documents")}


def collect_checked_rows(df, expected_schema: str) -> list:
    """Assert that the DataFrame has exactly the expected schema, then collect its rows."""
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema
    return df.collect()


def run_sql(statement: str, corpus: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        return conn.execute(statement).fetchall()


def test_license_scan(spark, corpus):
    rows = collect_checked_rows(
        queries.license_scan(spark, corpus),
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )
    expected = [
        (i, *brute_force.common_license_phrases(t))
        for i, t in read_texts_by_id(corpus).items()
    ]
    assert_same_rows((row[:6] for row in rows), expected)
    for row in rows:
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            "",
            *labels,
        }
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_quality_verdicts(spark, corpus):
    rows = collect_checked_rows(
        queries.quality_verdicts(spark, corpus),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double",
    )
    expected = [
        (i, *brute_force.repetition_metrics(text))
        for i, text in read_texts_by_id(corpus).items()
    ]
    assert_same_rows((row[:7] for row in rows), expected)
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5) for row in rows
    )


def test_formatted_chats(spark, corpus):
    rows = collect_checked_rows(
        queries.formatted_chats(spark, corpus),
        "conv_id bigint, part bigint, n_turns bigint, n_merged bigint, n_relabelled bigint, "
        "n_inserted bigint, cost double, "
        "messages array<struct<role:string,text:string,continued:boolean>>, rendered string",
    )
    turns = set(read_rows(corpus, "conversations"))
    assert {row.conv_id: row.n_turns for row in rows} == Counter(
        turn[0] for turn in turns
    )
    rendered = {row.conv_id: row.rendered for row in rows}
    assert all((text or "") in rendered[conv_id] for conv_id, _, _, text in turns)
    for row in rows:
        assert re.fullmatch(
            "s?(ua)+", "".join(message.role[0] for message in row.messages)
        )


def test_near_duplicate_classes(spark, corpus):
    rows = collect_checked_rows(
        queries.near_duplicate_classes(spark, corpus),
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    )
    assert_same_rows(
        rows, brute_force.duplicate_clusters(read_texts_by_id(corpus), width=2)
    )
    assert_same_rows(rows, run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, corpus))


def test_corpus_languages(spark, corpus):
    rows = collect_checked_rows(
        queries.corpus_languages(spark, corpus),
        "doc_id bigint, page_id bigint, language string, confidence double, "
        "text_language string, kept boolean",
    )
    rows_by_doc_id = {row.doc_id: row for row in rows if row.page_id is None}
    assert rows_by_doc_id.keys() == read_texts_by_id(corpus).keys()
    for doc_id, text, language, *_ in read_rows(corpus, "documents"):
        if len(set(brute_force.split_on_whitespace(text))) > 20:
            assert (
                rows_by_doc_id[doc_id].kept
                and rows_by_doc_id[doc_id].language == language
            )

    rows = [row for row in rows if row.doc_id is None]
    pages = {page_id: html or "" for page_id, _, html in read_rows(corpus, "pages")}
    assert sorted(row.page_id for row in rows) == sorted(pages)
    lang_matches = [re.search('lang="(..)', pages[row.page_id]) for row in rows]
    declared = [(row, match[1]) for row, match in zip(rows, lang_matches) if match]
    if declared:
        text_accuracy = fmean(
            row.text_language == language for row, language in declared
        )
        assert (
            fmean(row.language == language for row, language in declared)
            >= text_accuracy
            > 0.97
        )


def test_benchmark_contamination(spark, corpus):
    rows = collect_checked_rows(
        queries.benchmark_contamination(spark, corpus),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
    )
    assert_same_rows(rows, run_sql(queries.CONTAMINATION_SQL, corpus))
    assert not rows or any(row.contaminated for row in rows)


def test_token_counts(spark, corpus, tokenizer_file):
    rows = collect_checked_rows(
        queries.token_counts(spark, corpus),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in read_texts_by_id(corpus).items():
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024))
    assert_same_rows(rows, expected)


def test_source_mixture(spark, corpus):
    rows = collect_checked_rows(
        queries.source_mixture(spark, corpus),
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
        "source string, copies bigint",
    )
    documents = read_rows(corpus, "documents")
    expected = [
        (i, len(brute_force.split_on_whitespace(text)), s)
        for i, text, _, s, _ in documents
    ]
    assert_same_rows(((row.doc_id, row.size, row.source) for row in rows), expected)
    sizes = Counter()
    for _, size, source in expected:
        sizes[source] += size
    for source, target in brute_force.mixture_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in rows
    )


def test_url_verdicts(spark, corpus):
    rows = collect_checked_rows(
        queries.url_verdicts(spark, corpus),
        "page_id bigint, host string, path string, rule string, verdict string, score double, "
        "block_probability double",
    )
    expected = [
        (i, *brute_force.match_url_rule(url))
        for i, url, _ in read_rows(corpus, "pages")
    ]
    assert_same_rows(((*row[:4], row.rule and row.verdict) for row in rows), expected)
    assert {row.verdict for row in rows} <= {"allow", "block"}


def test_language_model_scores(spark, corpus):
    rows = collect_checked_rows(
        queries.language_model_scores(spark, corpus),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, perplexity double",
    )
    texts = read_texts_by_id(corpus)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    assert_same_rows((row[:2] for row in rows), held_out.items())
    model = brute_force.DeletedInterpolation(
        [texts[i] for i in texts if not held_out[i]], order=1
    )
    for row in rows:
        assert row[2:6] == pytest.approx(
            model.unigram_measures(texts[row.doc_id]), rel=1e-9
        )
        assert row.score < 0
    if len(rows) > 100:
        assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
