"""Queries that run each operator on a full corpus table with production settings.

Each is called as `query(spark, data_dir)`.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.chat import format_chats
from quayside.llm.decontamination import measure_contamination
from quayside.llm.language_id import (
    identify_document_languages,
    identify_page_languages,
)
from quayside.llm.language_model import score_texts
from quayside.llm.language_profiles import fit_profiles
from quayside.llm.license_rules import COMMON_PHRASES, RULES
from quayside.llm.licenses import scan_licenses
from quayside.llm.mixing import Mixture, plan_mixtures, weight_round_robin
from quayside.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from quayside.llm.quality import fit_line_model, evaluate_quality
from quayside.llm.tables import read_corpus_table
from quayside.llm.token_counts import count_tokens
from quayside.llm.transducer import MergeTable
from quayside.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from quayside.llm.words import PLAIN_WORD, SPACED_WORD

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _word_ngrams_sql(table: str, word_pattern: str, n: int) -> str:
    """Build a DuckDB subquery that returns the word n-grams of a table's ASCII-lowercased texts.

    There is one row per word, with the source row's `id` and `n_words`, the word's position
    (`start`), and the n-gram of up to `n` words that begins there (`run`).
    """
    lowered = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""(
        SELECT id, start, count(*) OVER (PARTITION BY row_no) AS n_words,
               list(word) OVER (
                   PARTITION BY row_no ORDER BY start
                   ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
               ) AS run
        FROM (
            SELECT id, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start
            FROM (
                SELECT #1 AS id, row_number() OVER () AS row_no,
                       regexp_extract_all({lowered}, '{word_pattern}') AS words
                FROM {table}
            )
        )
    )"""


def training_mixture(docs: DataFrame) -> Mixture:
    """Plan a training mixture 1.5 times the size of the corpus.

    Sources get weights 5, 2 and 1 in round-robin order and are capped at two passes each.
    """
    (mixture,) = plan_mixtures(docs, weight_round_robin(5, 2, 1), [1.5], max_passes=2)
    return mixture


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and baseline matches of the three common phrases."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    common_rule_ids = [RULES.index(rule) for rule in COMMON_PHRASES]
    baseline = F.filter(
        "detections", lambda detection: detection["rule"].isin(common_rule_ids)
    )
    return scanned.withColumn("base", baseline).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, content ratio and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("rules_failed").alias("base_failed"),
        "kept",
        "content_share",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and return it both as messages and as ChatML."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


NEAR_DUPLICATE_CLASSES_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT id AS doc_id, array_to_string(run, ' ') AS shingle
        FROM {_word_ngrams_sql("documents", SPACED_WORD, 2)}
        WHERE len(run) = least(n_words, 2)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ), links AS (
        SELECT one.doc_id AS doc_id, other.doc_id AS partner
        FROM (shingles JOIN sizes USING (doc_id)) AS one
        JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n, other.n
        HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))
    ), reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, n AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id)
    GROUP BY doc_id, n
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilaritySettings(shingle_words=2))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Rows have a `doc_id` or a `page_id`."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    profiles = fit_profiles(docs)
    result_cols = ["language", "confidence", "text_language", "kept"]
    doc_languages = identify_document_languages(docs, profiles).select(
        "doc_id", *result_cols
    )
    page_languages = identify_page_languages(pages, profiles).select(
        "page_id", *result_cols
    )
    combined = doc_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", "page_id", *result_cols)


CONTAMINATION_SQL = f"""
    WITH runs AS {_word_ngrams_sql("documents", PLAIN_WORD, 13)}, windows AS (
        SELECT CAST(id AS VARCHAR) AS item, len(run) AS width, run AS phrase
        FROM {_word_ngrams_sql("benchmark", PLAIN_WORD, 13)}
        WHERE len(run) = least(n_words, 13)
    ), hits AS (
        SELECT id AS doc_id, item, unnest(range(start, start + width)) AS word
        FROM (SELECT *, run[:width] AS phrase FROM runs, (SELECT DISTINCT width FROM windows))
        JOIN windows USING (width, phrase)
    ), sizes AS (
        SELECT doc_id, count(start) AS n_words FROM documents LEFT JOIN runs ON id = doc_id
        GROUP BY doc_id
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM sizes LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window.

    `tokenizer_dir` holds the tokenizer files. It defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    merges = MergeTable.load(os.path.join(resolved_dir, TOKENIZER_FILE))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), merges)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mixture, along with its source's target."""
    report = training_mixture(read_corpus_table(spark, data_dir, "documents")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to models trained on them."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_corpus_table(spark, data_dir, "documents"), is_held_out)
    return scores.withColumnRenamed("unigram_score", "base_score")
