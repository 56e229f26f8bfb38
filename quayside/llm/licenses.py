"""Detect license statements with ordered signature rules, using only built-in Spark functions.

A keyword prefilter limits each text to the rules whose keyword it contains. Most texts contain no
keywords, so the only regular expression run on them is the tokenizer. Only match positions are
shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.license_rules import RULES, Rule
from quayside.llm.words import PLAIN_WORD, lower_ascii

_RULE_TABLE_SCHEMA = (
    "array<struct<rule int, label string, priority int, keyword string, regex string>>"
)

# `row` distinguishes duplicate rows. It can change on a task retry, so it is not a shuffle key.
_ROUTING_KEY = ["doc_id", "n_words"]
_ROW_KEY = [*_ROUTING_KEY, "row"]


def _tag_word_positions(words: Column) -> Column:
    """Join words as `<0>all<1>rights<2>`, so that each regex match includes its position."""
    tagged_words = F.transform(
        words, lambda word, index: F.concat(word, F.lit("<"), index + 1, F.lit(">"))
    )
    return F.concat(F.lit("<0>"), F.array_join(tagged_words, ""))


def _build_rule_table(rules: Sequence[Rule]) -> Column:
    """Build a constant array of rules. The regexes use lookahead so that matches can overlap."""
    entries = [
        {
            "rule": rule_index,
            "label": rule.label,
            "priority": rule.priority,
            "keyword": rule.keyword,
            "regex": r"<(?=(\d++>(?:"
            + rule.pattern(r"(?:<\d++>)", "[^<]++")
            + r")<\d++))",
        }
        for rule_index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), _RULE_TABLE_SCHEMA)


def _matches(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, and one row with a null `rule` for each unmatched text."""
    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    has_keyword = F.size("keywords") > 0

    def extract_matches(rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("numbered", rule["regex"], 1),
            lambda match: F.struct(
                F.substring_index(match, ">", 1).cast("long").alias("first_word"),
                F.substring_index(match, "<", -1).cast("long").alias("end_word"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    candidate_rules = F.filter(
        _build_rule_table(rules),
        lambda rule: F.array_contains("keywords", rule["keyword"]),
    )
    matches = F.flatten(F.transform(candidate_rules, extract_matches))
    # Create `numbered` with `explode` so it is not inlined into `matches` and recomputed per rule.
    return (
        docs_df.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.regexp_extract_all(text, F.lit(PLAIN_WORD), 0).alias("words"),
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("keywords", F.array_intersect("words", keywords))
        .withColumn(
            "numbered",
            F.explode(
                F.array(F.when(has_keyword, _tag_word_positions(F.col("words"))))
            ),
        )
        .select(*_ROW_KEY, F.inline_outer(F.when(has_keyword, matches)))
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag matches contained in another of equal or higher priority, in a single window pass."""
    sort_keys = ["first_word", F.desc("end_word"), F.desc("priority"), "rule"]
    window = Window.partitionBy(_ROW_KEY).orderBy(*sort_keys)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    priority = F.col("priority")
    end = F.col("end_word")
    containment_checks = (
        F.when(
            priority == level,
            F.max(F.when(priority >= level, end)).over(preceding_window) >= end,
        )
        for level in sorted(map(int, priorities))
    )
    return F.coalesce(*containment_checks, F.lit(False))


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses and return `doc_id`, `n_words`, `detections`, `labels` and `score` per row.

    `detections` lists every match in text order: `first_word`, `end_word` (exclusive), `rule` (its
    index in `rules`), `label`, `priority` and whether it is `suppressed` by an enclosing match of
    equal or higher priority. Ties on span and priority go to the earlier rule. `labels` holds the
    sorted distinct labels of unsuppressed matches. `score` is the highest matched priority divided
    by the highest priority in `rules`.

    A null or empty text has no words, no labels and score 0, and long texts are not truncated.
    Every row is scanned separately, including duplicates and rows with a null `doc_id`. Empty input
    produces empty output.
    """
    priorities = {rule.priority for rule in rules}
    matches_df = _matches(docs_df, rules).repartition(*_ROUTING_KEY)
    detection = F.struct(
        "first_word", "end_word", "rule", "label", "priority", "suppressed"
    )
    detection = F.when(F.col("rule").isNotNull(), detection)
    label = F.when(~F.col("suppressed"), F.col("label"))
    return (
        matches_df.withColumn("suppressed", _is_suppressed(priorities))
        .groupBy(_ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(detection)).alias("detections"),
            F.sort_array(F.collect_set(label)).alias("labels"),
            (F.coalesce(F.max("priority"), F.lit(0)) / float(max(priorities))).alias(
                "score"
            ),
        )
        .drop("row")
    )
