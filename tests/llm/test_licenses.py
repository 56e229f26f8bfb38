"""Tests for license scanning. All license statements are synthetic."""

from __future__ import annotations

import re

import pytest

from quayside.llm.license_rules import RULES, Priority, Rule
from quayside.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.samples import make_dataframe

LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Photo: CC BY. Text: CC BY-ND.": ["cc-by", "cc-by-nd"],
    "Under the GNU Lesser General Public License, version 3.": ["lgpl-3.0"],
    "See the GNU Affero General Public License.": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT\n * License. All rights reserved.": ["mit", "reserved"],
    "Neither the name of Acme nor its staff may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "Tous droits réservés.": ["reserved"],
    "Mit dem General kam ein Apache, and a reserved public.": [],
}


def detections(text: str) -> list[tuple]:
    """Match every rule at every word without a prefilter, then check all pairs for suppression."""
    words = brute_force.normalized_words(text)
    matches = [
        (start, start + len(match[0].split()), rule_idx, rule.label, rule.priority)
        for rule_idx, rule in enumerate(RULES)
        for start in range(len(words))
        if (
            match := re.match(
                rule.pattern(" ", "[^ ]+") + " ", " ".join(words[start:]) + " "
            )
        )
    ]

    def suppresses(outer: tuple, inner: tuple) -> bool:
        dominates = (
            outer[0] <= inner[0] and inner[1] <= outer[1] and outer[4] >= inner[4]
        )
        is_tie = outer[:2] == inner[:2] and outer[4] == inner[4]
        return dominates and (outer[2] < inner[2] if is_tie else True)

    return sorted((*m, any(suppresses(other, m) for other in matches)) for m in matches)


def test_most_specific_match_wins_and_prefilter_drops_no_matches(spark):
    texts = [*LICENSE_STATEMENTS, " ".join(LICENSE_STATEMENTS)]
    rows = (
        scan_licenses(make_dataframe(spark, "documents", list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [row.labels for row in rows[:-1]] == list(LICENSE_STATEMENTS.values())
    assert [list(map(tuple, row.detections)) for row in rows] == list(
        map(detections, texts)
    )


def test_every_keyword_is_required_by_its_signature():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:
        required_text = rule.signature
        while "(" in required_text:
            required_text = re.sub(r"\([^()]*\)(\?|\{.*?\})?", "", required_text)
        assert (
            "|" not in required_text and rule.keyword.upper() in required_text.split()
        ), rule


def test_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="one word in capitals"):
        Rule("none", "no keyword")


def test_suppression_respects_priority_and_breaks_ties_by_rule_order(spark):
    rules = [
        Rule("first", "A b", Priority.NAME),
        Rule("tied", "a B", Priority.NAME),
        Rule("around", "a B c d", Priority.MENTION),
        Rule("across", "B c", Priority.NAME),
        Rule("inside", "D", Priority.MENTION),
    ]
    (row,) = scan_licenses(
        make_dataframe(spark, "documents", [(1, "a b c d")]), rules
    ).collect()
    assert (row.labels, row.score) == (["across", "around", "first"], 1.0)


def test_scans_rows_independently_without_python_udfs(spark):
    rows = [
        (1, "CC BY"),
        (1, "CC BY"),
        (None, "no no"),
        (None, None),
        (2, "cc by " * 20_000),
    ]
    scanned = scan_licenses(make_dataframe(spark, "documents", rows))
    assert not re.search("Python|Arrow|Pandas", physical_plan(scanned))
    assert_same_rows(
        scanned.selectExpr("doc_id", "n_words", "size(detections)"),
        [(1, 2, 1), (1, 2, 1), (None, 2, 0), (None, 0, 0), (2, 40_000, 20_000)],
    )
