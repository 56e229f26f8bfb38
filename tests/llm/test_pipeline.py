"""Tests for the corpus pipeline. All documents, clean and rejected, are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quayside.llm.tables import DOCUMENT_COLUMNS
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    BENCHMARK_TEXT,
    make_dataframe,
    make_menu_text,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    (n, make_prose(n, 100 + n, code), code, "abc"[n % 3], None)
    for n, code in enumerate(["en", "de", "fr", "en"] * 8)
]
REJECTED_DOCUMENTS_BY_STAGE = {
    "quality_rules": [
        (100, make_menu_text(100), "en"),
        (101, "Too short.", "en"),
        (102, None, None),
    ],
    "language_id": [
        (110, make_prose(110).translate({n: n + 975 for n in range(65, 123)}), None)
    ],
    "near_dedup": [
        (120, CLEAN_DOCUMENTS[0][1], "en"),
        (121, CLEAN_DOCUMENTS[1][1] + " noch", "de"),
    ],
    "decontamination": [(130, make_prose(130) + "\n" + BENCHMARK_TEXT, "en")],
}


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    unlabelled = (50, make_prose(50, 99, "de"), None, None, None)
    rows = [
        *CLEAN_DOCUMENTS,
        unlabelled,
        *(row for rows in REJECTED_DOCUMENTS_BY_STAGE.values() for row in rows),
    ]
    corpus = write_corpus(
        tmp_path, {"documents": rows, "benchmark": [(1, BENCHMARK_TEXT)]}
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = stage(
            spark, make_dataframe(spark, "documents", rows), corpus
        ).collect()
        assert {row[0] for row in rows} - {row[0] for row in output_rows} == {
            r[0] for r in REJECTED_DOCUMENTS_BY_STAGE[name]
        }
        rows = output_rows
    assert_same_rows(rows, [*CLEAN_DOCUMENTS, (50, unlabelled[1], "de", None, None)])

    mixed_rows = corpus_pipeline.run(spark, corpus).collect()
    assert {row[:-1] for row in mixed_rows} <= set(rows) and len(
        set(mixed_rows)
    ) == len(mixed_rows)
    n_mixed_words, n_clean_words = (
        sum(len(row.text.split()) for row in docs) for docs in (mixed_rows, rows)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_clean_words, rel=0.03)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, odd_corpus, name, stage
):
    duplicate_row = (70, make_prose(70), "en", "a", 1)
    null_id_row = (None, make_prose(71), "en", "a", None)
    rows = [
        *make_edge_case_rows()["documents"],
        duplicate_row,
        duplicate_row,
        null_id_row,
        (None,),
    ]
    result = stage(spark, make_dataframe(spark, "documents", rows), odd_corpus)
    assert result.columns == [*DOCUMENT_COLUMNS, *["copy"] * (name == "source_mixing")]
    output_rows = [row[:5] for row in result.collect()]
    assert {row[:2] for row in output_rows} <= {(*row, None)[:2] for row in rows}
    if name != "source_mixing":
        assert (output_rows.count(duplicate_row), output_rows.count(null_id_row)) == (
            1 if name == "near_dedup" else 2,
            1,
        )
        assert any(row[1] is None for row in output_rows) == (
            name in ("near_dedup", "decontamination")
        )


def test_empty_corpus_produces_empty_mixture(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
