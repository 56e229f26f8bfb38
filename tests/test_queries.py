"""Check each built-in query against a Python reference implementation and any equivalent SQL."""

from __future__ import annotations

import inspect
from statistics import fmean

import duckdb
import pytest

from quayside.plans import (
    combined,
    delimited,
    incremental,
    large_files,
    listings,
    packed,
    streams,
    text,
    xml,
)
from quayside.sources.tables import TABLE_SCHEMAS
from tests import formats
from tests.brute_force import BruteForce, group_by_key
from tests.helpers import assert_same_rows, to_multiset
from tests.query_columns import EXPECTED_SCHEMAS

MODULES = [
    text,
    delimited,
    xml,
    combined,
    packed,
    large_files,
    listings,
    incremental,
    streams,
]
QUERIES = [
    query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]
APPROXIMATE_QUERIES = [
    text.approx_frequent_words,
    delimited.approx_distinct_names,
    listings.approx_file_size_quantiles,
    xml.missing_age_estimates,
]
SQL_BY_QUERY = {
    delimited.csv_to_avro: delimited.VALID_PERSONS_SQL,
    delimited.quoted_csv_to_avro: delimited.QUOTED_PERSONS_SQL,
    delimited.csv_to_avro_strict: delimited.FILE_VERDICTS_SQL,
    delimited.parse_delimited: delimited.PARSED_LINES_SQL,
    delimited.csv_reject_report: delimited.REJECT_REPORT_SQL,
    delimited.count_per_element: delimited.LINE_COUNTS_SQL,
    delimited.name_age_profile: delimited.AGE_PROFILE_SQL,
    delimited.drop_empty_lines: delimited.NON_EMPTY_LINES_SQL,
    delimited.age_spellings: delimited.AGE_SPELLINGS_SQL,
    delimited.name_count_lines: delimited.NAME_COUNT_LINES_SQL,
    delimited.export_to_folder: delimited.ALL_LINES_SQL,
    delimited.export_with_prefix: delimited.ALL_LINES_SQL,
    delimited.export_and_match_by_uri: delimited.ALL_LINES_SQL,
    listings.file_match: listings.MATCHED_FILES_SQL,
    listings.file_match_check: listings.PATTERN_CHECK_SQL,
    listings.folder_size_rollup: listings.SIZE_ROLLUP_SQL,
    incremental.reload_rewritten_files: incremental.CURRENT_PERSONS_SQL,
    streams.stream_csv_to_avro: streams.FIRST_EVENT_PERSONS_SQL,
    streams.stream_new_files: streams.NEW_FILES_SQL,
    streams.stream_poll_volumes: streams.POLL_VOLUMES_SQL,
    streams.stream_watch_runs: streams.WATCH_RUNS_SQL,
    streams.stream_missed_rewrites: streams.MISSED_REWRITES_SQL,
}


def run(query, spark, tables_dir: str):
    """Run a query, assert that its column names and types are as declared, and return the result."""
    result = query(spark, tables_dir)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
        == EXPECTED_SCHEMAS[query.__name__]
    )
    return result


def run_sql(statement: str, tables_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if query not in APPROXIMATE_QUERIES],
    ids=lambda q: q.__name__,
)
def test_exact_query_matches_reference(spark, tables, query):
    rows = list(to_multiset(run(query, spark, tables)).elements())
    assert_same_rows(rows, getattr(BruteForce(tables), query.__name__)())
    if query in SQL_BY_QUERY:
        assert_same_rows(rows, run_sql(SQL_BY_QUERY[query], tables))


def test_approx_frequent_words_are_complete_and_within_error_bound(spark, tables):
    counts = dict(BruteForce(tables).word_count())
    total = sum(counts.values())
    rows = run(text.approx_frequent_words, spark, tables).collect()
    assert len({row.word for row in rows}) == len(rows)
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def test_approx_distinct_name_counts_are_within_five_percent(spark, tables):
    lines = BruteForce(tables).rows("csv_lines")
    names = group_by_key(
        (line.folder, name)
        for line in lines
        for name, _ in formats.parse_valid_persons([line.line_text])
    )
    names[None] = [name for group in list(names.values()) for name in group]
    rows = run(delimited.approx_distinct_names, spark, tables).collect()
    assert_same_rows(
        (row[:2] for row in rows), ((f, len(group)) for f, group in names.items())
    )
    for folder, _, estimate in rows:
        assert estimate == pytest.approx(len(set(names[folder])), rel=0.05, abs=2)


def test_approx_size_quantiles_are_observed_sizes_within_rank_tolerance(spark, tables):
    def get_extension(path: str) -> str:
        _, dot, ext = path.rpartition("/")[2].rpartition(".")
        return ext if dot else ""

    entries = BruteForce(tables).rows("stored_objects")
    sizes = group_by_key(
        (get_extension(path), size)
        for path, is_dir, size in entries
        if not is_dir and size is not None
    )
    rows = run(listings.approx_file_size_quantiles, spark, tables).collect()
    expected = [
        (ext, pct, len(group)) for ext, group in sizes.items() for pct in (50, 90, 99)
    ]
    assert_same_rows((row[:3] for row in rows), expected)
    for ext, pct, n, estimate in rows:
        ranks = [
            rank for rank, size in enumerate(sorted(sizes[ext]), 1) if size == estimate
        ]
        assert any(abs(rank - n * pct / 100) <= n / 100 + 1 for rank in ranks)


def test_age_estimate_mae_is_at_most_ten_percent_above_baseline_on_held_out_files(
    spark, tables
):
    training, held_out, missing = [], [], []
    for file, record in BruteForce(tables).person_elements():
        name, age = formats.get_field_text(record, "name"), formats.parse_record_age(
            record
        )
        if name is not None:
            missing.append((name, age is None))
            if age is not None and 0 <= age <= 120:
                is_training = (
                    file.modified_at is not None and file.modified_at < xml.TRAIN_BEFORE
                )
                (training if is_training else held_out).append((name, age))

    rows = run(xml.missing_age_estimates, spark, tables).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        ((n, sum(m)) for n, m in group_by_key(missing).items()),
    )
    assert all(0 <= row.estimated_age <= 120 for row in rows)
    if held_out:
        ages_by_first_word = group_by_key(
            (name.split(" ")[0], age) for name, age in training
        )
        means = {word: fmean(ages) for word, ages in ages_by_first_word.items()}
        global_mean = fmean(age for _, age in training)
        baseline_mae = fmean(
            abs(means.get(n.split(" ")[0], global_mean) - age) for n, age in held_out
        )
        estimates = {row.name: row.estimated_age for row in rows}
        assert (
            fmean(abs(estimates[name] - age) for name, age in held_out)
            <= 1.1 * baseline_mae
        )
