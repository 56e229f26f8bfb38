from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest

from quayside.llm.mixing import (
    weight_by_name,
    plan_mixtures,
    weight_round_robin,
    allocate_targets,
)
from quayside.session import overridden
from quayside.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    sizes = {"a": 10, "b": 30, "c": 500, None: 500, "d": 9}
    weights = {"a": 5, "b": 2, "c": 2, None: 1}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    sources = materialize(weight_by_name(weights)(sources))

    def collect_targets(budget: int) -> dict:
        return dict(
            allocate_targets(sources, budget, max_passes=2)
            .select("source", "target")
            .collect()
        )

    assert collect_targets(260) == {"a": 20, "b": 60, "c": 120, None: 60, "d": 0}
    assert collect_targets(9000) == {"a": 20, "b": 60, "c": 1000, None: 1000, "d": 0}
    assert collect_targets(0) == dict.fromkeys(sizes, 0)


def test_thresholds_match_full_sort_and_samples_nest_across_budgets(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 23)) AS text",
        "IF(id % 9 = 0, NULL, 'hot') AS source",
    )
    mixtures = plan_mixtures(docs, {"hot": 7, None: 1}, [0.1, 0.4, 1.3])
    sampling_keys, prev_copies = (
        dict(mixtures[0].sized.select("doc_id", "lot").collect()),
        {},
    )
    for mixture in mixtures:
        rows = mixture.report().toArrow().to_pylist()
        for source in ("hot", None):
            source_rows = [row for row in rows if row["source"] == source]
            source_rows.sort(key=lambda row: sampling_keys[row["doc_id"]])
            cumulative_sizes = accumulate(
                row["size"] for row in source_rows + source_rows
            )
            min_error = min(
                abs(total - source_rows[0]["target"]) for total in cumulative_sizes
            )
            assert (
                abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
                == min_error
            )
        assert all(row["copies"] >= prev_copies.get(row["doc_id"], 0) for row in rows)
        prev_copies = {row["doc_id"]: row["copies"] for row in rows}


def test_sampled_rows_match_report_regardless_of_partitioning(spark):
    rows = [(n, "w " * n, None, "abc"[n % 3]) for n in range(40)]
    rows += [rows[7], (None, "x y", None, "a"), (None, None, None, None)]
    docs = make_dataframe(spark, "documents", rows)
    (mixture,) = plan_mixtures(docs, weight_round_robin(3, 1), [1.2])
    (repartitioned_mixture,) = plan_mixtures(
        docs.repartition(5), weight_round_robin(3, 1), [1.2]
    )
    assert_same_rows(mixture.report(), repartitioned_mixture.report())
    sampled = mixture.draw(docs)
    assert sorted(sampled.columns) == sorted(docs.columns)
    reported = [
        (row.doc_id, n) for row in mixture.report().collect() for n in range(row.copies)
    ]
    assert_same_rows(sampled.select("doc_id", "copy"), reported)


def test_mixture_is_unchanged_when_sources_exceed_broadcast_limit(spark):
    docs = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 17)) AS text",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 9 THEN concat('site', id) END AS source",
    )
    # Disable AQE partition coalescing, or Spark would sort this few sources in a single task.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (mixture,) = plan_mixtures(docs, weight_round_robin(5, 2, 1), [1.1])
    split_join_mixture = replace(mixture, broadcast_bytes=50_000)
    report = split_join_mixture.report().toArrow().sort_by("doc_id")
    assert (
        report.to_pydict() == mixture.report().toArrow().sort_by("doc_id").to_pydict()
    )
    assert split_join_mixture.draw(docs).count() == sum(report["copies"].to_pylist())

    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in report.to_pylist():
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert len(report) == 180_000 and len(sizes) > 100_000
    assert targets == pytest.approx(brute_force.mixture_targets(sizes, 1.1))
    assert all(
        abs(sampled_sizes[source] - target) <= 8 for source, target in targets.items()
    )
