"""Tests for query execution: shuffles, Python UDF usage and working directories."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside import workspace
from quayside.layouts import PERSON_XML
from quayside.operators import partitioning
from quayside.operators.delimited import exclude_files
from quayside.operators.xml import parse_records
from quayside.plans import combined, delimited, large_files, listings, text, xml
from quayside.session import overridden
from quayside.sources.tables import read_table
from tests.helpers import assert_same_rows, physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange \w+", plan))


@pytest.mark.parametrize(
    ("query", "expected_shuffles"),
    [
        (delimited.parse_delimited, 0),
        (text.read_lines, 0),
        (text.text_file_stats, 0),
        (text.text_encoding_audit, 0),
        (listings.file_match, 0),
        (delimited.count_per_element, 1),
        (listings.file_match_check, 1),
        (listings.folder_size_rollup, 2),
    ],
)
def test_queries_without_xml_or_archives_stay_in_the_jvm(
    spark, odd_tables, query, expected_shuffles
):
    plan = physical_plan(query(spark, odd_tables))
    assert count_shuffles(plan) == expected_shuffles
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        listings.file_match_check,
        large_files.large_file_bad_lines,
        xml.name_spelling_groups,
        xml.conversion_loss_audit,
        combined.name_counts_by_source,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, odd_tables, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", physical_plan(query(spark, odd_tables))
    )


def test_xml_parsing_uses_one_map_in_arrow_and_no_shuffle(spark, odd_tables):
    plan = physical_plan(
        parse_records(read_table(spark, odd_tables, "person_files"), PERSON_XML)
    )
    assert (plan.count("MapInArrow"), count_shuffles(plan)) == (1, 0)


def test_filters_do_not_duplicate_split_expression(spark, odd_tables):
    assert (
        physical_plan(delimited.name_count_lines(spark, odd_tables)).count("split(")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_tables):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        count_plan = physical_plan(delimited.count_per_element(spark, odd_tables))
        match_plan = physical_plan(listings.file_match(spark, odd_tables))
    assert "ReadSchema: struct<line_text:string>" in count_plan
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(is_dir", match_plan)


def test_top_names_uses_partial_window_group_limit(spark, odd_tables):
    plan = physical_plan(xml.top_names_per_folder(spark, odd_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_repartitions_only_tables_with_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, medium_df, large_df = (
        spark.range(n_rows) for n_rows in (10, 10**6, 10**13)
    )
    assert partitioning.repartition_if_needed(small_df, "id") is small_df
    assert partitioning.repartition_if_needed(large_df, "id") is large_df
    assert (partitioning.repartition_if_needed(medium_df, "id") is medium_df) == (
        cores == 1
    )


def test_excluded_paths_are_broadcast_only_below_size_threshold(spark):
    lines_df = spark.range(300_000).selectExpr(
        "string(least(id, 9)) AS file_path", "id AS line_no"
    )
    paths_df = spark.range(8, 10).select(F.col("id").cast("string").alias("file_path"))
    for threshold, is_broadcast in [(10**6, True), (10, False)]:
        filtered_df = exclude_files(lines_df, paths_df, broadcast_bytes=threshold)
        assert ("Broadcast" in physical_plan(filtered_df)) == is_broadcast
        assert_same_rows(filtered_df, [(str(n), n) for n in range(8)])


def test_lookup_join_spreads_skewed_key_across_partitions_and_preserves_rows(spark):
    skewed_df = spark.range(6000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, no_aqe_or_broadcast):
        joined_df = partitioning.lookup_join(
            skewed_df, lookup_df, ["key"], "left", n_rows=10**9
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < 1500


def test_work_folders_and_checkpoints_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_CONFIG_KEY)
    first, second = (workspace.new_work_folder(spark, "label") for _ in range(2))
    assert first != second and first.startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONFIG_KEY):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overridden_settings_are_restored_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "1",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf
