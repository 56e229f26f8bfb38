from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.llm.lookups import look_up
from quayside.session import overridden
from quayside.workspace import materialize
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key")


@pytest.fixture(scope="module")
def table(rows):
    counts = rows.filter("key != 2").groupBy("key").agg(F.count("*").alias("n_rows"))
    return materialize(counts.withColumn("value", -F.col("key")))


@pytest.mark.parametrize(
    ("limit", "broadcasts", "shuffles"),
    [(10**7, True, False), (20_000, True, True), (0, False, True)],
)
def test_broadcast_limit_only_affects_join_plan(
    spark, rows, table, limit, broadcasts, shuffles
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = look_up(rows, table, "key", limit)
        plan = physical_plan(joined)
        assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
            broadcasts,
            shuffles,
        )
        assert_same_rows(joined, rows.join(table.drop("n_rows"), "key"))


def test_prepares_each_row_once_despite_two_scans(spark, rows, table):
    n_prepared = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_prepared.add(len(batch))
            yield batch

    joined = look_up(
        rows, table, "key", 20_000, lambda df: df.mapInArrow(count_rows, df.schema)
    )
    assert (len(joined.collect()), n_prepared.value) == (2998, 3000)


def test_empty_lookup_table_returns_no_rows(rows, table):
    assert look_up(rows, materialize(table.limit(0)), "key", limit=0).isEmpty()
