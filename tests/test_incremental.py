"""Tests for incremental jobs rerun against the same output. Failures and bad files are simulated."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime

import pytest

from quayside.jobs import daily, incremental
from quayside.jobs.reload import ReloadedTable
from quayside.layouts import PERSON, XML_RECORD_NAME, AvroLayout
from quayside.plans.incremental import incremental_xml_to_avro, name_counts_merge
from quayside.sinks.batches import BatchedOutput
from quayside.sources.shards import read_avro
from quayside.sources.tables import TABLE_SCHEMAS
from tests.brute_force import BruteForce
from tests.helpers import (
    assert_same_rows,
    persons_xml,
    write_files_atomically,
    records_xml,
    set_modified,
    shard_bytes,
    stopping_before_commit,
)
from tests.sample_tables import write_tables


def read_converted_records(spark, output):
    return read_avro(
        spark, f"{output}/data", layout=AvroLayout(PERSON, XML_RECORD_NAME)
    )


def test_rerun_converts_only_new_files_and_preserves_existing_output(spark, tmp_path):
    inbox, output = tmp_path / "in", tmp_path / "out"
    write_files_atomically(inbox, {"a": persons_xml(("a", 1)), "unsound": "<rootTag>"})
    incremental.convert_new_xml(spark, f"{inbox}/*", str(output))
    first_run_shards = shard_bytes(output)

    write_files_atomically(
        inbox,
        {"b": persons_xml(("b", 2), ("b", 2)), "unsound": persons_xml(("mended", 3))},
    )
    incremental.convert_new_xml(spark, f"{inbox}/*", str(output))
    second_run_shards = shard_bytes(output)
    ledger_df = incremental.convert_new_xml(spark, f"{inbox}/*", str(output))

    assert (
        first_run_shards.items()
        < second_run_shards.items()
        == shard_bytes(output).items()
    )
    assert_same_rows(
        ledger_df.drop("file_path"), [(1, True, 1), (1, False, 0), (2, True, 2)]
    )
    assert_same_rows(
        read_converted_records(spark, output), [("a", 1), ("b", 2), ("b", 2)]
    )
    assert (
        spark.read.parquet(f"{output}/quarantine")
        .first()
        .file_path.endswith("/unsound")
    )


def test_interrupted_conversion_is_retried_without_duplicates(spark, tmp_path):
    inbox = write_files_atomically(tmp_path / "in", {"a": persons_xml(("a", 1))})
    output = tmp_path / "out"
    with stopping_before_commit():
        incremental.convert_new_xml(spark, f"{inbox}/*", str(output))
    assert BatchedOutput(spark, str(output)).folders() == []

    incremental.convert_new_xml(spark, f"{inbox}/*", str(output))
    assert_same_rows(read_converted_records(spark, output), [("a", 1)])
    assert shard_bytes(output / "_unfinished")


def test_merge_counts_each_file_once_and_recovers_from_interruption(spark, tmp_path):
    missing_name_xml = "<root><record/></root>"
    old_inbox = write_files_atomically(
        tmp_path / "old", {"1": records_xml(("a", 1), ("b", 1)), "2": missing_name_xml}
    )
    new_inbox = write_files_atomically(
        tmp_path / "new", {"1": records_xml(("a", 1), ("c", 1)), "2": missing_name_xml}
    )

    def merge(folder):
        return incremental.merge_record_counts(spark, f"{folder}/*", f"{tmp_path}/out")

    first_counts = merge(old_inbox).collect()
    with stopping_before_commit():
        merge(new_inbox)
    assert_same_rows(merge(old_inbox), first_counts)
    for _ in range(2):
        assert_same_rows(
            merge(new_inbox), [("a", 1, 2), ("b", 1, 1), ("c", 0, 1), (None, 1, 2)]
        )


@pytest.mark.parametrize("day", [1, 14])
def test_run_with_no_input_files_is_still_counted(spark, tmp_path, day):
    file_metadata = ("s3://b/a.xml", "s3://b", datetime(2024, 3, day, tzinfo=UTC))
    rows_by_table = {
        "person_files": [(*file_metadata, persons_xml(("a", 1)))],
        "record_files": [(*file_metadata, records_xml(("a", 1)))],
    }
    tables_dir = write_tables(tmp_path, rows_by_table)
    for query in (incremental_xml_to_avro, name_counts_merge):
        assert_same_rows(
            query(spark, tables_dir), getattr(BruteForce(tables_dir), query.__name__)()
        )


def test_batches_are_committed_in_order_and_only_once(spark, tmp_path):
    batches = BatchedOutput(spark, str(tmp_path))
    with batches.committing(0):
        pass
    for batch_no in (0, 2):
        with pytest.raises(ValueError, match="not the next"), batches.committing(
            batch_no
        ):
            pass
    assert batches.n_batches() == 1


def test_rerun_day_overwrites_only_its_partition_and_backs_up_old_files(
    spark, tmp_path
):
    inbox, output = tmp_path / "in", tmp_path / "out"

    def write_input_file(name, modified_at, *persons):
        set_modified(
            write_files_atomically(inbox, {name: persons_xml(*persons)}) / name,
            modified_at,
        )

    write_input_file("a", datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC), ("a", 1))
    write_input_file("b", datetime(2024, 3, 2, tzinfo=UTC), ("b", 2))
    daily.xml_to_avro_by_day(spark, f"{inbox}/*", str(output))
    first_day, second_day = daily.list_delivery_dates(spark, str(output))
    original_shards = [
        shard_bytes(output / f"delivery_date={day}") for day in (first_day, second_day)
    ]

    write_input_file("b", datetime(2024, 3, 2, tzinfo=UTC), ("corrected", 3))
    persons_df = daily.rerun_day(spark, f"{inbox}/*", str(output), day=second_day)
    assert_same_rows(
        persons_df, [(date(2024, 3, 1), "a", 1), (date(2024, 3, 2), "corrected", 3)]
    )
    assert shard_bytes(output / f"delivery_date={first_day}") == original_shards[0]
    assert list(shard_bytes(output / "_replaced").values()) == list(
        original_shards[1].values()
    )

    write_input_file("b", datetime(2024, 3, 2, tzinfo=UTC), ("bare & ampersand", 4))
    with pytest.raises(Exception, match="strict mode"):
        daily.rerun_day(spark, f"{inbox}/*", str(output), day=second_day, strict=True)
    assert persons_df.count() == 2


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_reload_is_idempotent_and_independent_of_batching(
    spark, tmp_path, odd_tables, rewrite_every
):
    reference = BruteForce(odd_tables)
    arrivals = [tuple(arrival) for arrival in reference.rows("inbox_files")]
    random.Random(rewrite_every).shuffle(arrivals)
    batches = [
        spark.createDataFrame(arrivals[i::5], TABLE_SCHEMAS["inbox_files"])
        for i in range(5)
    ]

    table = ReloadedTable(spark, str(tmp_path), rewrite_every=rewrite_every)
    for batch_df in batches:
        table.apply(batch_df)
    assert_same_rows(table.read(), reference.reload_rewritten_files())

    original_shards = shard_bytes(tmp_path)
    table.apply(batches[1])
    assert shard_bytes(tmp_path) == original_shards


def test_compaction_drops_superseded_rows_and_quarantines_bad_lines(spark, tmp_path):
    table = ReloadedTable(spark, str(tmp_path), rewrite_every=1)
    for arrival_id, text in enumerate(["old;1", "new;2\nbad"], 1):
        arrival = (
            arrival_id,
            "s3://b/a.csv",
            "s3://b",
            datetime(2024, 3, arrival_id, tzinfo=UTC),
            text,
        )
        table.apply(spark.createDataFrame([arrival], TABLE_SCHEMAS["inbox_files"]))
    latest_batch_df = spark.read.parquet(f"{tmp_path}/data/batch=1")
    assert_same_rows(latest_batch_df, [("s3://b/a.csv", 2, "new", 2)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("batch")
    assert_same_rows(quarantined_df, [("s3://b/a.csv", 2, 2, "no_age", "bad")])
