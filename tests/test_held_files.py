"""Tests for files stored as raw bytes in a DataFrame. All valid and corrupt data is synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from quayside.jobs.text import copy_text, count_words
from quayside.layouts import PERSON_XML
from quayside.plans import packed
from quayside.sources import files
from quayside.sources.records import read_records
from tests.helpers import assert_same_rows
from tests.test_sources import CONTENT, expected_numbered_lines, build_archive_files

LINE, N_LINES = b" " * (2**20 - 1) + b"\n", 513


def create_binary_files_df(spark, contents):
    return spark.createDataFrame(
        list(contents.items()), "file_path STRING, raw_bytes BINARY"
    )


@pytest.fixture(scope="module")
def huge() -> bytes:
    """Return a gzip archive that decompresses to 513 MiB of whitespace."""
    return gzip.compress(LINE) * N_LINES


def test_file_over_row_size_limit_reports_length_and_digest(spark, tmp_path, huge):
    files_df = create_binary_files_df(spark, {"a.gz": huge, "cut.gz": huge[:-4]})
    files_df.write.parquet(f"{tmp_path}/packed_files.parquet")
    digest = hashlib.sha256()
    size = len(LINE) * N_LINES
    for _ in range(N_LINES):
        digest.update(LINE)
    for query in packed.read_auto_decompress, packed.read_forced_gzip:
        result_df = query(spark, str(tmp_path)).select("readable", "n_bytes", "sha256")
        assert_same_rows(
            result_df, [(True, size, digest.hexdigest()), (False, None, None)]
        )
    lengths_df = files.read_lengths(spark, files_df).drop("file_path")
    assert_same_rows(lengths_df, [(size, size, None), (None, None, "unreadable")])


def test_file_over_row_size_limit_yields_all_lines_or_none(spark, huge):
    lines_df = files.read_numbered_lines(
        spark, create_binary_files_df(spark, {"a.gz": huge, "cut.gz": huge[:-4]})
    )
    counts_df = lines_df.groupBy("file_path").agg(
        F.count("line_text"), F.max("line_no")
    )
    assert_same_rows(counts_df, [("a.gz", N_LINES, N_LINES), ("cut.gz", 0, 1)])


def test_file_over_row_size_limit_yields_all_records_or_none(spark, huge):
    person = b"<person><name>a</name><age>7</age></person>"
    archive = (
        gzip.compress(b"<rootTag>" + person)
        + huge
        + gzip.compress(person + b"</rootTag>")
    )
    records_df = read_records(
        spark,
        create_binary_files_df(spark, {"a.gz": archive, "cut.gz": archive[:-4]}),
        PERSON_XML,
    )
    assert_same_rows(
        records_df, [("a.gz", None, "a", 7)] * 2 + [("cut.gz", "unreadable", None, 0)]
    )


def test_lines_and_lengths_are_independent_of_compression_and_block_size(spark):
    contents = build_archive_files(CONTENT)
    files_df = create_binary_files_df(
        spark, {f"file:///in/{name}": raw for name, raw in contents.items()}
    )
    lines_df = files.read_numbered_lines(spark, files_df, block_bytes=7)
    assert_same_rows(lines_df, expected_numbered_lines("/in", contents))
    decompressed_df = files.read_files(spark, files_df)
    assert_same_rows(
        files.read_lengths(spark, files_df),
        files.read_lengths(spark, decompressed_df, "none"),
    )


@pytest.mark.parametrize("job", [copy_text, count_words])
def test_text_job_results_match_for_compressed_and_uncompressed_input(
    spark, tmp_path, job
):
    expected_df = job(
        spark,
        create_binary_files_df(spark, {"a": CONTENT}),
        f"{tmp_path}/plain",
        compression="none",
    )
    compressed_df = create_binary_files_df(spark, {"a.gz": gzip.compress(CONTENT)})
    assert_same_rows(job(spark, compressed_df, f"{tmp_path}/packed"), expected_df)
