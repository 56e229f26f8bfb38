"""Tests for glob matching and reading real files. The corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import os
from unittest import mock

import pytest
from pyspark import cloudpickle

from quayside.operators import blocks
from quayside.session import overridden
from quayside.sources import files
from quayside.sources.fetch import fetch_files
from quayside.sources.listing import list_files, list_matches, split_pattern
from quayside.sources.stores import ArrowStores
from tests import formats
from tests.helpers import (
    BOM,
    assert_same_rows,
    make_listing,
    mount,
    physical_plan,
    write_files_atomically,
)
from tests.sample_tables import make_archives

SAMPLE_FILE_PATHS = [
    *[
        "a.csv",
        "B.CSV",
        "_hidden.csv",
        ".dot.csv",
        "a b+c%20,é[1]{2}.csv",
        "at 12:30.csv",
    ],
    *[
        "like-a-file.csv/inner.csv",
        "x/a.csv",
        "x/y/a.csv",
        "x/y/z/w/deep.csv",
        "x/y/z/w/deep.txt",
    ],
]
CONTENT = (
    BOM + "a;1\r\n" + BOM + "é😀;2\r\r\n" + "name;3\n" * 50 + "last"
).encode() + b"\xe2\x82"


def expected_numbered_lines(directory, contents):
    for name, raw in contents.items():
        decompressed = formats.decompress(raw, formats.codec_of(name))
        lines = (
            [None]
            if decompressed is None
            else formats.file_lines(formats.decode(decompressed))
        )
        yield from (
            (f"file://{directory}/{name}", line_no, line)
            for line_no, line in enumerate(lines, 1)
        )


def build_archive_files(content):
    return {
        f"{i}{suffix}": raw
        for i, (suffix, raw) in enumerate(make_archives(content))
        if raw is not None
    }


@pytest.mark.parametrize(
    "pattern",
    [
        "*.csv",
        "?.csv",
        "*/a.csv",
        "**",
        "**.csv",
        "x/**/deep.*",
        "*/y/**",
        SAMPLE_FILE_PATHS[4],
        "x",
    ],
)
def test_listing_returns_exactly_the_glob_matches(spark, tmp_path, pattern):
    write_files_atomically(tmp_path, dict.fromkeys(SAMPLE_FILE_PATHS, "abc"))
    expected = [
        (f"file://{path}", path.is_dir(), None if path.is_dir() else 3)
        for path in tmp_path.rglob("*")
        if formats.matches(f"{tmp_path}/{pattern}", str(path))
    ]
    assert expected
    assert_same_rows(
        list_matches(spark, f"{tmp_path}/{pattern}").drop("modified_at"), expected
    )


def test_uri_absolute_and_relative_paths_resolve_to_same_files(spark, tmp_path):
    write_files_atomically(tmp_path, {"a.txt": "a"})
    for directory in (
        f"file://{tmp_path}",
        f"file:{tmp_path}",
        tmp_path,
        os.path.relpath(tmp_path),
    ):
        listing = list_files(spark, f"{directory}/*").select("file_path")
        assert_same_rows(listing, [(f"file://{tmp_path}/a.txt",)])


@pytest.mark.parametrize(
    "pattern", ["*.xml", "missing.csv", "missing/*", "a.csv/*", "missing/**"]
)
def test_unmatched_pattern_raises_file_not_found(spark, tmp_path, pattern):
    write_files_atomically(tmp_path, {"a.csv": ""})
    with pytest.raises(FileNotFoundError, match="Nothing matches"):
        list_files(spark, f"{tmp_path}/{pattern}")


def test_matching_directory_is_skipped_without_recursing(spark, tmp_path):
    write_files_atomically(tmp_path, {"folder.csv/inner.csv": "a;1"})
    assert files.read_lines(spark, f"{tmp_path}/*.csv").count() == 0
    write_files_atomically(tmp_path, {"file.csv": "b;2"})
    assert_same_rows(
        files.read_lines(spark, f"{tmp_path}/*.csv").select("line_text"), [("b;2",)]
    )


def test_patterns_split_before_first_wildcard():
    assert split_pattern("s3://b/x/y-*/**.csv") == ("s3://b/x", ["y-*", "**.csv"])
    assert split_pattern("s3://b/*") == ("s3://b", ["*"])
    assert split_pattern("file:///a/b.csv") == ("file:///a/b.csv", [])
    with pytest.raises(ValueError, match="bucket"):
        split_pattern("s3://b*/x")


def test_read_files_infers_codec_from_suffix_and_returns_null_for_corrupt_files(
    spark, tmp_path
):
    contents = build_archive_files(CONTENT) | {"_hidden": b"h", "empty": b""}
    write_files_atomically(tmp_path, contents)
    for compression in ("auto", "gzip", "none"):
        files_df = files.read_files(spark, f"{tmp_path}/*", compression)
        get_codec = (
            formats.codec_of if compression == "auto" else lambda name: compression
        )
        expected = [
            (f"file://{tmp_path}/{name}", formats.decompress(raw, get_codec(name)))
            for name, raw in contents.items()
        ]
        assert_same_rows(files_df.select("file_path", "raw_bytes"), expected)


def test_file_removed_after_listing_is_unreadable(spark, tmp_path):
    write_files_atomically(tmp_path, {"in/gone.txt": "x", "in/kept.txt": "y"})
    listing = list_files(spark, f"{tmp_path}/in/*")
    (tmp_path / "in/gone.txt").rename(tmp_path / "elsewhere.txt")
    assert_same_rows(fetch_files(listing).select("raw_bytes"), [(None,), (b"y",)])


def test_files_are_read_fully_regardless_of_listed_size(spark, tmp_path):
    sizes = {"right": len(CONTENT), "null": None, "zero": 0, "low": 100, "high": 2**40}
    contents = dict.fromkeys(sizes, CONTENT)
    missing_files = {f"gone-{name}": size for name, size in sizes.items()}
    listing = make_listing(
        spark, write_files_atomically(tmp_path, contents), sizes | missing_files
    )
    lines = files.read_numbered_lines(spark, listing, block_bytes=64)
    assert_same_rows(
        lines,
        expected_numbered_lines(tmp_path, contents | dict.fromkeys(missing_files)),
    )
    assert_same_rows(
        files.read_lengths(spark, listing, block_bytes=7).drop("file_path"),
        [(len(CONTENT), formats.count_utf16_units(formats.decode(CONTENT)), None)]
        * len(sizes)
        + [(None, None, "unreadable")] * len(missing_files),
    )


def test_failed_range_read_excludes_entire_file(spark, tmp_path, monkeypatch):
    class FailingSeekStores(ArrowStores):
        def open(self, uri):
            stream = super().open(uri)

            def seek(position):
                if uri.endswith("bad") and position > 5000:
                    raise OSError("a fault made up for the test")
                return stream.seek(position)

            mock_stream = mock.MagicMock(wraps=stream, seek=seek)
            mock_stream.__enter__.return_value = mock_stream
            return mock_stream

    monkeypatch.setattr(
        ArrowStores, "of", staticmethod(lambda spark: FailingSeekStores({}))
    )
    write_files_atomically(tmp_path, dict.fromkeys(["bad", "good"], "line\n" * 2000))
    lines = files.read_numbered_lines(spark, f"{tmp_path}/*", block_bytes=2000).drop(
        "file_path"
    )
    assert_same_rows(lines, [(1, None), *((n + 1, "line") for n in range(2000))])


def test_s3_settings_propagate_to_tasks_and_are_hidden_from_repr(spark):
    # These are dummy credentials.
    settings = {
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.near.by.endpoint": "http://storage.invalid:9000",
    }
    with overridden(spark, settings):
        stores = cloudpickle.loads(cloudpickle.dumps(ArrowStores.of(spark)))
    common_options = {
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
        "region": "eu-west-1",
    }
    with mock.patch("pyarrow.fs.S3FileSystem") as mock_s3:
        assert stores.resolve("s3://far/a b%20.csv")[1] == "far/a b%20.csv"
        mock_s3.assert_called_with(**common_options)
        stores.resolve("s3a://near.by/a.csv")
        mock_s3.assert_called_with(
            **common_options, endpoint_override="http://storage.invalid:9000"
        )
    assert "made-up" not in repr(stores)


def test_mounted_filesystem_returns_same_files_as_local_disk(spark, tmp_path):
    contents = dict.fromkeys(SAMPLE_FILE_PATHS, b"abc") | {"empty": b""}
    mount_uri = mount(
        spark, "viewfs", "mirror", write_files_atomically(tmp_path, contents)
    )
    files_df = files.read_files(spark, f"{mount_uri}/**").select(
        "file_path", "raw_bytes"
    )
    assert_same_rows(
        files_df, [(f"{mount_uri}/{name}", raw) for name, raw in contents.items()]
    )


def test_hadoop_only_filesystem_reads_all_files_or_raises(spark, tmp_path):
    contents = {"a.csv": b"a", "_empty.csv": b"", "_hidden.txt": b"h"}
    mount_uri = mount(
        spark, "elsewhere", "vault", write_files_atomically(tmp_path, contents)
    )
    files_df = files.read_files(spark, f"{mount_uri}/*.csv").select(
        "file_path", "raw_bytes"
    )
    assert_same_rows(
        files_df, [(f"{mount_uri}/a.csv", b"a"), (f"{mount_uri}/_empty.csv", b"")]
    )
    with pytest.raises(OSError, match="Hidden files cannot be read.*_hidden.txt"):
        files.read_files(spark, f"{mount_uri}/*")
    with pytest.raises(FileNotFoundError, match="Nothing matches"):
        files.read_files(spark, f"{mount_uri}/*.xml")


def test_uncompressed_files_use_native_scan_in_mixed_directory(
    spark, tmp_path, monkeypatch
):
    contents = {
        "a.csv": "a",
        "b.csv": "b",
        "c.csv": "cc",
        "d.csv.gz": gzip.compress(b"d"),
    }
    write_files_atomically(tmp_path, contents | {"log-10:00.txt": "no"})
    monkeypatch.setattr(files, "MAX_SCANNED_FILES", 2)
    lines = files.read_lines(spark, f"{tmp_path}/*.csv*")
    assert "FileScan text" in physical_plan(lines) and len(lines.inputFiles()) == 2
    assert_same_rows(lines.select("line_text"), [("a",), ("b",), ("cc",), ("d",)])


def test_uncompressed_files_use_native_scan(spark, tmp_path):
    contents = {"a b+c%20,é[1]{2}.csv": CONTENT, "empty.csv": b"", "k=v/x.csv": b"x"}
    lines = files.read_lines(
        spark, f"{write_files_atomically(tmp_path, contents)}/**.csv"
    )
    assert "FileScan text" in physical_plan(lines) and "Arrow" not in physical_plan(
        lines
    )
    assert_same_rows(
        lines,
        [(path, line) for path, _, line in expected_numbered_lines(tmp_path, contents)],
    )


@pytest.mark.parametrize(
    "name", ["_a.csv", ".a.csv", "12:30.csv", "plain.lz4", "plain.zst"]
)
def test_read_lines_handles_file_names_unsupported_by_native_scan(
    spark, tmp_path, name
):
    write_files_atomically(tmp_path, {name: "a\nb", "usual.csv": "c"})
    lines = files.read_lines(spark, f"{tmp_path}/*").select("line_text")
    assert_same_rows(lines, [("a",), ("b",), ("c",)])


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_lines_are_independent_of_compression_and_block_size(
    spark, tmp_path, block_bytes
):
    contents = build_archive_files(CONTENT)
    pattern = f"{write_files_atomically(tmp_path, contents)}/*"
    expected = list(expected_numbered_lines(tmp_path, contents))
    assert_same_rows(
        files.read_numbered_lines(spark, pattern, block_bytes=block_bytes), expected
    )
    assert_same_rows(
        files.read_lines(spark, pattern, block_bytes=block_bytes),
        [(path, line) for path, _, line in expected],
    )


def test_file_byte_ranges_are_read_by_multiple_tasks(spark, tmp_path):
    contents = {
        "big.csv": CONTENT,
        "big.gz": gzip.compress(CONTENT),
        "empty.gz": b"",
        "empty": b"",
    }
    ranges = files.read_blocks(
        spark, f"{write_files_atomically(tmp_path, contents)}/*", block_bytes=16
    )
    assert (
        ranges.rdd.getNumPartitions() > 1 or spark.sparkContext.defaultParallelism == 1
    )
    sizes = len(CONTENT), formats.count_utf16_units(formats.decode(CONTENT))
    assert_same_rows(
        blocks.measure_files(ranges).drop("file_path"), [sizes, sizes, (0, 0), (0, 0)]
    )


def test_uncompressed_files_from_listing_use_native_scan(spark, tmp_path):
    contents = {
        "a.csv": CONTENT,
        "_b.csv": b"b",
        "c.gz": gzip.compress(b"c"),
        "./d.csv": b"d",
    }
    write_files_atomically(tmp_path, contents | {"twice": b"t"})
    listing = make_listing(
        spark, tmp_path, dict.fromkeys([*contents, "gone", "twice"], 1)
    )
    lines = files.read_lines(
        spark, listing.union(make_listing(spark, tmp_path, {"twice": 1}))
    )
    assert "FileScan text" in physical_plan(lines) and len(lines.inputFiles()) == 1
    expected = [
        *expected_numbered_lines(tmp_path, contents | {"gone": None, "twice": b"t"})
    ]
    assert_same_rows(
        lines, [(path, line) for path, _, line in expected + expected[-1:]]
    )
