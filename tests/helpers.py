"""Shared test utilities."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from quayside.storage import Store

BOM = "\N{BYTE ORDER MARK}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not extra and not missing
    ), f"surplus {extra!r:.900}, missing {missing!r:.900}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_files_atomically(folder: Path, files: Mapping[str, str | bytes]) -> Path:
    """Write each file to a hidden temporary path, then atomically rename it into place."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(".upload")
        temp_path.write_bytes(content.encode() if isinstance(content, str) else content)
        temp_path.rename(path)
    return folder


def make_listing(spark, folder: Path, sizes: Mapping[str, int | None]) -> DataFrame:
    """Build a file listing DataFrame with the given sizes, regardless of the sizes on disk."""
    rows = [(f"file://{folder}/{name}", size, None) for name, size in sizes.items()]
    return spark.createDataFrame(
        rows, "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP"
    )


def mount(spark, scheme: str, host: str, folder: Path) -> str:
    """Mount a local folder under another scheme using Hadoop ViewFs and return its URI."""
    if scheme != "viewfs":
        fs_impl = "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
        spark.conf.set(f"fs.{scheme}.impl", fs_impl)
    spark.conf.set(f"fs.viewfs.mounttable.{host}.link./data", f"file://{folder}")
    return f"{scheme}://{host}/data"


def set_modified(path: Path, modified_at: datetime) -> None:
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Make the enclosed job fail after writing a batch but before writing its commit marker."""
    error = RuntimeError("stopped for the test")
    with mock.patch.object(Store, "mark", side_effect=error):
        with pytest.raises(Exception, match=str(error)):
            yield


def shard_bytes(folder: Path) -> dict[str, bytes]:
    """Return the contents of every part file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("part-*")
    }


def zipped(*entries: bytes) -> bytes:
    """Build a zip archive whose entries are stored in reverse name order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, entry in enumerate(entries):
            archive.writestr(f"{len(entries) - index}.txt", entry)
    return buffer.getvalue()


def _build_xml(root: str, tag: str, persons: Iterable[tuple]) -> str:
    body = "".join(
        f"<{tag}><name>{name}</name><age>{age}</age></{tag}>" for name, age in persons
    )
    return f"<{root}>{body}</{root}>"


def persons_xml(*persons: tuple) -> str:
    return _build_xml("rootTag", "person", persons)


def records_xml(*persons: tuple) -> str:
    return _build_xml("root", "record", persons)
