"""List the files that match a glob pattern.

Spark's file index skips empty files and names starting with `_` or `.`, descends into matching
directories and does not support `**`. This module instead lists folders on executors using Arrow
file systems, repartitioning at each directory level, and returns the listing as a DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from quayside.functions.paths import matches_glob
from quayside.operators.arrow_batches import flat_map_rows
from quayside.sources.stores import URI_REGEX, ArrowStores
from quayside.storage import Store
from quayside.workspace import checkpoint

_ENTRY_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("is_dir", BooleanType())
    .add("size_bytes", LongType())
    .add("modified_at", TimestampType())
)


def qualify_pattern(spark: SparkSession, pattern: str) -> str:
    """Return `pattern` as a fully qualified URI, defaulting to the session's file system."""
    return Store(spark, pattern).uri(pattern)


def split_pattern(pattern: str) -> tuple[str, list[str]]:
    """Split a pattern into its wildcard-free base URI and the remaining path segments."""
    scheme, authority, path = URI_REGEX.fullmatch(pattern).groups()
    if re.search(r"[*?]", authority):
        raise ValueError(f"A bucket or host cannot hold a wildcard: {pattern}")
    base_path = re.match(r"(?:/[^/*?]*(?=/|\Z))*", path).group()
    return f"{scheme}://{authority}{base_path}", path[len(base_path) :].split("/")[1:]


def _to_entry(address: str, info: fs.FileInfo) -> Iterator[tuple]:
    if info.type != fs.FileType.NotFound:
        yield address, info.type == fs.FileType.Directory, info.size, info.mtime


def _look_up(stores: ArrowStores, address: str) -> Iterator[tuple]:
    return _to_entry(address, stores.look_up(address))


def _list_folder(stores: ArrowStores, folder: str) -> Iterator[tuple]:
    for info in stores.entries(folder):
        yield from _to_entry(f"{folder}/{info.base_name}", info)


def _fetch_entries(
    paths: DataFrame, list_entries: Callable[..., Iterator[tuple]]
) -> DataFrame:
    input_columns = ["file_path"]
    list_path = partial(list_entries, ArrowStores.of(paths.sparkSession))
    return flat_map_rows(
        paths,
        list_path,
        given=input_columns,
        adding=_ENTRY_SCHEMA,
        dropping=input_columns,
    )


def _folders(entries: DataFrame) -> DataFrame:
    num_partitions = entries.sparkSession.sparkContext.defaultParallelism
    return (
        entries.filter("is_dir")
        .select("file_path")
        .repartition(num_partitions, "file_path")
    )


def _list_descendants(folders: DataFrame) -> DataFrame:
    levels = [checkpoint(_fetch_entries(folders, _list_folder))]
    while not levels[-1].filter("is_dir").isEmpty():
        levels.append(checkpoint(_fetch_entries(_folders(levels[-1]), _list_folder)))
    return reduce(DataFrame.unionByName, levels)


def _list_candidates(spark: SparkSession, pattern: str) -> DataFrame:
    """List candidate entries, pruning folders that do not match the pattern prefix."""
    prefix, segments = split_pattern(pattern)
    folders = spark.range(1, numPartitions=1).select(F.lit(prefix).alias("file_path"))
    entries = _fetch_entries(folders, _look_up)
    for segment in segments:
        if "**" in segment:
            return _list_descendants(folders)
        prefix = f"{prefix}/{segment}"
        entries = _fetch_entries(folders, _list_folder).filter(
            matches_glob(F.col("file_path"), prefix)
        )
        folders = _folders(entries)
    return entries


def list_matches(spark: SparkSession, pattern: str) -> DataFrame:
    """Return `file_path`, `is_dir`, `size_bytes` and `modified_at` for entries matching `pattern`.

    The result is checkpointed so that task retries and later passes see the same files.
    """
    pattern = qualify_pattern(spark, pattern)
    candidates = _list_candidates(spark, pattern)
    return checkpoint(candidates.filter(matches_glob(F.col("file_path"), pattern)))


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List files matching `pattern`. Raise `FileNotFoundError` if no file or folder matches."""
    matches = list_matches(spark, pattern)
    if matches.isEmpty():
        raise FileNotFoundError(f"Nothing matches {pattern}")
    return matches.filter(~F.col("is_dir")).drop("is_dir")
