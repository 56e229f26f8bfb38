"""Sink for sharded text files: each `line_text` followed by LF, in no particular order."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.text import BYTE_ORDER_MARK, format_line

log = logging.getLogger(__name__)

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_IDS_PER_TASK = 1 << 33
_RENAME_THREADS = 16
# The manifest lists the staged part files to be renamed to shards for one prefix.
_MANIFEST = "_{}shards"


def as_lines(rows: DataFrame, separator: str, *columns: str) -> DataFrame:
    """Format each row as an unquoted, delimited `line_text`."""
    return rows.select(format_line(separator, *columns).alias("line_text"))


def write_verbatim(text_df: DataFrame, folder: str) -> None:
    """Write a single string column to a new folder without modifying the values."""
    storage.prepare_output_folder(text_df.sparkSession, folder)
    text_df.write.mode("append").text(folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines to a new folder so that they round-trip unchanged.

    Readers strip a byte-order mark (BOM) from the start of a file, so an extra BOM is prepended to
    any shard whose first line starts with one.
    """
    line = F.col("line_text")
    indexed_df = lines.withColumn(
        "_row", F.monotonically_increasing_id() % _IDS_PER_TASK
    )
    needs_bom = (F.col("_row") == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    write_verbatim(indexed_df.select(escaped_line), folder)


def _split_prefix(store: storage.Store, prefix: str) -> list[str]:
    return store.uri(f"{prefix}-").rsplit("/", 1)


def _shard_names(prefix: str, n_shards: int) -> list[str]:
    return [f"{prefix}-{i:05d}-of-{n_shards:05d}" for i in range(n_shards)]


def _find_interrupted_parts(store: storage.Store, prefix: str) -> list[str]:
    """Return the staged part paths of a run interrupted mid-rename, including any already moved."""
    folder, stem = _split_prefix(store, prefix)
    for name in store.names(folder, f"{storage.STAGING}*"):
        staging_folder = storage.join(folder, name)
        manifest_path = storage.join(staging_folder, _MANIFEST.format(stem))
        if store.exists(manifest_path) and store.count(staging_folder, "part-*"):
            return [
                storage.join(staging_folder, part)
                for part in store.read_note(manifest_path).split()
            ]
    return []


def _rename_parts_to_shards(
    store: storage.Store, parts: list[str], prefix: str
) -> list[str]:
    def rename_part(part: str, shard: str) -> None:
        if not store.exists(shard):
            store.move(part, shard)

    shards = _shard_names(prefix, len(parts))
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename_part, parts, shards))
    return shards


def require_unused_prefix(spark: SparkSession, prefix: str) -> None:
    """Raise if numbered shards exist under `prefix`, unless an interrupted run can be resumed."""
    store = storage.Store(spark, prefix)
    folder, stem = _split_prefix(store, prefix)
    n_shards = store.count(folder, f"{storage.literal(stem)}[0-9]*-of-[0-9]*")
    if n_shards and not _find_interrupted_parts(store, prefix):
        raise FileExistsError(f"There are shards named {prefix} already")


def write_lines_with_prefix(lines: DataFrame, prefix: str) -> list[str]:
    """Write lines to files named `<prefix>-00000-of-0000N` and return their paths.

    Part files are renamed only after all have been written. If a run is interrupted while renaming,
    the next run completes the renames instead of writing new data. On an object store a rename is
    a copy, so prefer `write_lines` for large outputs.
    """
    store = storage.Store(lines.sparkSession, prefix)
    if parts := _find_interrupted_parts(store, prefix):
        log.warning(
            "Publishing the shards that an interrupted run wrote for %s", prefix
        )
        return _rename_parts_to_shards(store, parts, prefix)
    require_unused_prefix(lines.sparkSession, prefix)
    manifest_name = _MANIFEST.format(_split_prefix(store, prefix)[1])
    with store.staging_folder(
        beside=f"{prefix}-", keep_if=manifest_name
    ) as staging_folder:
        write_lines(lines, staging_folder)
        part_names = store.names(staging_folder, "part-*")
        store.write_note(
            storage.join(staging_folder, manifest_name), "\n".join(part_names)
        )
        return _rename_parts_to_shards(
            store, [storage.join(staging_folder, name) for name in part_names], prefix
        )
