"""Read the files in a listing on executors, as whole files, blocks or numbered lines.

Listed sizes are only used for planning. They may be null or stale, and every file is read to EOF
regardless. A file that cannot be fully read produces one row with null content, whatever its size.
"""

from __future__ import annotations

import logging
import math
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quayside.functions.paths import parent_folder
from quayside.functions.text import decode_utf8, split_lines
from quayside.operators.arrow_batches import flat_map_rows
from quayside.operators.blocks import LINE_BOUNDARY, RUN_BITS, count_merge_levels
from quayside.operators.compression import (
    RAW_BYTES_SCHEMA,
    READ_ERRORS,
    Compression,
    resolve_codec,
    flat_map_files,
    open_raw_bytes,
    iter_decompressed_chunks,
    read_or_none,
)
from quayside.operators.partitioning import TASK_BYTES
from quayside.operators.running_totals import with_running_total
from quayside.operators.text import number_lines
from quayside.sources.stores import ArrowStores
from quayside.workspace import checkpoint

log = logging.getLogger(__name__)

BLOCK_BYTES = 4 * 1024 * 1024

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 * 1024
# Step size and overlap for boundary searches. A match must not depend on bytes beyond the margin.
_SEARCH_BYTES, _MARGIN_BYTES = 64 * 1024, 1024

_RANGE_COLUMNS = ["file_path", "codec", "range_no", "is_last"]
_BLOCK_SCHEMA = (
    StructType()
    .add("block_no", LongType())
    .add("n_before", LongType())
    .add(*RAW_BYTES_SCHEMA)
)


def _repartition_by_size(df: DataFrame, size_bytes: Column, *keys: str) -> DataFrame:
    """Repartition files or byte ranges, deriving the partition count from their total size."""
    cost = F.coalesce(size_bytes, F.lit(0)) + _OPEN_COST_BYTES
    num_rows, total_cost = df.agg(
        F.count("*"), F.coalesce(F.sum(cost), F.lit(0))
    ).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_rows, max(parallelism, math.ceil(total_cost / TASK_BYTES)))
    return df.repartition(max(1, num_partitions), *keys)


def repartition_files(listing: DataFrame, compression: Compression) -> DataFrame:
    """Add each file's `codec` to a listing and repartition it for whole-file reads."""
    files = listing.withColumn("codec", resolve_codec(F.col("file_path"), compression))
    return _repartition_by_size(files, F.col("size_bytes"), "file_path")


def _fetch_file_size(stores: ArrowStores, path: str) -> Iterator[tuple[int | None]]:
    try:
        with stores.open(path) as stream:
            yield (stream.size(),)
    except READ_ERRORS:
        yield (None,)


def refresh_file_sizes(listing: DataFrame) -> DataFrame:
    """Return a checkpointed listing with current `size_bytes`, null for files that fail to open."""
    spark = listing.sparkSession
    size_schema = StructType().add("size_bytes", LongType())
    files = listing.repartition(spark.sparkContext.defaultParallelism, "file_path")
    fetch_size = partial(_fetch_file_size, ArrowStores.of(spark))
    refreshed = flat_map_rows(
        files,
        fetch_size,
        given=["file_path"],
        adding=size_schema,
        dropping=size_schema.names,
    )
    return checkpoint(refreshed)


def split_listing_by_size(
    listing: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files that fit in one block and those confirmed to be larger (None if empty)."""
    size = F.col("size_bytes")
    needs_refresh = size.isNull() | (size > block_bytes)
    if listing.filter(needs_refresh).isEmpty():
        return listing, None
    refreshed = refresh_file_sizes(listing.filter(needs_refresh))
    is_large = size.isNotNull() & needs_refresh
    small_files = listing.filter(~needs_refresh).unionByName(
        refreshed.filter(~is_large)
    )
    return small_files, (
        None if refreshed.filter(is_large).isEmpty() else refreshed.filter(is_large)
    )


def _read_whole_file(
    stores: ArrowStores, path: str, codec: str
) -> Iterator[tuple[bytes | None]]:
    yield (read_or_none(path, codec, partial(stores.open, path)),)


def fetch_files(listing: DataFrame, compression: Compression = "auto") -> DataFrame:
    """Read and decompress each file. Failed reads are logged and produce null `raw_bytes`."""
    read_file = partial(_read_whole_file, ArrowStores.of(listing.sparkSession))
    files = repartition_files(listing, compression)
    return flat_map_rows(
        files, read_file, given=["file_path", "codec"], adding=RAW_BYTES_SCHEMA
    ).select(
        "file_path",
        parent_folder(F.col("file_path")).alias("folder"),
        "modified_at",
        "raw_bytes",
    )


def _count_line_breaks(block: bytes) -> int:
    return block.count(b"\n") + block.count(b"\r") - block.count(b"\r\n")


@dataclass(frozen=True)
class _RangeReader:
    """Reader for boundary-aligned byte ranges of a file.

    A range runs from the first boundary in one `block_bytes` interval to the first in the next.
    The last range runs to EOF and may span multiple blocks.
    """

    open_file: Callable[[str], BinaryIO]
    block_bytes: int
    boundary: re.Pattern[bytes]

    def _first_boundary(self, stream: BinaryIO, start: int, end: int) -> int:
        for offset in range(start, end, _SEARCH_BYTES):
            window_start = stream.seek(max(0, offset - _MARGIN_BYTES))
            window = stream.read(_SEARCH_BYTES + 2 * _MARGIN_BYTES)
            match = self.boundary.search(window, offset - window_start)
            if match and window_start + match.start() < offset + _SEARCH_BYTES:
                return min(window_start + match.start(), end)
        return end

    def _to_the_end(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        buffer, search_offset = bytearray(), 0
        for chunk in chunks:
            buffer += chunk
            while len(buffer) > self.block_bytes:
                match = self.boundary.search(
                    buffer, max(self.block_bytes, search_offset)
                )
                search_offset = 0 if match else len(buffer) - _MARGIN_BYTES
                if not match:
                    break
                yield bytes(buffer[: match.start()])
                del buffer[: match.start()]
        yield bytes(buffer)

    def _blocks(
        self, path: str, codec: str, range_no: int, is_last: bool
    ) -> Iterator[bytes]:
        with self.open_file(path) as stream:
            if range_no == 0 and is_last:
                yield from self._to_the_end(iter_decompressed_chunks(stream, codec))
                return
            size = stream.size()
            limit = size if is_last else (range_no + 1) * self.block_bytes
            start = range_no and self._first_boundary(
                stream, range_no * self.block_bytes, limit
            )
            end = self._first_boundary(stream, limit, size) if start < limit else start
            stream.seek(start)
            if is_last:
                yield from self._to_the_end(
                    iter(partial(stream.read, BLOCK_BYTES), b"")
                )
            else:
                yield stream.read(end - start)

    def as_they_come(
        self, path: str, codec: str, range_no: int, is_last: bool
    ) -> Iterator[tuple]:
        """Yield a range's blocks as they are read, ending with a null block if reading fails."""
        block_no = range_no
        try:
            for block in self._blocks(path, codec, range_no, is_last):
                yield block_no, None, block
                block_no += 1
        except READ_ERRORS as error:
            log.warning("Cannot read %s: %s", path, error)
            yield block_no, None, None

    def probe(self, *range_args) -> Iterator[tuple[int | None]]:
        """Yield the number of line breaks in a range, or null if it is unreadable."""
        counts = [
            None if block is None else _count_line_breaks(block)
            for _, _, block in self.as_they_come(*range_args)
        ]
        yield (None if None in counts else sum(counts),)

    def checked(
        self, path: str, codec: str, range_no: int, is_last: bool, n_before: int | None
    ) -> Iterator[tuple]:
        """Yield a range's blocks with their line offsets, or a null block for an unreadable file.

        For multi-range files, a non-null `n_before` means `probe` found the whole file readable.
        """
        blocks = self._blocks(path, codec, range_no, is_last)
        if range_no == 0 and is_last:
            last_block_no, _, last_block = deque(
                self.as_they_come(path, codec, 0, True), maxlen=1
            ).pop()
            if last_block_no == 0 or last_block is None:
                blocks = [last_block]
        elif n_before is None:
            blocks, n_before = [None], 0
        for block_no, block in enumerate(blocks, range_no):
            yield block_no, n_before, block
            n_before += _count_line_breaks(block or b"")


def _read_in_memory_blocks(
    files: DataFrame,
    compression: Compression,
    block_bytes: int,
    boundary: re.Pattern[bytes],
) -> DataFrame:
    def read_file_blocks(
        path: str, codec: str, raw_bytes: bytes | None
    ) -> Iterator[tuple]:
        reader = _RangeReader(
            lambda _: open_raw_bytes(raw_bytes), block_bytes, boundary
        )
        return reader.checked(path, codec, range_no=0, is_last=True, n_before=0)

    raw_files = files.select("file_path", "raw_bytes")
    return flat_map_files(raw_files, compression, read_file_blocks, _BLOCK_SCHEMA).drop(
        "codec"
    )


def _plan_whole_file_ranges(listing: DataFrame, compression: Compression) -> DataFrame:
    zero = F.lit(0).cast("long")
    single_range_columns = {"range_no": zero, "is_last": F.lit(True), "preceding": zero}
    return (
        repartition_files(listing, compression)
        .withColumns(single_range_columns)
        .select(*_RANGE_COLUMNS, "preceding")
    )


def _plan_split_ranges(large_files: DataFrame, block_bytes: int) -> DataFrame:
    last_range_no = F.floor((F.col("size_bytes") - 1) / block_bytes)
    ranges = large_files.withColumn(
        "range_no", F.explode(F.sequence(F.lit(0), last_range_no))
    )
    ranges = ranges.withColumns(
        {"codec": F.lit("none"), "is_last": F.col("range_no") == last_range_no}
    )
    return _repartition_by_size(
        ranges.select(*_RANGE_COLUMNS), F.lit(block_bytes), "file_path", "range_no"
    )


def _with_line_offsets(ranges: DataFrame, reader: _RangeReader) -> DataFrame:
    """Add `preceding`, the number of lines before each range.

    For an unreadable file, only the first range is kept, with a null offset.
    """
    line_count_schema = StructType().add("n_lines", LongType())
    line_counts = checkpoint(
        flat_map_rows(
            ranges, reader.probe, given=_RANGE_COLUMNS, adding=line_count_schema
        )
    )
    failed_files = (
        line_counts.filter(F.col("n_lines").isNull()).groupBy("file_path").count()
    )
    levels = count_merge_levels(line_counts, RUN_BITS, "range_no")
    offsets = with_running_total(
        line_counts,
        "file_path",
        ["range_no"],
        "n_lines",
        levels=levels,
        range_bits=RUN_BITS,
    )
    is_readable = F.col("count").isNull()
    ranges_to_read = offsets.join(failed_files, "file_path", "left").filter(
        is_readable | (F.col("range_no") == 0)
    )
    preceding = F.when(is_readable, F.col("preceding")).alias("preceding")
    ranges_to_read = checkpoint(ranges_to_read.select(*_RANGE_COLUMNS, preceding))
    return _repartition_by_size(
        ranges_to_read, F.lit(reader.block_bytes), "file_path", "range_no"
    )


def fetch_blocks(
    listing: DataFrame,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
    *,
    boundary: str = "",
    divide: bool = True,
    check_first: bool = True,
) -> DataFrame:
    """Read each file as numbered blocks, split at `boundary`, a zero-width regex.

    With `divide`, large uncompressed files are split into ranges and read in parallel. Any other
    file is streamed by a single task, which emits its blocks sequentially.

    With `check_first`, multi-block files are read twice so that blocks are only emitted if the
    whole file is readable, and `n_before` holds the number of lines before each block. A file that
    becomes unavailable between the two passes fails the job. Without `check_first`, a read failure
    produces a null block alongside the blocks that were read successfully.

    If the input already has `raw_bytes`, files are read from that column and always checked first.
    """
    spark = listing.sparkSession
    boundary_regex = re.compile(boundary.encode())
    if "raw_bytes" in listing.columns:
        return _read_in_memory_blocks(listing, compression, block_bytes, boundary_regex)
    reader = _RangeReader(ArrowStores.of(spark).open, block_bytes, boundary_regex)
    is_uncompressed = resolve_codec(F.col("file_path"), compression) == "none"
    small_files, large_files = (
        split_listing_by_size(listing.filter(is_uncompressed), block_bytes)
        if divide
        else (None, None)
    )
    if large_files is None:
        ranges = _plan_whole_file_ranges(listing, compression)
    else:
        split_ranges = _plan_split_ranges(large_files, block_bytes)
        unsplit_files = listing.filter(~is_uncompressed).unionByName(small_files)
        ranges = _plan_whole_file_ranges(unsplit_files, compression).unionByName(
            _with_line_offsets(split_ranges, reader) if check_first else split_ranges,
            allowMissingColumns=True,
        )
    read_range = reader.checked if check_first else reader.as_they_come
    input_columns = [*_RANGE_COLUMNS, "preceding"] if check_first else _RANGE_COLUMNS
    return flat_map_rows(
        ranges, read_range, given=input_columns, adding=_BLOCK_SCHEMA
    ).select("file_path", *_BLOCK_SCHEMA.names)


def fetch_lines(
    listing: DataFrame,
    compression: Compression = "auto",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read files of any size as numbered lines. An unreadable file produces one null line.

    Lines are never shuffled.
    """
    blocks = fetch_blocks(listing, compression, block_bytes, boundary=LINE_BOUNDARY)
    lines = split_lines(
        decode_utf8(F.col("raw_bytes")), at_file_start=F.col("block_no") == 0
    )
    numbered_lines = number_lines(blocks, lines, F.col("n_before"))
    return numbered_lines.select("file_path", "line_no", "line_text")
