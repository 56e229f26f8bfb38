"""Process each new file once, whether it is discovered by a glob pattern or through a stream.

Patterns are polled with the same listing that batch jobs use. Spark's file stream source is
unsuitable: it skips empty and hidden files, and tracks every path on the driver. Instead, each
batch's processed paths are committed with its output, and new ones are found by an anti-join.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.partitioning import fits_broadcast
from quayside.operators.running_totals import with_running_total
from quayside.sinks.batches import COMPACTION_INTERVAL, BatchedOutput, IncrementalTable
from quayside.sources.files import Source, find_files, is_listing
from quayside.sources.listing import qualify_pattern, split_pattern
from quayside.streaming.first_reports import is_file_event_stream, run_on_first_events
from quayside.streaming.watch import DEFAULT_POLLING, PollingConfig, run_stream
from quayside.workspace import checkpoint

SEEN = "seen"

_BUCKET_BITS = 11

_WriteBatch = Callable[[DataFrame, int], None]


def _split_into_batches(files: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Split a file listing into batches, each under `max_bytes` excluding its last file."""
    weighted = files.withColumn("_bytes", F.greatest("size_bytes", F.lit(1)))
    (total_bytes,) = weighted.agg(F.sum("_bytes")).first()
    if total_bytes is None or total_bytes <= max_bytes:
        yield from [files] if total_bytes else []
        return
    hash_bucket = F.pmod(F.xxhash64("file_path"), F.lit(1 << 2 * _BUCKET_BITS))
    bucketed = weighted.withColumns({"_backlog": F.lit(0), "_lot": hash_bucket})
    totals = with_running_total(
        bucketed,
        "_backlog",
        ["_lot", "file_path"],
        "_bytes",
        levels=2,
        range_bits=_BUCKET_BITS,
    )
    batched = checkpoint(
        totals.withColumn("_share", F.floor(F.col("preceding") / max_bytes))
    )
    for (batch_index,) in (
        batched.select("_share").distinct().take(total_bytes // max_bytes + 1)
    ):
        yield batched.filter(F.col("_share") == batch_index).select(*files.columns)


def _poll_new_batches(
    pattern: str, seen: IncrementalTable, polling: PollingConfig
) -> Iterator[DataFrame]:
    """Yield the unprocessed files that currently match `pattern`, in batches of bounded size."""
    spark = seen.output.spark
    try:
        files = find_files(spark, pattern)
    except FileNotFoundError:
        return
    if polling.skip_hidden:
        base_path, _ = split_pattern(qualify_pattern(spark, pattern))
        files = files.filter(
            ~F.substr("file_path", F.lit(len(base_path) + 1)).rlike("/[_.]")
        )
    listing = files.select("file_path", "size_bytes", "modified_at")
    new_files = checkpoint(listing.join(seen.read(), "file_path", "left_anti"))
    for batch_df in _split_into_batches(new_files, polling.max_batch_bytes):
        if is_listing(files):
            yield batch_df
        else:
            paths = batch_df.select("file_path")
            join_strategy = "broadcast" if fits_broadcast(paths) else "merge"
            yield files.join(paths.hint(join_strategy), "file_path")


def _watch_pattern(
    pattern: str, sink: BatchedOutput, write_batch: _WriteBatch, polling: PollingConfig
) -> None:
    seen = IncrementalTable(sink, SEEN, "file_path STRING", merge=lambda paths: paths)
    last_batch_at = time.monotonic()
    while True:
        polled_at = time.monotonic()
        for files in _poll_new_batches(pattern, seen, polling):
            batch_id = sink.n_batches()
            with sink.committing(batch_id):
                write_batch(files, batch_id)
                seen.update(batch_id, files.select("file_path"), COMPACTION_INTERVAL)
            if polling.after_batch:
                polling.after_batch(batch_id)
            last_batch_at = time.monotonic()
        if polling.once or polled_at - last_batch_at >= polling.idle_limit:
            return
        time.sleep(max(0.0, polled_at + polling.interval - time.monotonic()))


def run_on_new_files(
    source: Source,
    sink: BatchedOutput,
    write_batch: _WriteBatch,
    polling: PollingConfig = DEFAULT_POLLING,
) -> None:
    """Call `write_batch` on each batch of new files and commit its output exactly once, until
    `polling` ends.

    `source` is a glob pattern, a file event stream (deduplicated to the first event per path), or
    any other stream of files. Each batch is a `Source` for the readers in `quayside.sources`.
    """
    if isinstance(source, str):
        _watch_pattern(source, sink, write_batch, polling)
    elif is_file_event_stream(source):
        run_on_first_events(source, sink, write_batch, polling)
    else:
        run_stream(source, sink, write_batch, polling)
