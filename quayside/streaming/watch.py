"""Polling configuration and a streaming query runner with an idle timeout."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside import storage
from quayside.session import overridden
from quayside.sinks.batches import BatchedOutput

MAX_BATCH_BYTES = 64 * 1024**3

# State grows with every distinct path or name, so use RocksDB to keep it on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class PollingConfig:
    """Polling and termination settings for a streaming job.

    The job polls every `interval` seconds and stops at the first empty poll at least `idle_limit`
    seconds after its last batch. With `once`, it processes the available data and then stops.
    `after_batch` is called with the ID of each committed batch.

    For glob sources, a backlog is split into batches of about `max_batch_bytes`. Each path is read
    once, so a file must be complete when it appears. With `skip_hidden`, names that start with `_`
    or `.` are ignored, so that producers can upload under a hidden name and then rename.
    """

    interval: float = 30.0
    idle_limit: float = 120.0
    once: bool = False
    after_batch: Callable[[int], object] | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES
    skip_hidden: bool = False


DEFAULT_POLLING = PollingConfig()
POLL_ONCE = PollingConfig(once=True)


def run_stream(
    stream: DataFrame,
    sink: BatchedOutput,
    write_batch: Callable[[DataFrame, int], None],
    polling: PollingConfig = DEFAULT_POLLING,
) -> None:
    """Commit each batch of new or updated rows to `sink` exactly once, until `polling` ends."""
    last_batch_at = time.monotonic()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_batch_at
        if sink.is_committed(batch_id):
            # The job stopped before Spark checkpointed this batch. Rerun it only to update state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with sink.committing(batch_id):
                write_batch(batch_df, batch_id)
        if polling.after_batch:
            polling.after_batch(batch_id)
        last_batch_at = time.monotonic()

    interval = f"{int(polling.interval * 1000)} milliseconds"
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", storage.join(sink.root, "_checkpoint"))
        .trigger(
            **({"availableNow": True} if polling.once else {"processingTime": interval})
        )
    )
    spark = stream.sparkSession
    state_config = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with overridden(spark, state_config):
        query = writer.start()
    try:
        while query.isActive and not polling.once:
            # Blocks until a poll finds no new data, so no files are pending afterwards.
            query.processAllAvailable()
            if time.monotonic() - last_batch_at >= polling.idle_limit:
                query.stop()
        query.awaitTermination()
    finally:
        query.stop()
