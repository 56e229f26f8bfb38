"""Deduplicate a stream of file events, such as object store notifications, by path.

Each event has a monotonically increasing `arrival_id` and a `file_path`. Events may be
redelivered, and overwriting a file produces a new event. A path's first event is the one with the
lowest `arrival_id`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.batches import BatchedOutput
from quayside.streaming.watch import DEFAULT_POLLING, PollingConfig, run_stream


def is_file_event_stream(stream: DataFrame) -> bool:
    return "arrival_id" in stream.columns


def run_on_first_events(
    events: DataFrame,
    sink: BatchedOutput,
    write_batch: Callable[[DataFrame, int], None],
    polling: PollingConfig = DEFAULT_POLLING,
) -> None:
    """Like `run_stream`, but pass only the first event for each path to `write_batch`.

    The state is one counter per path and holds no file content. A path is new if all the events
    counted for it so far are in the current batch. `dropDuplicates` would keep an arbitrary event
    from that batch, and would shuffle every event for a hot key to a single task.
    """
    event_counts = events.groupBy("file_path").agg(F.count("*").alias("n_so_far"))
    payload = F.struct(*events.drop("file_path").columns)

    def write_first_events(batch_df: DataFrame, batch_id: int) -> None:
        first_events = batch_df.groupBy("file_path").agg(
            (F.count("arrival_id") == F.max("n_so_far")).alias("is_new"),
            F.min_by(payload, "arrival_id").alias("first"),
        )
        write_batch(
            first_events.filter("is_new").select("file_path", "first.*"), batch_id
        )

    events_and_counts = events.unionByName(event_counts, allowMissingColumns=True)
    run_stream(events_and_counts, sink, write_first_events, polling)
