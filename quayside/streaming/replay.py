"""Replay a table of archived files through a streaming job, for backfills and test runs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.partitioning import (
    estimate_size_bytes,
    range_bucket_id,
    repartition_if_needed,
    max_useful_tasks,
)
from quayside.session import overridden
from quayside.streaming.watch import MAX_BATCH_BYTES, POLL_ONCE, PollingConfig
from quayside.workspace import new_work_folder

# Any job in this package: takes a SparkSession, a stream, an output folder and `polling`.
StreamingJob = Callable[..., DataFrame]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class Replay:
    """Delivers the rows of a table, unchanged, to a watched folder in several batches.

    Each delivery is one micro-batch, so large tables are split into more deliveries. By default,
    all rows for a `file_path` are in the same delivery. With `order_by`, deliveries are instead
    range-partitioned by that column in ascending order.
    """

    def __init__(
        self, table: DataFrame, n_deliveries: int = 2, order_by: str | None = None
    ) -> None:
        self._spark = table.sparkSession
        self._table = table
        folder = new_work_folder(self._spark, "replay")
        self._waiting = storage.join(folder, "waiting")
        self._inbox = storage.join(folder, "inbox")
        self._store = storage.Store(self._spark, folder)

        n_deliveries = max(
            n_deliveries, math.ceil(estimate_size_bytes(table) / MAX_BATCH_BYTES)
        )
        if order_by is None:
            delivery_id = F.pmod(F.xxhash64("file_path"), F.lit(n_deliveries))
        else:
            delivery_id = range_bucket_id(table, order_by, n_deliveries)
        bucketed = repartition_if_needed(table).withColumn("delivery", delivery_id)
        bucketed.write.partitionBy("delivery").parquet(self._waiting)
        partition_names = self._store.names(self._waiting, "delivery=*")
        self._pending = sorted(int(name.partition("=")[2]) for name in partition_names)
        self._store.make_folder(self._inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        reader = self._spark.readStream.schema(self._table.schema)
        return reader.option("recursiveFileLookup", True).parquet(
            storage.literal(self._inbox)
        )

    def deliver_next(self) -> None:
        if self._pending:
            delivery_id = self._pending.pop(0)
            staged_path = storage.join(self._waiting, f"delivery={delivery_id}")
            self._store.move(staged_path, storage.join(self._inbox, str(delivery_id)))

    def run_with_restarts(self, job: StreamingJob, output: str) -> DataFrame:
        """Restart `job` from its checkpoint after each delivery, and return its final result."""
        # The state partition count is fixed on the first run, and each one adds per-batch overhead.
        shuffle_partitions = int(self._spark.conf.get(_SHUFFLE_PARTITIONS))
        n_partitions = min(
            shuffle_partitions, max_useful_tasks(estimate_size_bytes(self._table))
        )
        with overridden(self._spark, {_SHUFFLE_PARTITIONS: str(n_partitions)}):
            while True:
                self.deliver_next()
                result = job(self._spark, self.stream(), output, polling=POLL_ONCE)
                if not self._pending:
                    return result

    def run_live(
        self, job: StreamingJob, output: str, polling: PollingConfig
    ) -> DataFrame:
        """Start `job` once and trigger the next delivery after each batch, until it terminates."""
        self.deliver_next()
        replay_polling = replace(polling, after_batch=lambda _: self.deliver_next())
        return job(self._spark, self.stream(), output, polling=replay_polling)
