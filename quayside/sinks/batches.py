"""Incremental batch output with exactly-once semantics.

Batch `n` writes `<dataset>/batch=n` folders and then the commit marker `_commits/n`. Only committed
batches are visible, so an interrupted batch is simply rewritten. This needs no atomic rename and
therefore also works on object stores. Concurrent writers to one output are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage

DATA = "data"
QUARANTINE = "quarantine"

# Number of batches between compactions (full rewrites) of a table that can grow large.
COMPACTION_INTERVAL = 16


class BatchedOutput:
    """A folder of datasets that are appended to together, in batches numbered from 0."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._store = storage.Store(spark, root)
        self._commits = storage.join(root, "_commits")

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch number."""
        upper_bound = 1
        while self.is_committed(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_no: not self.is_committed(batch_no),
        )

    def is_committed(self, batch_no: int) -> bool:
        return self._store.exists(storage.join(self._commits, str(batch_no)))

    def folder(self, dataset: str, batch_no: int) -> str:
        return storage.join(self.root, dataset, f"batch={batch_no}")

    def has(self, dataset: str, batch_no: int) -> bool:
        return self._store.exists(self.folder(dataset, batch_no))

    def folders(self, dataset: str = DATA) -> list[str]:
        """Return a dataset's committed folders, assuming that every batch writes to it."""
        return [self.folder(dataset, batch_no) for batch_no in range(self.n_batches())]

    def read_parquet(self, folders: list[str], schema: str | StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(storage.literal, folders))

    @contextmanager
    def committing(self, batch_no: int) -> Iterator[None]:
        """Commit the next batch if the `with` block that writes its folders succeeds."""
        if self.is_committed(batch_no) or (
            batch_no > 0 and not self.is_committed(batch_no - 1)
        ):
            raise ValueError(f"Batch {batch_no} is not the next one in {self.root}")
        self._set_aside_unfinished(batch_no)
        yield
        self._store.mark(storage.join(self._commits, str(batch_no)))

    def _set_aside_unfinished(self, batch_no: int) -> None:
        archive_folder = storage.join(
            self.root, storage.UNFINISHED, storage.unique_name()
        )
        for dataset in self._store.names(self.root, "[!_.]*"):
            if self.has(dataset, batch_no):
                self._store.move(
                    self.folder(dataset, batch_no),
                    storage.join(archive_folder, dataset),
                )


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that is updated by every batch of an output.

    `merge` reduces existing rows and changes, in any order, to the current rows.
    """

    output: BatchedOutput
    name: str
    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame]

    def update(
        self, batch_no: int, changes: DataFrame, compaction_interval: int = 1
    ) -> None:
        """Write the changes for the batch being committed.

        A full snapshot is written every `compaction_interval` batches. Other batches store only
        their changes, so that their cost does not grow with the table; `read` merges them in.
        """
        if batch_no % compaction_interval:
            changes.write.parquet(self.output.folder(f"{self.name}_changes", batch_no))
        else:
            existing_df = self.output.read_parquet(
                self._folders(batch_no - 1), self.schema
            )
            snapshot_df = self.merge(existing_df.unionByName(changes))
            snapshot_df.write.parquet(self.output.folder(self.name, batch_no))

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read the table as of `batch_no`, defaulting to the latest committed batch."""
        folders = self._folders(
            self.output.n_batches() - 1 if batch_no is None else batch_no
        )
        rows = self.output.read_parquet(folders, self.schema)
        return self.merge(rows) if len(folders) > 1 else rows

    def _folders(self, last_batch_no: int) -> list[str]:
        """Return the folders of the latest snapshot and later changes, up to `last_batch_no`."""
        change_folders = []
        for batch_no in range(last_batch_no, -1, -1):
            if self.output.has(self.name, batch_no):
                return [self.output.folder(self.name, batch_no), *change_folders]
            change_folders.append(self.output.folder(f"{self.name}_changes", batch_no))
        return change_folders
