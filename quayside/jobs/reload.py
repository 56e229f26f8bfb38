"""Keep a table in sync with delimited files that are overwritten in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quayside.layouts import PERSON_LINES, DelimitedLayout
from quayside.operators.delimited import parse_lines
from quayside.operators.partitioning import broadcast_if_small
from quayside.operators.rejects import accepted
from quayside.operators.text import to_lines
from quayside.sinks.batches import (
    DATA,
    QUARANTINE,
    COMPACTION_INTERVAL,
    BatchedOutput,
    IncrementalTable,
)
from quayside.sinks.quarantine import write_rejects
from quayside.workspace import cached, materialize

_VERSION_COLUMNS = ("file_path", "landed_at", "arrival_id")
_VERSION_SCHEMA = "file_path STRING, landed_at TIMESTAMP, arrival_id BIGINT"


def _version_sort_key() -> Column:
    return F.struct("landed_at", "arrival_id")


def _get_latest_per_path(reports: DataFrame) -> DataFrame:
    payload = F.struct(*reports.drop("file_path").columns)
    latest = reports.groupBy("file_path").agg(
        F.max_by(payload, _version_sort_key()).alias("newest")
    )
    return latest.select("file_path", "newest.*")


class ReloadedTable:
    """A table of valid records from each file's latest version, with `file_path` and `arrival_id`.

    The latest version is the readable report with the greatest `landed_at`, with ties broken by the
    highest `arrival_id`. Each batch writes only the rows of its new versions. Superseded rows are
    filtered out on read immediately and dropped at the next compaction, which runs every
    `rewrite_every` batches. Batch directories older than that compaction can then be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: DelimitedLayout = PERSON_LINES,
        rewrite_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._batches = BatchedOutput(spark, output)
        self._layout = layout
        self._rewrite_every = rewrite_every
        self._versions = IncrementalTable(
            self._batches, "versions", _VERSION_SCHEMA, _get_latest_per_path
        )

    def apply(self, reports: DataFrame) -> None:
        """Upsert a batch of reports by path, ignoring stale, duplicate and unreadable reports."""
        batch_no = self._batches.n_batches()
        with cached(self._newer_than_stored(reports)) as new_versions:
            if new_versions.count() == 0:
                return
            parsed = parse_lines(to_lines(new_versions), self._layout)
            table = self._rows(batch_no)
            rewrite_every = self._rewrite_every
            with self._batches.committing(batch_no):
                self._versions.update(
                    batch_no, new_versions.select(*_VERSION_COLUMNS), rewrite_every
                )
                table.update(
                    batch_no,
                    accepted(parsed).select(*table.schema.names),
                    rewrite_every,
                )
                write_rejects(parsed, self._batches.folder(QUARANTINE, batch_no))

    def read(self) -> DataFrame:
        batch_no = self._batches.n_batches() - 1
        return self._rows(batch_no).read(batch_no)

    def _newer_than_stored(self, reports: DataFrame) -> DataFrame:
        """Return the latest new report per path, comparing keys to avoid shuffling stale text."""
        readable = reports.filter(F.col("raw_text").isNotNull())
        readable = readable.select(*_VERSION_COLUMNS, "raw_text")
        stored = self._versions.read().select(
            F.col("file_path").alias("stored_path"),
            _version_sort_key().alias("stored_recency"),
        )
        same_path = F.col("file_path") == F.col("stored_path")
        is_stale = same_path & (_version_sort_key() <= F.col("stored_recency"))
        new_versions = _get_latest_per_path(readable.drop("raw_text")).join(
            stored, is_stale, "left_anti"
        )
        join_keys = ["file_path", "arrival_id"]
        new_versions = broadcast_if_small(materialize(new_versions.select(*join_keys)))
        return _get_latest_per_path(readable.join(new_versions, join_keys, "left_semi"))

    def _rows(self, batch_no: int) -> IncrementalTable:
        def drop_superseded_rows(df: DataFrame) -> DataFrame:
            current_versions = self._versions.read(batch_no)
            return df.join(current_versions, ["file_path", "arrival_id"], "left_semi")

        lineage_schema = (
            StructType().add("file_path", StringType()).add("arrival_id", LongType())
        )
        schema = StructType([*lineage_schema, *self._layout.schema])
        return IncrementalTable(self._batches, DATA, schema, drop_superseded_rows)
