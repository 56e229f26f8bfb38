"""Incremental jobs that run repeatedly against the same output and process only new files.

Each run commits one `BatchedOutput` batch, unless its input was already processed. An interrupted
run commits nothing, leaves the previous state readable, and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.layouts import (
    PERSON_XML,
    RECORD_XML,
    XML_RECORD_NAME,
    AvroLayout,
    XmlLayout,
)
from quayside.operators.compression import Compression
from quayside.operators.partitioning import fits_broadcast
from quayside.operators.rejects import accepted, reject_details_struct
from quayside.operators.xml import explode_records
from quayside.sinks.avro import write_avro
from quayside.sinks.batches import DATA, QUARANTINE, BatchedOutput
from quayside.sinks.side_outputs import with_side_outputs
from quayside.sources.files import Source, find_files
from quayside.sources.records import read_parsed
from quayside.workspace import checkpoint

LEDGER = "ledger"
_LEDGER_SCHEMA = "file_path STRING, run_no INT, sound BOOLEAN, n_written BIGINT"


def read_ledger(batches: BatchedOutput) -> DataFrame:
    """Return each processed file's 1-based `run_no`, validity (`sound`) and `n_written` count."""
    # Large files have one ledger entry per split.
    entries = batches.read_parquet(batches.folders(LEDGER), _LEDGER_SCHEMA)
    n_written = F.sum("n_written").alias("n_written")
    return entries.groupBy("file_path", "run_no", "sound").agg(n_written)


def _process_new_files(
    batches: BatchedOutput,
    source: Source,
    layout: XmlLayout,
    compression: Compression,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Write records from unprocessed files with `write_batch`, and add the files to the ledger.

    This is a no-op if the source is non-empty and all of its files are already in the ledger.
    """
    batch_no = batches.n_batches()
    new_files = files = find_files(batches.spark, source)
    if batch_no > 0:
        # Anti-join only the paths, so content is shuffled only if there are too many to broadcast.
        new_paths = files.select("file_path").join(
            read_ledger(batches), "file_path", "left_anti"
        )
        new_paths = checkpoint(new_paths)
        if new_paths.isEmpty() and not files.isEmpty():
            return
        new_paths = new_paths.hint(
            "broadcast" if fits_broadcast(new_paths) else "merge"
        )
        new_files = files.join(new_paths, "file_path", "left_semi")

    parsed = read_parsed(batches.spark, new_files, layout, compression)
    is_valid = F.col("problem").isNull()
    ledger_entry = F.struct(
        "file_path",
        F.lit(batch_no + 1).alias("run_no"),
        is_valid.alias("sound"),
        F.when(is_valid, F.size("records"))
        .otherwise(0)
        .cast("long")
        .alias("n_written"),
    )
    side_outputs = {
        batches.folder(LEDGER, batch_no): ledger_entry,
        batches.folder(QUARANTINE, batch_no): reject_details_struct(parsed),
    }
    with batches.committing(batch_no), with_side_outputs(
        parsed, side_outputs
    ) as parsed:
        write_batch(
            accepted(explode_records(parsed, layout)), batches.folder(DATA, batch_no)
        )


def convert_new_xml(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
) -> DataFrame:
    """Convert unprocessed XML files to Avro and append their records to `<output>/data`.

    Invalid files are marked as processed and are not retried. Returns the ledger.
    """
    batches = BatchedOutput(spark, output)
    avro_layout = AvroLayout(layout.schema, record_name)
    _process_new_files(
        batches,
        source,
        layout,
        compression,
        lambda df, folder: write_avro(df, folder, avro_layout),
    )
    return read_ledger(batches)


def merge_record_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = RECORD_XML,
    key: str = "name",
    compression: Compression = "auto",
) -> DataFrame:
    """Merge record counts from unprocessed XML files into a stored count table.

    Returns one row per `key` value with its current count (`n_records`) and its count before the
    last merge (`n_before`). Each merge writes a new table version and retains the previous one.
    """
    batches = BatchedOutput(spark, output)
    layout = layout.only(key)
    count_cols = ("n_before", "n_records")
    schema = StructType(
        [*layout.schema, *(StructField(c, LongType()) for c in count_cols)]
    )

    def read_latest_counts() -> DataFrame:
        return batches.read_parquet(batches.folders()[-1:], schema)

    def merge_counts(records: DataFrame, folder: str) -> None:
        existing = read_latest_counts().select(
            key, F.col("n_records").alias("n_before"), "n_records"
        )
        combined = existing.union(records.select(key, F.lit(0), F.lit(1)))
        combined.groupBy(key).agg(
            *(F.sum(c).alias(c) for c in count_cols)
        ).write.parquet(folder)

    _process_new_files(batches, source, layout, compression, merge_counts)
    return read_latest_counts()
