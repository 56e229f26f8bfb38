"""Streaming jobs that aggregate XML files of any size and publish totals after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside import storage
from quayside.layouts import PERSON_XML, RECORD_XML, XmlLayout
from quayside.operators.compression import Compression
from quayside.operators.counting import count_values_with_rejects
from quayside.operators.rejects import accepted
from quayside.operators.xml_audits import compute_control_totals, totals_by_field
from quayside.sinks.batches import (
    DATA,
    QUARANTINE,
    COMPACTION_INTERVAL,
    BatchedOutput,
    IncrementalTable,
)
from quayside.sinks.quarantine import diverting_rejects
from quayside.sinks.text import as_lines, write_lines
from quayside.sources.files import Source
from quayside.sources.records import read_parsed, read_records
from quayside.streaming.new_files import run_on_new_files
from quayside.streaming.watch import DEFAULT_POLLING, PollingConfig


def _sum_by_keys(keys: list[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


def _empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_path STRING, raw_text STRING")


def _write_final_lines(lines: DataFrame, sink: BatchedOutput) -> None:
    store = storage.Store(sink.spark, sink.root)
    folder = storage.join(sink.root, "lines", f"after={sink.n_batches()}")
    if not store.exists(folder):
        with store.staging_folder(beside=folder) as staging:
            write_lines(lines, staging)
            store.move(staging, folder)


def record_counts_table(
    spark: SparkSession,
    output: str,
    *,
    layout: XmlLayout = RECORD_XML,
    key: str = "name",
) -> IncrementalTable:
    """Return the output table of `count_records`, which can be read while the job runs."""
    schema = StructType([layout.schema[key], StructField("n_records", LongType())])
    return IncrementalTable(
        BatchedOutput(spark, output), DATA, schema, partial(_sum_by_keys, [key])
    )


def count_records(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = RECORD_XML,
    key: str = "name",
    compression: Compression = "auto",
    polling: PollingConfig = DEFAULT_POLLING,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Maintain running counts of XML records grouped by `key` as files arrive.

    Each batch publishes a delta, with a full snapshot every `rewrite_every` batches. On
    termination, the job writes `value,count` lines to `<output>/lines/after=<number of batches>`.
    """
    counts = record_counts_table(spark, output, layout=layout, key=key)
    sink = counts.output

    def write_batch(files: DataFrame, batch_id: int) -> None:
        records = read_records(spark, files, layout.only(key), compression)
        batch_counts = count_values_with_rejects(records, key, name="n_records")
        with diverting_rejects(
            batch_counts, sink.folder(QUARANTINE, batch_id)
        ) as delta:
            counts.update(
                batch_id, accepted(delta).select(key, "n_records"), rewrite_every
            )

    run_on_new_files(source, sink, write_batch, polling)
    _write_final_lines(as_lines(counts.read(), ",", key, "n_records"), sink)
    return counts.read()


def scan_xml(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    compression: Compression = "auto",
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Parse XML files as they arrive, and maintain running control totals per `folder`."""

    def compute_totals(files: DataFrame) -> DataFrame:
        parsed = read_parsed(spark, files, layout, compression, carrying=["folder"])
        return compute_control_totals(parsed, layout, "folder")

    sink = BatchedOutput(spark, output)
    schema = compute_totals(_empty_documents(spark)).schema
    totals = IncrementalTable(sink, DATA, schema, partial(_sum_by_keys, ["folder"]))
    run_on_new_files(
        source,
        sink,
        lambda files, batch_id: totals.update(batch_id, compute_totals(files)),
        polling,
    )
    return totals.read()


def export_totals_table(
    spark: SparkSession,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    key: str = "name",
) -> IncrementalTable:
    """Return the output table of `total_exports`, which can be read while the job runs."""
    schema = totals_by_field(
        read_parsed(spark, _empty_documents(spark), layout), layout, key
    ).schema
    merge = partial(_sum_by_keys, ["kind", key])
    return IncrementalTable(BatchedOutput(spark, output), DATA, schema, merge)


def total_exports(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    key: str = "name",
    compression: Compression = "auto",
    polling: PollingConfig = DEFAULT_POLLING,
    rewrite_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Maintain running totals by `key` and overall control totals as XML files arrive.

    Each file is parsed once for both; see `xml_audits.totals_by_field` for the output rows. Invalid
    files are quarantined, and the final counts are written as lines, as in `count_records`.
    """
    totals = export_totals_table(spark, output, layout=layout, key=key)
    sink = totals.output

    def write_batch(files: DataFrame, batch_id: int) -> None:
        parsed = read_parsed(spark, files, layout, compression)
        with diverting_rejects(parsed, sink.folder(QUARANTINE, batch_id)) as parsed:
            totals.update(batch_id, totals_by_field(parsed, layout, key), rewrite_every)

    run_on_new_files(source, sink, write_batch, polling)
    counts = totals.read().filter(F.col("kind") == key)
    _write_final_lines(as_lines(counts, ",", key, "n_records"), sink)
    if sink.n_batches() == 0:
        return totals_by_field(
            read_parsed(spark, _empty_documents(spark), layout), layout, key
        )
    return totals.read()
