"""Streaming jobs that append the contents of each new file to `<output>/data`.

Rejected lines and files go to `<output>/quarantine` and do not stop the stream. Each job returns
its full output on termination.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import (
    LINE_RECORD_NAME,
    PERSON_LINES,
    PERSON_XML,
    XML_RECORD_NAME,
    AvroLayout,
    DelimitedLayout,
    XmlLayout,
)
from quayside.operators.compression import Compression
from quayside.operators.delimited import parse_lines
from quayside.operators.rejects import UNREADABLE, accepted
from quayside.sinks.avro import write_avro
from quayside.sinks.batches import DATA, QUARANTINE, BatchedOutput
from quayside.sinks.quarantine import diverting_rejects
from quayside.sinks.text import as_lines, write_lines
from quayside.sources.files import Source, read_lines, read_numbered_lines
from quayside.sources.records import read_records
from quayside.sources.shards import read_avro, read_text_shards
from quayside.streaming.new_files import run_on_new_files
from quayside.streaming.watch import DEFAULT_POLLING, PollingConfig


def _append(
    spark: SparkSession,
    source: Source,
    output: str,
    parse: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, str], None],
    polling: PollingConfig,
) -> BatchedOutput:
    sink = BatchedOutput(spark, output)

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        with diverting_rejects(
            parse(new_files), sink.folder(QUARANTINE, batch_id)
        ) as parsed:
            write(accepted(parsed), sink.folder(DATA, batch_id))

    run_on_new_files(source, sink, write_batch, polling)
    return sink


def store_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    compression: Compression = "auto",
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Append every line of each new text file, with its path, as Parquet."""

    def parse(files: DataFrame) -> DataFrame:
        reject_reason = F.when(F.col("line_text").isNull(), UNREADABLE)
        return read_lines(spark, files, compression).withColumn(
            "problem", reject_reason
        )

    def write(lines: DataFrame, folder: str) -> None:
        lines.write.parquet(folder)

    sink = _append(spark, source, output, parse, write, polling)
    return sink.read_parquet(sink.folders(), "file_path STRING, line_text STRING")


def csv_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: DelimitedLayout = PERSON_LINES,
    record_name: str = LINE_RECORD_NAME,
    compression: Compression = "auto",
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Append the valid lines of each new delimited file as Avro records."""
    avro_layout = AvroLayout(layout.schema, record_name)

    def parse(files: DataFrame) -> DataFrame:
        return parse_lines(read_numbered_lines(spark, files, compression), layout)

    sink = _append(
        spark, source, output, parse, partial(write_avro, layout=avro_layout), polling
    )
    return read_avro(spark, *sink.folders(), layout=avro_layout)


def xml_to_avro(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    record_name: str = XML_RECORD_NAME,
    compression: Compression = "auto",
    split: bool = False,
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Append the records of each new XML file as Avro records."""
    avro_layout = AvroLayout(layout.schema, record_name)
    parse = partial(
        read_records, spark, layout=layout, compression=compression, split=split
    )
    sink = _append(
        spark, source, output, parse, partial(write_avro, layout=avro_layout), polling
    )
    return read_avro(spark, *sink.folders(), layout=avro_layout)


def xml_to_csv(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    layout: XmlLayout = PERSON_XML,
    separator: str = ";",
    compression: Compression = "auto",
    split: bool = False,
    polling: PollingConfig = DEFAULT_POLLING,
) -> DataFrame:
    """Append the records of each new XML file as unquoted delimited lines."""

    def write(records: DataFrame, folder: str) -> None:
        write_lines(as_lines(records, separator, *layout.schema.names), folder)

    parse = partial(
        read_records, spark, layout=layout, compression=compression, split=split
    )
    sink = _append(spark, source, output, parse, write, polling)
    return read_text_shards(spark, *sink.folders())
