"""Jobs that build and maintain Avro datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from quayside import storage
from quayside.layouts import AVRO_FORMAT, AvroLayout
from quayside.operators.counting import count_values
from quayside.operators.partitioning import TASK_BYTES
from quayside.operators.schemas import conform_to_schema
from quayside.session import overridden
from quayside.sinks.avro import write_avro
from quayside.sinks.quarantine import screened
from quayside.sources.avro_headers import read_header_schemas
from quayside.sources.shards import read_avro

SOURCE = StructField("source", StringType())


def load_sources_to_avro(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    output: str,
    *,
    layout: AvroLayout,
    strict: bool = False,
) -> DataFrame:
    """Write parsed rows from named sources to Avro with a common schema, partitioned by source."""

    def conform_source(name: str, df: DataFrame) -> DataFrame:
        reject_columns = [
            column for column in ("problem", "rejected_text") if column in df.columns
        ]
        labelled = df.withColumn(SOURCE.name, F.lit(name))
        return conform_to_schema(
            labelled, layout.schema, SOURCE.name, "file_path", *reject_columns
        )

    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (conform_source(name, df) for name, df in sources.items()),
    )
    with screened(combined, output, strict=strict) as records:
        write_avro(records, output, layout, SOURCE.name)
    return read_avro(spark, output, layout=layout, subfolders=SOURCE)


def count_with_reader_schema(
    spark: SparkSession, folders: Mapping[str, str], layout: AvroLayout
) -> DataFrame:
    """Count each distinct record per labelled directory, using `layout` as the reader schema.

    Shows how schema evolution affects older files. The label is returned in `written_as`.
    """
    labelled = [
        read_avro(spark, folder, layout=layout).withColumn("written_as", F.lit(label))
        for label, folder in folders.items()
    ]
    records = reduce(DataFrame.unionByName, labelled)
    return count_values(records, "written_as", *layout.schema.names, name="n_records")


def _read_folders(
    reader: DataFrameReader, file_format: str, *folders: str
) -> DataFrame:
    paths = [storage.literal(folder) for folder in folders]
    return reader.format(file_format).option("recursiveFileLookup", True).load(paths)


def _get_common_writer_schema(spark: SparkSession, folders: Sequence[str]) -> str:
    """Return the shared writer schema. Raise on a mismatch, which could silently drop fields."""
    headers = (
        read_header_schemas(spark, *folders).groupBy("schema").agg(F.min("file_path"))
    )
    schema_rows = headers.take(2)
    if not schema_rows:
        raise FileNotFoundError(f"There are no files in {', '.join(folders)}")
    if len(schema_rows) > 1:
        raise ValueError(
            f"{schema_rows[1][1]} has another schema than {schema_rows[0][1]}"
        )
    return schema_rows[0][0]


def compact(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str,
    *,
    target_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Compact the Avro files under one or more directories into files of about `target_bytes`.

    All files must have the same writer schema, which is preserved. The scan bin-packs them into
    partitions of the target size, avoiding a shuffle. The output is published only after its
    record count is verified against the input. Subdirectories are merged, so compact a
    Hive-partitioned (`name=value`) dataset one partition at a time.
    """
    store = storage.Store(spark, output)
    if store.exists(output):
        raise FileExistsError(f"{output} exists already")
    folders = [source] if isinstance(source, str) else source
    writer_schema = _get_common_writer_schema(spark, folders)
    records = _read_folders(
        spark.read.option("avroSchema", writer_schema), AVRO_FORMAT, *folders
    )
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
    }

    def read_compacted(folder: str) -> DataFrame:
        return _read_folders(spark.read.schema(records.schema), AVRO_FORMAT, folder)

    with store.staging_folder(beside=output) as staging_path:
        observation = Observation()
        writer = records.observe(observation, F.count("*").alias("n")).write.format(
            AVRO_FORMAT
        )
        with overridden(spark, scan_conf):
            writer.option("avroSchema", writer_schema).mode("append").save(staging_path)
        n_read = observation.get["n"]
        n_written = read_compacted(staging_path).count()
        if n_read != n_written:
            raise RuntimeError(
                f"Read {n_read} records, but the new files hold {n_written}"
            )
        store.move(staging_path, output)
    return read_compacted(output)
