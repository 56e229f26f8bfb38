"""Read folders of text or Avro shards, such as the output of this package's jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside import storage
from quayside.layouts import AVRO_FORMAT, AvroLayout


def read_text_shards(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the text files in `folders` as one `line_text` row per line."""
    return spark.read.text([storage.literal(folder) for folder in folders]).toDF(
        "line_text"
    )


def read_avro(
    spark: SparkSession,
    *folders: str,
    layout: AvroLayout,
    subfolders: StructField | None = None,
) -> DataFrame:
    """Read Avro files using `layout` as the reader schema, regardless of their writer schemas.

    Fields are matched by name and extra fields are dropped. Missing fields take their defaults,
    while stored nulls are preserved. `subfolders` declares the partition column for Hive-style
    `name=value` folders.
    """
    schema = StructType([subfolders, *layout.schema]) if subfolders else layout.schema
    reader = (
        spark.read.format(AVRO_FORMAT)
        .option("avroSchema", layout.to_json())
        .schema(schema)
    )
    return reader.load([storage.literal(folder) for folder in folders]).select(
        *schema.names
    )
