"""Sink for Avro container files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside import storage
from quayside.layouts import AVRO_FORMAT, AvroLayout
from quayside.operators.schemas import conform_to_schema


def write_avro(
    rows: DataFrame, folder: str, layout: AvroLayout, *subfolders: str
) -> None:
    """Write the layout's fields to a new folder, with its schema in the header of every file.

    `subfolders` lists the partition columns; each adds a level of `name=value` folders. The codec
    is taken from the session's `spark.sql.avro.compression.codec`.
    """
    storage.prepare_output_folder(rows.sparkSession, folder)
    writer = conform_to_schema(rows, layout.schema, *subfolders).write.partitionBy(
        *subfolders
    )
    writer.format(AVRO_FORMAT).option("avroSchema", layout.to_json()).mode(
        "append"
    ).save(folder)
