"""Read schemas from Avro file headers on the executors, without decoding any records."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.operators.arrow_batches import flat_map_rows
from quayside.sources.listing import qualify_pattern
from quayside.sources.native import scan_paths
from quayside.sources.stores import ArrowStores

_MAGIC = b"Obj\x01"


def _read_long(stream: BinaryIO) -> int:
    """Read an Avro long, encoded as a zigzag varint with seven data bits per byte."""
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    return (value >> 1) ^ -(value & 1)


def header_schema(stream: BinaryIO) -> str:
    """Return the schema from a file's header as JSON with normalized whitespace and key order."""
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("Not an Avro file")
    metadata = {}
    while n_entries := _read_long(stream):
        if n_entries < 0:
            _read_long(stream)
        for _ in range(abs(n_entries)):
            key = stream.read(_read_long(stream))
            metadata[key] = stream.read(_read_long(stream))
    return json.dumps(json.loads(metadata[b"avro.schema"]), sort_keys=True)


def read_header_schemas(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the `file_path` and header `schema` of every Avro file under `folders`."""
    stores = ArrowStores.of(spark)

    def read_schema(path: str, content: bytes | None) -> Iterator[tuple[str]]:
        with (
            io.BytesIO(content) if content else io.BufferedReader(stores.open(path))
        ) as stream:
            try:
                yield (header_schema(stream),)
            except (ValueError, KeyError) as error:
                raise ValueError(f"{path} has no Avro header") from error

    # If tasks cannot access a store directly, Spark has to load each file in full.
    is_accessible = all(
        stores.reaches(qualify_pattern(spark, folder)) for folder in folders
    )
    content = F.lit(None).cast("binary") if is_accessible else F.col("content")
    files = scan_paths(spark, "binaryFile", *folders)
    return flat_map_rows(
        files.select("file_path", content.alias("content")),
        read_schema,
        given=["file_path", "content"],
        adding=StructType().add("schema", StringType()),
        dropping=["content"],
    )
