"""Read Parquet tables of files, lines or byte ranges, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.partitioning import repartition_if_needed

_XML_FILES_SCHEMA = (
    "file_path STRING, folder STRING, modified_at TIMESTAMP, raw_text STRING"
)

TABLE_SCHEMAS = {
    "csv_lines": "file_path STRING, line_no BIGINT, folder STRING, line_text STRING",
    "record_files": _XML_FILES_SCHEMA,
    "person_files": _XML_FILES_SCHEMA,
    "text_files": "file_path STRING, folder STRING, modified_at TIMESTAMP, raw_bytes BINARY",
    "packed_files": (
        "file_path STRING, folder STRING, layout STRING, modified_at TIMESTAMP, raw_bytes BINARY"
    ),
    "file_blocks": "file_path STRING, block_no BIGINT, raw_bytes BINARY",
    "inbox_files": (
        "arrival_id BIGINT, file_path STRING, folder STRING, landed_at TIMESTAMP, raw_text STRING"
    ),
    "stored_objects": "file_path STRING, is_dir BOOLEAN, size_bytes BIGINT",
    "file_patterns": "pattern_id BIGINT, file_pattern STRING",
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read `table_name` from `tables_dir` using its declared schema."""
    path = storage.literal(storage.join(tables_dir, f"{table_name}.parquet"))
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_file_table(
    spark: SparkSession, tables_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the path, content and extra `columns` of a whole-file table, partitioned for parsing."""
    df = read_table(spark, tables_dir, table_name)
    content_column = "raw_text" if "raw_text" in df.columns else "raw_bytes"
    return repartition_if_needed(df, "file_path").select(
        "file_path", *columns, content_column
    )


def read_person_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all person XML files: large files as blocks, the rest whole with a null `block_no`."""
    blocks = read_table(spark, tables_dir, "file_blocks").filter(
        F.col("file_path").endswith(".xml")
    )
    content = F.col("raw_text").cast("binary").alias("raw_bytes")
    whole_files = read_table(spark, tables_dir, "person_files").select(
        "file_path", content
    )
    return blocks.unionByName(whole_files, allowMissingColumns=True)
