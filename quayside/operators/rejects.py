"""Separate accepted and rejected rows based on the `problem` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

UNREADABLE = "unreadable"

# Columns retained for rejected rows, when present in the source.
_REJECT_COLUMNS = (
    "source",
    "file_path",
    "arrival_id",
    "line_no",
    "problem",
    "rejected_text",
)


def _get_reject_columns(df: DataFrame) -> list[str]:
    return [name for name in _REJECT_COLUMNS if name in df.columns]


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("problem").isNull()).drop("problem", "rejected_text")


def select_rejects(df: DataFrame) -> DataFrame:
    """Return the source location and error details of each rejected row."""
    return df.filter(F.col("problem").isNotNull()).select(*_get_reject_columns(df))


def reject_details_struct(df: DataFrame) -> Column:
    """Return the `select_rejects` columns as a struct, or null for an accepted row."""
    return F.when(F.col("problem").isNotNull(), F.struct(*_get_reject_columns(df)))


def fail_on_reject(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails any action on the first rejected row and reports its details."""
    message = F.concat(
        F.lit("Rejected in strict mode: "),
        F.to_json(F.struct(*_get_reject_columns(df))),
    )
    return df.filter(
        F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(message))
    )


def group_with_rejects(df: DataFrame, *keys: str) -> GroupedData:
    """Group accepted rows by `keys`, and group rejected rows separately for each file.

    One aggregation then yields both the result and the files to quarantine, so the input is read
    and parsed only once.
    """
    rejected_path = F.when(F.col("problem").isNotNull(), F.col("file_path"))
    return df.withColumn("file_path", rejected_path).groupBy(
        *keys, "file_path", "problem"
    )
