"""Conform DataFrames to a target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Select and cast the columns of `schema` in order, followed by `extra_cols`."""
    return df.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema), *extra_cols
    )
