"""Running totals over groups too large for one window partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    key_col: str,
    order_cols: list[str],
    value_col: str,
    *,
    levels: int,
    range_bits: int,
) -> DataFrame:
    """Add the exclusive running sum (`preceding`) and `total` of `value_col` for each `key_col`.

    The first of `order_cols` must be an integer column. When `levels` > 1, it is bucketed into
    ranges of `2 ** range_bits`. Each bucket is summed in its own window partition and offset by
    the running total of the preceding buckets, which is computed recursively.
    """

    def window_sum(partition_cols: list[str], frame_end: int) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def sum_preceding(*partition_cols: str) -> Column:
        return window_sum(list(partition_cols), Window.currentRow) - F.col(value_col)

    if levels == 1:
        total = window_sum([key_col], Window.unboundedFollowing)
        return df.withColumns({"preceding": sum_preceding(key_col), "total": total})

    bucketed = df.withColumn("_range", F.shiftright(order_cols[0], range_bits))
    bucket_totals = bucketed.groupBy(key_col, F.col("_range").alias(order_cols[0])).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = with_running_total(
        bucket_totals,
        key_col,
        order_cols[:1],
        value_col,
        levels=levels - 1,
        range_bits=range_bits,
    ).select(key_col, order_cols[0], "preceding", "total")
    join_condition = F.col(key_col).eqNullSafe(F.col("_key")) & (
        F.col("_range") == F.col("_start_of")
    )
    joined = bucketed.join(
        offsets.toDF("_key", "_start_of", "_start", "total"), join_condition
    )
    preceding = F.col("_start") + sum_preceding(key_col, "_range")
    return joined.select(*df.columns, preceding.alias("preceding"), "total")
