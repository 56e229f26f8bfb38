"""Exact age statistics per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.counting import count_values
from quayside.operators.running_totals import with_running_total

# Two 16-bit levels cover every 32-bit age with at most 65536 rows per window partition.
_AGE_RANGE_BITS = 16


def age_profile(persons: DataFrame) -> DataFrame:
    """Compute `n_persons` and the min, exact lower median, max and mean age per name.

    The median comes from each name's age histogram, which avoids sorting individual records. If
    invalid ages could make a histogram too large for one window partition, its running total is
    computed in range buckets.
    """
    age, n = F.col("age"), F.col("n")
    persons = persons.filter(age.isNotNull())
    levels = 1 if persons.select(age).distinct().count() <= 2**_AGE_RANGE_BITS else 2
    histogram = count_values(persons, "name", "age", name="n")
    cumulative_counts = with_running_total(
        histogram, "name", ["age"], "n", levels=levels, range_bits=_AGE_RANGE_BITS
    )
    reaches_median = 2 * (F.col("preceding") + n) >= F.col("total")
    return cumulative_counts.groupBy("name").agg(
        F.sum(n).alias("n_persons"),
        F.min(age).alias("min_age"),
        F.min(F.when(reaches_median, age)).alias("median_age"),
        F.max(age).alias("max_age"),
        (F.sum(age.cast("double") * n) / F.sum(n)).alias("mean_age"),
    )
