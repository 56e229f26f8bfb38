"""Estimate age from name using hierarchically smoothed means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.counting import count_values
from quayside.operators.partitioning import lookup_join
from quayside.workspace import checkpoint

PLAUSIBLE_AGES = (0, 120)

# Candidate prior weights (pseudo-counts) for shrinking a spelling's mean to its given name's mean.
_GIVEN_NAME_WEIGHTS = [0.5, 4.0, 32.0]


def _given_name(name: Column) -> Column:
    """Extract the lowercased first word, or the first after the comma in "Family, Given"."""
    after_comma = F.substring_index(name, ",", -1)
    return F.regexp_extract(F.lower(after_comma), r"[\p{L}\p{M}]+", 0)


def _aggregate_training_labels(
    histogram: DataFrame, is_training_label: Column, n_rows: int
) -> DataFrame:
    """Compute label count, sum and sum of squares for each (given name, first word) pair.

    Each row has statistics at three levels: the `pair`, its `given` name and its first `word`.
    """
    n = F.when(is_training_label, F.col("n")).otherwise(0)
    label = F.coalesce("label", F.lit(0))
    pair_stats = histogram.groupBy("given_name", "first_word").agg(
        F.sum(n).alias("size"),
        F.sum(n * label).alias("total"),
        F.sum(n * label * label).alias("squares"),
    )
    moments = ("size", "total", "squares")
    sums = F.struct(*(F.sum(name).alias(name) for name in moments))
    joined = pair_stats.select(
        "given_name", "first_word", F.struct(*moments).alias("pair")
    )
    for key, name in [("given_name", "given"), ("first_word", "word")]:
        joined = lookup_join(
            joined, pair_stats.groupBy(key).agg(sums.alias(name)), [key], n_rows=n_rows
        )
    return joined


def _estimate_global_prior(label_stats: DataFrame) -> tuple[float | None, float]:
    """Return the global label mean and its prior weight for smoothing given-name means.

    The weight is a pseudo-count: the ratio of within-group to between-group variance, estimated by
    one-way ANOVA over given names.
    """
    pair_size = F.col("pair.size").cast("double")
    given_size = F.col("given.size")
    labelled = label_stats.filter(pair_size > 0)
    n, total, sum_squares, n_groups, explained_squares, size_squares = labelled.agg(
        F.sum(pair_size),
        F.sum("pair.total"),
        F.sum("pair.squares"),
        F.rint(F.sum(pair_size / given_size)),
        F.sum(F.col("pair.total") * (F.col("given.total") / given_size)),
        F.sum(pair_size * given_size),
    ).first()
    if n is None:
        return None, 0.0
    if n_groups in (1, n):
        return total / n, 0.0
    within_var = max(sum_squares - explained_squares, 0.0) / (n - n_groups)
    between_var = (explained_squares - total**2 / n - (n_groups - 1) * within_var) / (
        n - size_squares / n
    )
    return total / n, min(within_var / between_var, n) if between_var > 0 else n


def _smoothed_mean(
    stats_col: str, prior: Column, weight: Column | float, leave_one_out: bool
) -> Column:
    """Smooth the label mean towards `prior` by `weight`, optionally excluding the row's label."""
    size = F.col(stats_col)["size"]
    total = F.col(stats_col)["total"]
    if leave_one_out:
        size, total = size - 1, total - F.col("label")
    return F.coalesce(F.try_divide(total + weight * prior, size + weight), prior)


def _fit_age_estimator(
    label_stats: DataFrame, training: DataFrame
) -> tuple[Column, Column]:
    """Return the estimate and baseline as expressions over the training label statistics.

    Selects the smoothing weight with the lowest leave-one-out mean absolute error, falling back to
    the baseline if that scores better.
    """
    mean, global_weight = _estimate_global_prior(label_stats)
    global_mean = F.lit(mean).cast("double")

    def predict_baseline(leave_one_out: bool = False) -> Column:
        return _smoothed_mean("word", global_mean, 0.0, leave_one_out)

    def predict_smoothed(weight: Column | float, leave_one_out: bool = False) -> Column:
        given_name_mean = _smoothed_mean(
            "given", global_mean, global_weight, leave_one_out
        )
        return _smoothed_mean("pair", given_name_mean, weight, leave_one_out)

    def compute_mae(estimate: Column) -> Column:
        mae = F.sum(F.col("n") * F.abs(estimate - F.col("label"))) / F.sum("n")
        # Round to a fixed precision so floating-point summation order cannot break ties.
        return mae.cast("decimal(9,6)")

    trials = (
        training.withColumn("weight", F.explode(F.lit(_GIVEN_NAME_WEIGHTS)))
        .groupBy("weight")
        .agg(
            compute_mae(predict_smoothed(F.col("weight"), leave_one_out=True)).alias(
                "error"
            ),
            compute_mae(predict_baseline(leave_one_out=True)).alias("baseline_error"),
        )
    )
    best_trial = trials.orderBy("error", "weight").first()
    if best_trial is None or best_trial.baseline_error < best_trial.error:
        return predict_baseline(), predict_baseline()
    return predict_smoothed(best_trial.weight), predict_baseline()


def estimate_ages(persons: DataFrame, is_training: Column) -> DataFrame:
    """Estimate an age for every name in `persons`, where a null `age` means it is missing.

    The estimate starts from the mean plausible age of training records with the same given name
    and first word. Smaller groups shrink further towards the mean over all spellings of the given
    name, which in turn shrinks towards the global mean. The smoothing weights are fitted on the
    training set only.

    Returns `n_missing` and `estimated_age` per name, plus the `n_held_out` count and the total
    absolute `model_error` and `baseline_error` on the held-out ages. The baseline is the unsmoothed
    training mean of records that share the text before the first space.
    """
    name, age, label, n = map(F.col, ("name", "age", "label", "n"))
    examples = persons.filter(name.isNotNull()).select(
        name,
        F.coalesce(is_training, F.lit(False)).alias("training"),
        F.when(age.between(*PLAUSIBLE_AGES), age).alias("label"),
        age.isNull().alias("missing"),
    )
    features = {
        "given_name": _given_name(name),
        "first_word": F.substring_index(name, " ", 1),
    }
    counts = count_values(examples, *examples.columns, name="n")
    histogram = checkpoint(counts.withColumns(features))

    is_training_label = F.col("training") & label.isNotNull()
    is_held_out = ~F.col("training") & label.isNotNull()
    n_rows = histogram.count()
    label_stats = checkpoint(
        _aggregate_training_labels(histogram, is_training_label, n_rows)
    )
    enriched = lookup_join(histogram, label_stats, list(features), n_rows=n_rows)
    estimate, baseline = _fit_age_estimator(
        label_stats, enriched.filter(is_training_label)
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    # Floating-point error can push a weighted mean slightly above the maximum age.
    max_age = PLAUSIBLE_AGES[1]
    estimate = F.when(estimate > max_age, max_age).otherwise(estimate)
    return enriched.groupBy(name).agg(
        sum_if(n, F.col("missing")).alias("n_missing"),
        F.max(estimate).alias("estimated_age"),
        sum_if(n, is_held_out).alias("n_held_out"),
        sum_if(n * F.abs(estimate - label), is_held_out).alias("model_error"),
        sum_if(n * F.abs(baseline - label), is_held_out).alias("baseline_error"),
    )
