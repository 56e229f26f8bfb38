"""Impute missing or invalid ages that a conversion would silently default to 0."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quayside import storage
from quayside.functions.values import xml_cast
from quayside.layouts import PERSON_XML, XmlLayout
from quayside.operators import ages
from quayside.operators.compression import Compression
from quayside.sources.files import Source
from quayside.sources.records import read_parsed

log = logging.getLogger(__name__)


def estimate_ages(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    train_before: datetime,
    layout: XmlLayout = PERSON_XML,
    compression: Compression = "auto",
) -> DataFrame:
    """Train a name-to-age model on XML files modified before `train_before`, and test on the rest.

    Writes each name's `estimated_age` and missing-age count to `<output>/estimates` and returns
    them. Writes the held-out errors of the model and a baseline to `<output>/evaluation`.
    """
    storage.require_unused(spark, output)
    layout = layout.only("name", "age")
    persons = (
        read_parsed(spark, source, layout, compression, carrying=["modified_at"])
        .select("modified_at", F.inline("records"))
        .withColumn("age", xml_cast(F.col("age"), IntegerType()))
    )
    scored = ages.estimate_ages(
        persons, is_training=F.col("modified_at") < train_before
    )
    estimates_path = storage.join(output, "estimates")
    scored.write.parquet(estimates_path)
    estimates = spark.read.schema(scored.schema).parquet(
        storage.literal(estimates_path)
    )

    n_held_out = F.sum("n_held_out")
    mean_errors = [
        F.try_divide(F.sum(name), n_held_out).alias(name)
        for name in ("model_error", "baseline_error")
    ]
    evaluation = estimates.agg(n_held_out.alias("n_held_out"), *mean_errors)
    observation = Observation()
    metrics = [F.first(name).alias(name) for name in evaluation.columns]
    evaluation.observe(observation, *metrics).write.json(
        storage.join(output, "evaluation")
    )
    log.info("Mean absolute error on held-out ages: %s", observation.get)
    return estimates.select("name", "n_missing", "estimated_age")
