"""Rule-based URL filtering, with a fallback classifier trained on the rule-labeled URLs.

One character-level model is trained on allowed URLs and another on blocked URLs. Both are
variable-order Markov models with Witten-Bell smoothing, which interpolates between a context and
shorter ones based on observed counts. A URL's score is its log-likelihood ratio per character, and
a logistic curve fitted to held-out URLs converts that score to a probability.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.lookups import look_up
from quayside.llm.urls import url_host, url_path
from quayside.llm.words import lower_ascii
from quayside.operators.partitioning import BROADCAST_BYTES
from quayside.workspace import scratch_tables, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Control characters that mark the start and end of a URL.
_BEFORE, _AFTER = "\x02", "\x03"
# Uniform prior probability of a character in both models.
_BASE_PROBABILITY = 1 / 256
# Keeps the calibration finite when all held-out URLs in a class have the same score.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on a lowercase `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Settings for the fallback URL classifier.

    Contexts have up to `max_context` characters. One in `calibration_every` rule-labeled URLs is
    held out for calibration. A URL is blocked if its block probability exceeds `block_above`.

    Up to `broadcast_bytes` of the models are broadcast, which does not affect the result.
    """

    max_context: int = 4
    calibration_every: int = 5
    block_above: float = 0.5
    broadcast_bytes: int = BROADCAST_BYTES


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule. Block rules win ties."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _char_ngrams(url: Column, max_context: int) -> Column:
    """Return the n-gram ending at each character of a URL, including the end marker."""
    padded = F.concat(F.lit(_BEFORE * max_context), lower_ascii(url), F.lit(_AFTER))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)


def _log_likelihood_ratios(
    ngrams: DataFrame, model: UrlModel, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of the last character of each `gram`.

    `ngrams` has a column of training counts for each verdict, and `n_rows`, which is passed
    through.
    """
    orders = range(model.max_context + 1)
    suffixes = F.array(*(F.right("gram", F.lit(order + 1)) for order in orders))
    by_order = ngrams.select("*", F.posexplode(suffixes).alias("order", "tail"))
    sums = (F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    counts = by_order.groupBy("order", "tail").agg(F.count("*").alias("n_rows"), *sums)

    # A context has one row per distinct next character, so alphabet size bounds each partition.
    context_window = Window.partitionBy(F.left("tail", "order"))

    def smooth_counts(verdict: str) -> Column:
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + n_distinct
        discounted_prob = F.coalesce(F.try_divide(verdict, denominator), F.lit(0.0))
        backoff = F.coalesce(F.try_divide(n_distinct, denominator), F.lit(1.0))
        return F.struct(discounted_prob.alias("own"), backoff.alias("shorter")).alias(
            verdict
        )

    def likelihood(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, term: Column) -> Column:
            return term[verdict]["own"] + term[verdict]["shorter"] * lower_order_prob

        return F.aggregate("steps", F.lit(_BASE_PROBABILITY), interpolate)

    smoothing_terms = checkpoint(
        counts.select("tail", "n_rows", *map(smooth_counts, VERDICTS))
    )
    ngram_suffixes = by_order.select(
        "gram", F.col("n_rows").alias("n_places"), "order", "tail"
    )
    return (
        look_up(ngram_suffixes, smoothing_terms, "tail", model.broadcast_bytes)
        .groupBy("gram", F.col("n_places").alias("n_rows"))
        .agg(F.sort_array(F.collect_list(F.struct("order", *VERDICTS))).alias("steps"))
        .select(
            "gram",
            "n_rows",
            F.log(likelihood(BLOCK) / likelihood(ALLOW)).alias("log_ratio"),
        )
    )


def _calibrate_score(held_out: DataFrame, score: Column) -> Column:
    """Convert `score` to a block probability, assuming Gaussian classes with a shared variance.

    Class priors are equal, because the fraction of URLs that the rules block says nothing about
    the URLs that match no rule.
    """
    moments = held_out.groupBy("label").agg(
        F.count("*"), F.avg("score"), F.var_pop("score")
    )
    class_stats = sorted(moments.take(len(VERDICTS)))
    if len(class_stats) < len(VERDICTS):
        return F.lit(None).cast("double")
    (_, n_allow, mean_allow, var_allow), (_, n_block, mean_block, var_block) = (
        class_stats
    )
    pooled_variance = (n_allow * var_allow + n_block * var_block) / (n_allow + n_block)
    slope = max(mean_block - mean_allow, 0.0) / max(pooled_variance, _MIN_VARIANCE)
    return 1 / (1 + F.exp(slope * ((mean_allow + mean_block) / 2 - score)))


def _score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Compute `score` and `block_probability` per `key`, given its `url` and nullable `label`."""
    is_held_out = F.pmod(F.xxhash64("key"), F.lit(model.calibration_every)) == 0
    with scratch_tables(urls.sparkSession) as checkpoint:
        ngram = F.explode(_char_ngrams(F.col("url"), model.max_context)).alias("gram")
        url_ngrams = checkpoint(urls.distinct()).select("key", "label", ngram)
        counts = (
            F.count_if((F.col("label") == v) & ~is_held_out).alias(v) for v in VERDICTS
        )
        ngrams = checkpoint(
            url_ngrams.groupBy("gram").agg(F.count("*").alias("n_rows"), *counts)
        )
        ratios = checkpoint(_log_likelihood_ratios(ngrams, model, checkpoint))
        # Decimal sums do not depend on row order, so reruns give identical results.
        score = F.sum(F.col("log_ratio").cast("decimal(8,5)")).cast("double") / F.count(
            "*"
        )
        by_url = look_up(url_ngrams, ratios, "gram", model.broadcast_bytes).groupBy(
            "key", "label"
        )
        scores = materialize(by_url.agg(score.alias("score")))
    probability = _calibrate_score(
        scores.filter(is_held_out & F.isnotnull("label")), F.col("score")
    )
    return scores.select("key", "score", probability.alias("block_probability"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel = UrlModel()
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `block_probability` per row.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, `rule`
    is null and the classifier sets the verdict. The probability is null unless the held-out URLs
    include both verdicts. An unmatched URL is allowed if its probability is null or does not exceed
    the threshold.

    Null URLs are treated as empty, and long URLs are not truncated. URLs are deduplicated for
    training, and all rows with the same URL get the same result, even if `page_id` is null. Empty
    input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    labeled = pages.select(
        "page_id",
        url.alias("url"),
        F.unhex(F.md5(url)).alias("key"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    ).withColumn("ruling", _match_longest_rule(F.col("host"), F.col("path"), rules))
    scores = _score_urls(
        labeled.select("key", "url", F.col("ruling.verdict").alias("label")), model
    )
    prediction = F.when(
        F.col("block_probability") > model.block_above, BLOCK
    ).otherwise(ALLOW)
    return labeled.join(scores, "key").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", prediction).alias("verdict"),
        "score",
        "block_probability",
    )
