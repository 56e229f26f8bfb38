"""Language identification that combines all available signals for a page using Bayes' rule.

The likelihoods of the text, the language declared in the markup and the URL's top-level domain
(TLD) are multiplied by a prior estimated from the other pages on the same host. Small samples are
unreliable, so counts are smoothed hierarchically: each host towards the other hosts in its domain,
each domain towards the other domains in its TLD, and each TLD towards the rest of the corpus.

Text is scored twice, once for the counts and once for the prediction, to avoid persisting it. Rows
are shuffled only if there are too many hosts to broadcast, and rows of large hosts never are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.language_profiles import LanguageProfiles, language_code
from quayside.llm.lookups import look_up
from quayside.llm.markup import extract_declared_language, extract_visible_text
from quayside.llm.urls import url_host
from quayside.operators.partitioning import BROADCAST_BYTES, broadcast_if_small
from quayside.workspace import scratch_tables, materialize

# Country-code TLDs with a single dominant language.
_COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc",
    "he": "il",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_RESULT_COLUMNS = ("language", "confidence", "text_language", "kept")


@dataclass(frozen=True)
class FusionSettings:
    """Signal weights and filtering thresholds for language identification.

    `declared_accuracy` and `suffix_accuracy` are the assumed accuracies of the declared language
    and the country-code TLD. `smoothing_pages` is the pseudocount given to the parent distribution
    at each level of the prior. A row is kept if its language is in `accepted` (any by default) and
    its confidence is at least `min_confidence`.

    Up to `broadcast_bytes` of the priors are broadcast, which does not affect the result.
    """

    declared_accuracy: float = 0.9
    suffix_accuracy: float = 0.8
    smoothing_pages: float = 5.0
    min_confidence: float = 0.65
    accepted: tuple[str, ...] | None = None
    broadcast_bytes: int = BROADCAST_BYTES


def _add_hint_log_likelihood(
    scores: Column, hint: Column, accuracy: float, languages: tuple[str, ...]
) -> Column:
    """Add a hint's log-likelihood, assuming its errors are uniform over the other languages."""
    log_odds = math.log(accuracy / (1 - accuracy) * max(len(languages) - 1, 1))
    return F.zip_with(
        scores,
        F.lit(list(languages)),
        lambda score, language: score
        + F.when(hint == language, log_odds).otherwise(0.0),
    )


def _with_log_likelihoods(
    rows: DataFrame, profiles: LanguageProfiles, fusion: FusionSettings
) -> DataFrame:
    """Replace `text` with the log-likelihoods `by_text` (text only) and `evidence` (with hints)."""
    pairs = (
        (tld, code)
        for code, tlds in _COUNTRY_TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    )
    language_by_tld = F.create_map(*map(F.lit, chain(*pairs)))
    tld_hint = F.try_element_at(language_by_tld, F.substring_index("host", ".", -1))
    text_scores = profiles.log_likelihoods(F.col("text"))
    rows = rows.withColumns({"by_text": text_scores, "suffix": tld_hint})
    evidence = F.col("by_text")
    accuracies = {
        "declared": fusion.declared_accuracy,
        "suffix": fusion.suffix_accuracy,
    }
    for hint, accuracy in accuracies.items():
        evidence = _add_hint_log_likelihood(
            evidence, F.col(hint), accuracy, profiles.languages
        )
    return rows.withColumn("evidence", evidence).drop("text")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` per element in higher-order functions."""
    return F.transform(F.array(value), func)[0]


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return _evaluate_once(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return _evaluate_once(weights, divide_by_sum)


def _softmax(log_weights: Column) -> Column:
    """Convert log weights to probabilities with a numerically stable softmax."""

    def exp_shifted(logits: Column) -> Column:
        return _evaluate_once(
            F.array_max(logits),
            lambda x_max: F.transform(logits, lambda x: F.exp(x - x_max)),
        )

    return _normalize(_evaluate_once(log_weights, exp_shifted))


def _smooth_counts(
    counts: Column, excluded: Column, prior: Column, pseudocount: float
) -> Column:
    """Normalize `counts` minus `excluded`, smoothed towards `prior` with weight `pseudocount`."""
    remaining = F.zip_with(
        counts, excluded, lambda total, count: F.greatest(total - count, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(remaining, prior, lambda count, prob: count + pseudocount * prob)
    )


def _compute_host_priors(
    evidence: DataFrame, n_languages: int, pseudocount: float
) -> DataFrame:
    """Return `n_rows`, expected language `counts` and a leave-one-out `prior` for each `host`."""

    def sum_counts(rows: DataFrame, *keys: Column) -> DataFrame:
        sums = (
            F.coalesce(F.sum(F.col("counts")[i]), F.lit(0.0))
            for i in range(n_languages)
        )
        counts = F.array(*sums).alias("counts")
        return rows.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), counts)

    def parent_domain(n_labels: int) -> Column:
        return F.substring_index("name", ".", -n_labels)

    pages = evidence.withColumns(
        {"n_rows": F.lit(1), "counts": _softmax(F.col("evidence"))}
    )
    prior = _smooth_counts(
        *map(F.col, ("above", "counts", "prior_above")), pseudocount
    ).alias("prior")
    with scratch_tables(evidence.sparkSession) as persist:
        hosts = persist(sum_counts(pages, F.col("host").alias("name")))
        domains = persist(sum_counts(hosts, parent_domain(2).alias("name")))
        tlds = persist(sum_counts(domains, parent_domain(1).alias("name")))
        corpus_counts = sum_counts(tlds).first()["counts"]
        uniform_prior = [1 / n_languages] * n_languages
        level = tlds.withColumns(
            {"above": F.lit(corpus_counts), "prior_above": F.lit(uniform_prior)}
        )
        for children, n_labels in (domains, 1), (hosts, 2):
            parents = persist(level.select("name", "counts", prior))
            parents = parents.toDF("parent", "above", "prior_above")
            level = children.join(
                broadcast_if_small(parents), parent_domain(n_labels) == F.col("parent")
            )
        return materialize(
            level.select(F.col("name").alias("host"), "n_rows", "counts", prior)
        )


def identify_languages(
    rows: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: Column,
    declared: Column,
    host: Column,
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Add the predicted `language`, its posterior as `confidence`, a `kept` flag and, for comparison,
    the text-only prediction `text_language`. Existing columns with these names are replaced.

    Text that is null, has no letters or is mostly in an unknown script gets a null language and is
    not kept. Long text is not truncated. Null or unknown declared languages are ignored, and rows
    with a null host are grouped as one host. Ties are broken alphabetically by language. Duplicate
    rows each count as a page and get the same result. If `profiles` has no languages, no prediction
    is possible and every row is kept. Empty input returns an empty DataFrame.
    """
    passthrough = rows.drop(*_RESULT_COLUMNS)
    languages = F.lit(list(profiles.languages))
    if not profiles.languages:
        null_string = F.lit(None).cast("string")
        values = null_string, F.lit(None).cast("double"), null_string, F.lit(True)
        return passthrough.withColumns(dict(zip(_RESULT_COLUMNS, values)))
    inputs = rows.select(
        F.struct(*(rows[f"`{name}`"] for name in passthrough.columns)).alias("row"),
        text.alias("text"),
        language_code(declared).alias("declared"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
    )
    score_rows = partial(_with_log_likelihoods, profiles=profiles, fusion=fusion)
    priors = _compute_host_priors(
        score_rows(inputs), len(profiles.languages), fusion.smoothing_pages
    )

    page_probs = _softmax(F.col("evidence"))
    prior = _smooth_counts(
        F.col("counts"), page_probs, F.col("prior"), fusion.smoothing_pages
    )
    posterior = _softmax(
        F.zip_with("evidence", prior, lambda score, prob: score + F.log(prob))
    )
    scored = look_up(inputs, priors, "host", fusion.broadcast_bytes, prepare=score_rows)
    with_posterior = scored.withColumn("chances", posterior)

    def argmax_language(scores: str) -> Column:
        return F.get(
            languages, F.array_position(scores, F.array_max(scores)).cast("int") - 1
        )

    confidence = F.array_max("chances")
    is_accepted = argmax_language("chances").isin(
        *(fusion.accepted or profiles.languages)
    )
    passes_filter = F.coalesce(
        is_accepted & (confidence >= fusion.min_confidence), F.lit(False)
    )
    values = (
        argmax_language("chances"),
        confidence,
        argmax_language("by_text"),
        passes_filter,
    )
    return with_posterior.select(
        "row.*", *(value.alias(name) for name, value in zip(_RESULT_COLUMNS, values))
    )


def identify_page_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Run `identify_languages` on web pages with `url` and `html` columns."""
    html = F.col("html").cast("string")
    url = F.col("url").cast("string")
    host = F.regexp_replace(url_host(url), r"^.*@|\.?(:\d*)?$", "")
    signals = {
        "text": extract_visible_text(html),
        "declared": extract_declared_language(html),
        "host": host,
    }
    return identify_languages(pages, profiles, **signals, fusion=fusion)


def identify_document_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Run `identify_languages` with `lang` as the declared language and `source` as the host."""
    signals = {
        "text": F.col("text"),
        "declared": F.col("lang"),
        "host": F.col("source"),
    }
    return identify_languages(docs, profiles, **signals, fusion=fusion)
