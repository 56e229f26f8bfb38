"""Glob matching and size statistics for storage listings (`file_path`, `is_dir`, `size_bytes`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.paths import (
    file_suffix,
    split_on_wildcards,
    parent_prefix,
    path_prefixes,
    glob_to_regex,
)

MAX_INLINE_PATTERNS = 64

_SALT_BUCKETS = 64
_QUANTILE_ACCURACY = 10_000


def _compile_patterns(patterns: DataFrame) -> DataFrame:
    """Compile each glob to a `regex` plus the literal prefix, suffix and infix a match requires."""
    literals = split_on_wildcards(F.col("file_pattern"))
    tail_literals = F.slice(literals, 2, F.size(literals))
    by_length = F.transform(
        tail_literals, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return patterns.select(
        "pattern_id",
        literals[0].alias("prefix"),
        F.element_at(literals, -1).alias("ending"),
        F.coalesce(F.array_max(by_length)["text"], F.lit("")).alias("infix"),
        glob_to_regex(F.col("file_pattern")).alias("regex"),
    )


def _is_match(prefix: Column, suffix: Column, infix: Column, regex: Column) -> Column:
    path = F.col("file_path")
    is_candidate = (
        F.startswith(path, prefix) & F.endswith(path, suffix) & F.contains(path, infix)
    )
    return F.when(is_candidate, F.rlike(path, regex))


def _match_inline(compiled: list[Row], listing: DataFrame) -> DataFrame:
    """Match a small set of patterns while scanning the listing, avoiding a shuffle."""
    matching_ids = [
        F.when(_is_match(*map(F.lit, match_args)), id_) for id_, *match_args in compiled
    ]
    ids = F.array_compact(F.array(*matching_ids).cast("array<bigint>"))
    return listing.select(F.explode(ids).alias("pattern_id"), "*")


def _match_by_join(compiled: DataFrame, listing: DataFrame) -> DataFrame:
    """Match any number of patterns using an equi-join on their literal prefixes.

    Each entry is exploded into one row per distinct prefix length. The join is salted to handle
    skew, since most of the listing may share a single bucket's prefix.
    """
    path = F.col("file_path")
    (prefix_lengths,) = compiled.agg(F.collect_set(F.length("prefix"))).first()
    salted_entries = (
        listing.withColumn("length", F.explode(F.lit(prefix_lengths)))
        .filter(F.col("length") <= F.length(path))
        .withColumn("prefix", F.left(path, "length"))
        .withColumn("salt", F.pmod(F.hash(path), F.lit(_SALT_BUCKETS)))
    )
    salted_patterns = compiled.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    is_match = _is_match(*map(F.col, ("prefix", "ending", "infix", "regex")))
    matches = salted_entries.join(
        salted_patterns.hint("merge"), ["prefix", "salt"]
    ).filter(is_match)
    return matches.select("pattern_id", *listing.columns)


def _match_entries(
    patterns: DataFrame, listing: DataFrame, max_inline: int
) -> DataFrame:
    """Pair each pattern with the files and directories it matches."""
    compiled = _compile_patterns(patterns)
    head_rows = compiled.take(max_inline + 1)
    if len(head_rows) <= max_inline:
        return _match_inline(head_rows, listing)
    return _match_by_join(compiled, listing)


def match_files(
    patterns: DataFrame, listing: DataFrame, *, max_inline: int = MAX_INLINE_PATTERNS
) -> DataFrame:
    """Return the files matching each `file_pattern`, without recursing into matched directories."""
    files = listing.filter(~F.col("is_dir")).select("file_path", "size_bytes")
    return _match_entries(patterns, files, max_inline)


def check_patterns(
    patterns: DataFrame, listing: DataFrame, *, max_inline: int = MAX_INLINE_PATTERNS
) -> DataFrame:
    """Return each pattern's match totals and `status`: `ok`, `only_directories` or `no_match`."""
    is_dir = F.col("is_dir")
    n_files = F.count_if(~is_dir)
    n_dirs = F.count_if(is_dir)
    status = (
        F.when(n_files > 0, "ok")
        .when(n_dirs > 0, "only_directories")
        .otherwise("no_match")
    )
    matches = _match_entries(patterns, listing, max_inline)
    return (
        matches.unionByName(patterns.select("pattern_id"), allowMissingColumns=True)
        .groupBy("pattern_id")
        .agg(
            status.alias("status"),
            n_files.alias("n_files"),
            n_dirs.alias("n_dirs"),
            F.coalesce(F.sum(F.when(~is_dir, F.col("size_bytes"))), F.lit(0)).alias(
                "total_bytes"
            ),
        )
    )


def roll_up_sizes(listing: DataFrame) -> DataFrame:
    """Roll up file counts, unknown-size counts and bytes for every scheme, bucket and folder.

    Files are pre-aggregated by parent folder, so only folder rows fan out to their ancestors.
    """
    folder_totals = (
        listing.filter(~F.col("is_dir"))
        .groupBy(parent_prefix(F.col("file_path")).alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("size_bytes").isNull()).alias("n_unknown"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        )
    )
    return (
        folder_totals.withColumn(
            "path_prefix", F.explode(path_prefixes(F.col("folder")))
        )
        .groupBy("path_prefix")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_files", "n_unknown", "total_bytes")
            )
        )
    )


def compute_size_quantiles(
    listing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of known file sizes per suffix, with a rank error of at most 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    suffix_stats = (
        listing.filter(~F.col("is_dir") & F.col("size_bytes").isNotNull())
        .groupBy(file_suffix(F.col("file_path")).alias("suffix"))
        .agg(
            F.count("*").alias("n_files"),
            F.percentile_approx("size_bytes", probabilities, _QUANTILE_ACCURACY).alias(
                "approx_bytes"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    quantiles = suffix_stats.select(
        "suffix", "n_files", F.inline(F.arrays_zip("pct", "approx_bytes"))
    )
    return quantiles.select("suffix", "pct", "n_files", "approx_bytes")
