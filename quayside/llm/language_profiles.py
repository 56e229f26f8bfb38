"""Compute per-language text likelihoods using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import (
    SLICE_BYTES,
    Texts,
    lower_ascii,
    map_texts,
    apply_text_udf,
    split_into_shards,
)

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
# The feature vector holds the trigram buckets, followed by counts of UTF-8 leading bytes.
_N_BUCKETS = 1 << _BUCKET_BITS
_N_FEATURES = (1 << _BUCKET_BITS) + 256
_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).islower() else _SPACE for b in range(256)
)
_FIRST_BYTE_OF_LETTER = r"[a-z\xC0-\xFF]"

# Probability mass spread uniformly over a profile's buckets, as smoothing for unseen trigrams.
_UNSEEN_SHARE = 0.01
# Each byte is in three trigrams, so their sum overstates the evidence threefold.
_OVERLAP = 3


def language_code(tag: Column) -> Column:
    """Extract the lower-case language code from a tag such as `pt-BR`, or null if there is none."""
    return F.nullif(
        F.regexp_extract(lower_ascii(tag.cast("string")), "^ *([a-z]+)", 1), F.lit("")
    )


def _replace_non_letters(texts: pa.Array) -> Texts:
    lowercased = Texts.of(pc.utf8_lower(texts))
    return Texts(
        lowercased.data.translate(_LETTER_TRANSLATION_TABLE), lowercased.bounds
    )


def _hash_trigrams(letters: Texts) -> np.ndarray:
    """Hash the trigram centred on each byte to a bucket. Spaces map to the ignored bucket 0."""
    padded = np.frombuffer(b" " + letters.data + b" ", np.uint8).astype(np.uint32)
    codes = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = codes * np.uint32(2654435761) >> (32 - _BUCKET_BITS)
    return (buckets * (padded[1:-1] != _SPACE)).astype(np.intp)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_N_FEATURES, np.int64))
    for _, rows in split_into_shards(batches, SLICE_BYTES):
        for language in rows["language"].unique():
            letters = _replace_non_letters(
                rows["text"].filter(pc.equal(rows["language"], language))
            )
            leading_bytes = np.frombuffer(letters.data, np.uint8)[
                letters.mask(_FIRST_BYTE_OF_LETTER)
            ]
            counts = counts_by_language[language.as_py()]
            counts[1:_N_BUCKETS] += np.bincount(
                _hash_trigrams(letters), minlength=_N_BUCKETS
            )[1:]
            counts[_N_BUCKETS:] += np.bincount(leading_bytes, minlength=256)
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram log-probabilities for each of `languages`, plus the leading bytes of the letters seen
    in training. In UTF-8, the leading byte indicates the script."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    known_bytes: bytes

    def _weigh(self, texts: pa.Array) -> pa.Array:
        letters = _replace_non_letters(texts)
        starts = letters.bounds[:-1]
        trigrams = _hash_trigrams(letters)
        log_prob_sums = [
            np.add.reduceat(log_probs[trigrams], starts)
            for log_probs in self.log_chances
        ]
        is_known = np.frombuffer(letters.data.translate(self.known_bytes), bool)
        n_known = np.add.reduceat(is_known, starts, dtype=np.int32)
        n_letters = np.add.reduceat(
            letters.mask(_FIRST_BYTE_OF_LETTER), starts, dtype=np.int32
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        values = np.column_stack(log_prob_sums).ravel() / _OVERLAP
        return pa.ListArray.from_arrays(
            offsets, values, mask=pa.array(n_known <= n_letters / 2)
        )

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array with the log-likelihood of the whole text in each language.

        The result is null unless more than half of the text's letters are in a known script.
        """
        return apply_text_udf(
            F.make_valid_utf8(text.cast("string")), self._weigh, "array<double>"
        )


def fit_profiles(
    labelled_df: DataFrame, texts_per_language: int = 5_000
) -> LanguageProfiles:
    """Fit language profiles from the `text` and `lang` columns, ignoring rows that lack either.

    About `texts_per_language` texts per language are sampled by hash and counted in full.
    Only the counts are collected to the driver, so exceeding `MAX_LANGUAGES` raises `ValueError`.
    """
    text = F.col("text").cast("string")
    texts_df = labelled_df.select(
        language_code(F.col("lang")).alias("language"), text.alias("text")
    )
    text_counts = dict(
        texts_df.groupBy("language").count().dropna().take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    n_texts = F.coalesce(
        *(F.when(F.col("language") == lang, n) for lang, n in text_counts.items()),
        F.lit(1),
    )
    sample_df = texts_df.dropna().filter(
        F.pmod(F.xxhash64("text"), n_texts) < texts_per_language
    )
    sample_df = sample_df.withColumn("text", F.make_valid_utf8("text"))
    features = (
        map_texts(sample_df, _count_features, "language string, feature long, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = features["language"].unique().sort()
    counts = np.zeros((len(languages), _N_FEATURES))
    language_indices = pc.index_in(features["language"], languages).to_numpy()
    counts[language_indices, features["feature"].to_numpy()] = features["n"].to_numpy()
    trigram_counts, leading_byte_counts = np.hsplit(counts, [_N_BUCKETS])
    frequencies = trigram_counts / trigram_counts.sum(axis=1, keepdims=True).clip(1)
    log_probs = np.log((1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _N_BUCKETS)
    log_probs[:, 0] = 0
    known_bytes = leading_byte_counts.any(axis=0).tobytes()
    return LanguageProfiles(tuple(languages.to_pylist()), log_probs, known_bytes)
