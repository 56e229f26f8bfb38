"""Quality filtering: a conditional random field (CRF) labels each line as content or boilerplate,
and documents are filtered by their share of content."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import occurrence_counts, row_indices, factorize, row_sums
from quayside.llm.crf import ChainCrf, fit_crf
from quayside.llm.words import SPACED_WORD, Texts, Words, binary_array, apply_text_udf

# Prior weights for the line features, which range from 0 to 1. Positive weights favor content.
_RULE_WEIGHTS = {
    "constant": 1.0,
    "length": 2.0,
    "ends_sentence": 1.5,
    "short_fragment": -3.0,
    "symbols": -7.0,
    "exclamations": -4.0,
    "capitals": -4.0,
    "digits": -4.0,
    "long_words": -4.0,
    "stutter": -6.0,
    "repeated_words": -1.5,
    "repeated_line": -2.0,
}

RULE_MODEL = ChainCrf(
    np.array([*_RULE_WEIGHTS.values()]), np.array([[0.0, -1.5], [-1.5, 0.0]])
)

_VERDICT_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
    "n_repeat_words: long, rules_failed: boolean, is_content: array<boolean>, "
    "content_share: double, kept: boolean>"
)

_SYMBOL = r"[#*$%&|<>]"
_FIRST_BYTE_OF_WORD_CHARACTER = r"[^\x20\x09-\x0D\x80-\xBF]"
# ASCII punctuation, plus the final UTF-8 bytes of U+2026, U+201D, U+00BB and U+3002.
_SENTENCE_END_BYTES = np.frombuffer(b".!?\"')\xa6\x9d\xbb\x82", np.uint8)

_RUN_LINES, _SEQUENCE_LINES = 4, 16
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    text_idx = row_indices(words.counts)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    bigram_ids = factorize(
        (text_idx[starts] * vocab_size + words.ids[starts]) * vocab_size
        + words.ids[starts + 1]
    )
    repeat_starts = starts[
        occurrence_counts(bigram_ids * vocab_size + words.ids[starts + 2]) > 1
    ]
    mask = np.zeros(len(text_idx), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


class _LineStats:
    """Per-line statistics for a batch of texts. `bounds` holds the line offsets of each text."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = Texts.of(texts)
        self._words = self._texts.words(SPACED_WORD)
        self._bytes = np.concatenate([[0], np.flatnonzero(self._texts.mask(r"\n")) + 1])
        self._word_bounds = np.searchsorted(self._words.starts, self._bytes)
        self.bounds = np.searchsorted(self._bytes, self._texts.bounds)
        self.n_words = np.diff(self._word_bounds)
        self.n_chars = self._count(_FIRST_BYTE_OF_WORD_CHARACTER)
        self.n_symbols = self._count(_SYMBOL)
        self.n_repeat_words = row_sums(
            _in_repeated_window(self._words), self._word_bounds
        )
        self.is_repeat = self._repeats_earlier_line() & (self.n_words > 0)
        # Exclude blank lines from the sequences that the model labels.
        self.worded = np.flatnonzero(self.n_words)
        self.worded_bounds = np.searchsorted(self.worded, self.bounds)

    def _count(self, byte_pattern: str) -> np.ndarray:
        return np.add.reduceat(
            self._texts.mask(byte_pattern), self._bytes[:-1], dtype=np.int32
        )

    def _repeats_earlier_line(self) -> np.ndarray:
        line_ids = (
            binary_array(self._texts.data, self._bytes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_idx = np.unique(
            row_indices(np.diff(self.bounds)) << 32 | line_ids, return_index=True
        )
        return np.bincount(first_idx, minlength=len(line_ids)) == 0

    def features(self) -> np.ndarray:
        """Return a feature matrix with one row per non-blank line."""
        word_ids = self._words.ids
        n_words = self.n_words.clip(1)
        n_chars = self.n_chars.clip(1)
        data = np.frombuffer(self._texts.data, np.uint8)
        line_ends = self._bytes[1:] - 2
        last_bytes = data[line_ends - np.isin(data[line_ends], list(b"\r "))]
        ends_sentence = np.isin(last_bytes, _SENTENCE_END_BYTES)
        repeats_previous = word_ids == np.roll(word_ids, 1)
        repeats_previous[self._word_bounds[self.worded]] = False
        columns = {
            "constant": np.ones(len(n_words)),
            "length": np.log2(n_words) / 6,
            "ends_sentence": ends_sentence,
            "short_fragment": (n_words <= 5) & ~ends_sentence,
            "symbols": self.n_symbols / n_words * 2,
            "exclamations": self._count("!") / n_words,
            "capitals": self._count("[A-Z]") / n_chars,
            "digits": self._count("[0-9]") / n_chars,
            "long_words": n_chars / n_words / 12 - 1,
            "stutter": row_sums(repeats_previous, self._word_bounds) / n_words,
            "repeated_words": self.n_repeat_words / n_words,
            "repeated_line": self.is_repeat,
        }
        return np.column_stack([columns[name] for name in _RULE_WEIGHTS])[
            self.worded
        ].clip(0, 1)


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = _LineStats(texts)
    features = pa.array(list(lines.features()), pa.list_(pa.float64()))
    return pa.ListArray.from_arrays(lines.worded_bounds.astype(np.int32), features)


def _evaluate_texts(model: ChainCrf, rules: QualityRules, texts: pa.Array) -> pa.Array:
    lines = _LineStats(texts)
    features = lines.features()
    is_content = np.zeros(len(lines.n_words), bool)
    for start, end in pairwise(lines.worded_bounds.tolist()):
        is_content[lines.worded[start:end]] = model.decode(features[start:end])

    sum_by_text = partial(row_sums, bounds=lines.bounds)
    n_words, n_chars, n_repeat = map(
        sum_by_text, (lines.n_words, lines.n_chars, lines.n_repeat_words)
    )
    rules_failed = (n_words < rules.min_words) | (
        100 * n_repeat > rules.max_repeat_percent * n_words
    )
    content_share = sum_by_text(lines.n_chars * is_content) / n_chars.clip(1)
    labels = pa.array(is_content, mask=lines.n_words == 0)
    fields = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": sum_by_text(lines.n_symbols),
        "n_dup_lines": sum_by_text(lines.is_repeat),
        "n_repeat_words": n_repeat,
        "rules_failed": rules_failed,
        "is_content": pa.ListArray.from_arrays(lines.bounds.astype(np.int32), labels),
        "content_share": content_share,
        "kept": ~rules_failed & (content_share >= rules.min_content_share),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 32_000,
) -> ChainCrf:
    """Train the line classifier from `labels` mapping `doc_id` to a `quality` of 1 (good) or 0.

    Up to `max_documents` labeled documents, and up to `max_lines` of their lines, are sampled by
    hash. Each line inherits its document's label. Short runs of lines from different documents are
    concatenated into sequences, so content and boilerplate alternate as they do on a real page.

    Training is initialized from `RULE_MODEL` and regularized toward it. That model is returned
    unchanged unless both classes are present. Null labels are ignored, and a document with multiple
    labels gets the lowest one.
    """
    is_good = (F.col("quality") > 0).cast("long")
    labels = (
        labels.filter(is_good.isNotNull())
        .groupBy("doc_id")
        .agg(F.min(is_good).alias("good"))
    )
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    features = apply_text_udf(
        F.col("text").cast("string"), _extract_line_features, "array<array<double>>"
    )
    lines = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "good", features.alias("lines"))
        .select("doc_id", "good", F.posexplode("lines").alias("line", "features"))
        .orderBy(
            F.xxhash64("doc_id", F.floor(F.col("line") / _RUN_LINES)),
            "line",
            "features",
        )
        .limit(max_lines)
        .toArrow()
    )
    lines = lines.slice(0, len(lines) // _SEQUENCE_LINES * _SEQUENCE_LINES)
    targets = lines["good"].to_numpy().reshape(-1, _SEQUENCE_LINES)
    if len(np.unique(targets)) < 2:
        return RULE_MODEL
    inputs = np.stack(lines["features"].to_numpy()).reshape(*targets.shape, -1)
    return fit_crf(
        inputs.swapaxes(0, 1).copy(), targets.T, RULE_MODEL, _PRIOR_PRECISION
    )


def quality_verdict(
    text: Column, model: ChainCrf = RULE_MODEL, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct column with the quality metrics and filter decision for `text`.

    * `n_words`, `word_chars` (code points in words) and `n_symbols` (count of `#*$%&|<>`);
    * `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: number of words in repeated trigrams;
    * `rules_failed`: whether the text has too few words or too many repeated words;
    * `is_content`: the label of each line, null for blank lines; ties resolve to content;
    * `content_share`: the fraction of `word_chars` in content lines;
    * `kept`: whether all rules passed and `content_share` meets the minimum.

    Words are split on ASCII whitespace and lines on line feeds. Null text is treated as empty, with
    a content share of 0. Long text is not truncated.
    """
    return apply_text_udf(
        text.cast("string"), partial(_evaluate_texts, model, rules), _VERDICT_SCHEMA
    )


def remove_boilerplate(text: Column, is_content: Column) -> Column:
    """Remove the lines that `is_content` (from `quality_verdict`) labels as boilerplate."""
    lines = F.filter(
        F.split(text, "\n"), lambda _, i: F.coalesce(is_content[i], F.lit(True))
    )
    return F.array_join(lines, "\n")


def evaluate_quality(
    docs: DataFrame, model: ChainCrf = RULE_MODEL, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `quality_verdict` fields and boilerplate-free `content` text.

    Rows are evaluated independently, including duplicates and rows with a null `doc_id`, so no
    shuffle is needed. Empty input produces empty output.
    """
    evaluated = docs.select(
        "doc_id", "text", quality_verdict(F.col("text"), model, rules).alias("v")
    )
    content = remove_boilerplate(F.col("text"), F.col("v.is_content"))
    return evaluated.select("doc_id", "v.*", content.alias("content"))


def drop_low_quality(
    docs: DataFrame, model: ChainCrf = RULE_MODEL, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `quality_verdict` marks as `kept`, with all columns unchanged."""
    return docs.filter(quality_verdict(F.col("text"), model, rules)["kept"])
