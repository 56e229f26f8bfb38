"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. The corpus is split into shards of a few megabytes, and each
row holds the `positions` of one `term` in one `shard`, as word offsets from the start of the shard.
This keeps every posting list small enough for one task, even for frequent terms. A header row with
an empty term lists the shard's documents.

A search filters the index to the query terms and groups the rows by shard. Within a shard, the
postings of a phrase's rarest term provide the candidates. These are filtered by checking that each
remaining term, from rarest to most frequent, occurs at the expected offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
)
from quayside.llm.words import (
    PLAIN_WORD,
    Texts,
    encode_words,
    map_texts,
    split_into_shards,
)
from quayside.workspace import materialize

SHARD_BYTES = 8 * 1024 * 1024
QUERY_BLOCK_BYTES = 4 * 1024 * 1024

_INDEX_SCHEMA = "shard long, term binary, positions array<int>, doc_ids array<long>, n_words array<long>"
_PASSAGE_SCHEMA = (
    "shard long, slot long, doc_id long, item_id string, first_word long, end_word long"
)

_MAX_CANDIDATES = 500_000
_ITEM_OVERHEAD_BYTES = 32


def _positions_by_term(terms: np.ndarray) -> pa.Array:
    entries = terms.astype(np.int64)
    offsets = sizes_to_offsets(np.bincount(entries)).astype(np.int32)
    entries <<= 32
    entries |= np.arange(len(entries), dtype=np.int32)
    entries.sort()
    return pa.ListArray.from_arrays(offsets, entries.astype(np.int32))


def _index_shards(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    long_list_type = pa.list_(pa.int64())
    for shard_id, rows in split_into_shards(batches, shard_bytes):
        words, n_words = encode_words(rows["text"], PLAIN_WORD)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "term": [b""],
                "positions": pa.array([[]], pa.list_(pa.int32())),
                "doc_ids": pa.array([rows["doc_id"].to_pylist()], long_list_type),
                "n_words": pa.array([n_words], long_list_type),
            }
        )
        n_terms = len(words.dictionary)
        yield pa.record_batch(
            {
                "shard": np.full(n_terms, shard_id),
                "term": words.dictionary.cast(pa.binary()),
                "positions": _positions_by_term(words.indices.to_numpy()),
                "doc_ids": pa.nulls(n_terms, long_list_type),
                "n_words": pa.nulls(n_terms, long_list_type),
            }
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build posting lists for every word in `text`. Write the result to a table before searching.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. Each row
    is indexed as a separate document regardless of its `doc_id`. Null text has no words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(docs, partial(_index_shards, shard_bytes), _INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `doc_id` and `n_words` of each indexed row, keyed by `shard` and `slot`."""
    entries = F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("slot", "entry")
    doc_entries = index.filter(F.col("term") == F.lit(b"")).select("shard", entries)
    doc_id = F.col("entry.doc_ids").alias("doc_id")
    return doc_entries.select(
        "shard", F.col("slot").cast("long"), doc_id, "entry.n_words"
    )


@dataclass(frozen=True)
class _Phrases:
    """Distinct word n-grams of each query item. Short phrases are padded with their last word."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _Phrases:
        words = Texts.of(items["text"]).lower_ascii().words(PLAIN_WORD)
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = row_indices(n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        lengths = np.minimum(words.counts, window_words)[item_idx]
        terms = (
            words.ids[starts + np.minimum(offset, lengths - 1)]
            for offset in range(window_words)
        )
        columns = [column.astype(np.int32) for column in (item_idx, lengths, *terms)]
        rows = np.unique(np.column_stack(columns), axis=0)
        item_ids = items["item_id"].combine_chunks()
        vocabulary = words.vocabulary.cast(pa.binary())
        return cls(
            item_ids, vocabulary, rows[:, 0].astype(np.int64), rows[:, 1], rows[:, 2:]
        )


class _Postings:
    """A shard's posting lists for a vocabulary, packed into one sorted (term, position) array."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array) -> None:
        posting_lists = rows["positions"].take(
            pc.index_in(vocabulary, rows["term"].combine_chunks())
        )
        self.frequency = pc.list_value_length(posting_lists).fill_null(0).to_numpy()
        entries = (
            row_indices(self.frequency) << 32
            | pc.list_flatten(posting_lists).to_numpy()
        )
        # Sentinels at both ends keep every binary search in bounds.
        self._entries = np.concatenate([[-1 << 32], entries, [len(vocabulary) << 32]])
        self._firsts = sizes_to_offsets(self.frequency) + 1

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `terms`."""
        return (
            self._entries[concat_ranges(self._firsts[terms], self.frequency[terms])]
            & 0xFFFFFFFF
        )

    def next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is past the end of any shard.
        """
        base = terms.astype(np.int64) << 32
        return (
            self._entries[
                np.searchsorted(self._entries, base + positions.clip(0, 2**31))
            ]
            - base
        )

    def previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one.

        If there is none, the result is a large negative value.
        """
        base = terms.astype(np.int64) << 32
        insertion_idx = np.searchsorted(
            self._entries, base + positions.clip(-1, 2**31), "right"
        )
        return self._entries[insertion_idx - 1] - base


def _find_minimal_spans(
    postings: _Postings, terms: np.ndarray, lengths: np.ndarray, min_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first minimal span at or after `min_start` containing each row's terms in order."""
    last = min_start - 1
    for offset, column in enumerate(terms.T):
        last = np.where(offset < lengths, postings.next(column, last + 1), last)
    start = last + 1
    for offset, column in reversed(list(enumerate(terms.T))):
        start = np.where(offset < lengths, postings.previous(column, start - 1), start)
    return start, last + 1


def _find_phrase_matches(
    postings: _Postings, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index in `terms`, start position and exclusive end of each phrase match."""
    frequency_order = np.argsort(postings.frequency[terms], axis=1)
    offsets = np.minimum(frequency_order, lengths[:, None] - 1)
    sorted_terms = np.take_along_axis(terms, frequency_order, axis=1)
    phrase_idx = row_indices(postings.frequency[sorted_terms[:, 0]])
    start = postings.of(sorted_terms[:, 0]) - offsets[phrase_idx, 0]
    for rank in range(1, terms.shape[1]):
        expected = start + offsets[phrase_idx, rank]
        is_match = (
            postings.next(sorted_terms[phrase_idx, rank], expected - slop)
            <= expected + slop
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
    if slop == 0:
        return phrase_idx, start, start + lengths[phrase_idx]
    phrase_idx = np.repeat(phrase_idx, slop + 1)
    min_start = (start[:, None] - np.arange(slop + 1)).ravel()
    start, end = _find_minimal_spans(
        postings, terms[phrase_idx], lengths[phrase_idx], min_start
    )
    within_slop = end - start <= lengths[phrase_idx] + slop
    return phrase_idx[within_slop], start[within_slop], end[within_slop]


def _joined(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. The rows of `spans` are item index, start and end."""
    item_idx, start, end = spans[:, np.lexsort(spans[1::-1])]
    running_max_end = np.maximum.accumulate(item_idx << 32 | end)
    group_starts = np.flatnonzero(
        (item_idx << 32 | start) >= np.concatenate([[0], running_max_end])[:-1]
    )
    return np.stack(
        [
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _search_shard(phrases: _Phrases, slop: int, rows: pa.Table) -> pa.Table:
    (header,) = rows.filter(pc.equal(rows["term"], b"")).to_pylist()
    doc_offsets = sizes_to_offsets(header["n_words"])
    postings = _Postings(rows, phrases.vocabulary)
    n_candidates = postings.frequency[phrases.terms].min(axis=1)
    candidate_phrases = np.flatnonzero(n_candidates)
    spans = [np.empty((3, 0), np.int64)]
    for chunk in bounded_slices(
        n_candidates[candidate_phrases], _MAX_CANDIDATES // (slop + 1)
    ):
        phrase_idx = candidate_phrases[chunk]
        terms = phrases.terms[phrase_idx]
        lengths = phrases.lengths[phrase_idx]
        row_idx, start, end = _find_phrase_matches(postings, terms, lengths, slop)
        within_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        spans.append(
            _joined(
                np.stack([phrases.items[phrase_idx][row_idx], start, end])[
                    :, within_doc
                ]
            )
        )
    item_idx, start, end = _joined(np.hstack(spans))
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "shard": np.full(len(slot), header["shard"]),
            "slot": slot,
            "doc_id": pa.array(header["doc_ids"], pa.int64()).take(slot),
            "item_id": phrases.item_ids.take(item_idx),
            "first_word": start - doc_offsets[slot],
            "end_word": end - doc_offsets[slot],
        }
    )


def _search_block(index: DataFrame, phrases: _Phrases, slop: int) -> DataFrame:
    spark = index.sparkSession
    terms = pa.table({"term": pa.concat_arrays([pa.array([b""]), phrases.vocabulary])})
    filtered_index = index.join(
        F.broadcast(spark.createDataFrame(terms)), "term", "left_semi"
    )
    broadcast_phrases = spark.sparkContext.broadcast(phrases)

    def search(rows: pa.Table) -> pa.Table:
        return _search_shard(broadcast_phrases.value, slop, rows)

    try:
        return materialize(
            filtered_index.groupBy("shard").applyInArrow(search, _PASSAGE_SCHEMA)
        )
    finally:
        broadcast_phrases.destroy()


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find passages in the indexed documents that match the query `items` (`item_id`, `text`).

    Each sliding window of `window_words` words in an item is a phrase; a shorter item is a single
    phrase. Up to `slop` extra words may appear between the words of a phrase. Overlapping matches
    of an item are merged into one passage, from `first_word` (inclusive) to `end_word` (exclusive).
    Each passage includes the `item_id` as a string and the document's `doc_id`, `shard` and `slot`.

    Items are searched in blocks of about `block_bytes`, and only one block is broadcast at a time.
    Items are deduplicated, and items without words match nothing.
    """
    items = items.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    items = items.filter(F.col("text").isNotNull())
    (n_bytes,) = items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (
        _Phrases.of(items.filter(block_id == i).toArrow(), window_words)
        for i in range(n_blocks)
    )
    return reduce(
        DataFrame.union, (_search_block(index, phrases, slop) for phrases in blocks)
    )
