"""Token counting with a compiled transducer, without materializing the tokens.

A text is split into fixed-size chunks, regardless of token boundaries. Each chunk becomes a
transition map from its possible entry states to an exit state and a token count. All chunks are
processed at once, and their maps are composed by a parallel prefix scan (Mytkowicz, Musuvathi and
Schulte, "Data-Parallel Finite-State Machines", 2014).

Very long texts are also distributed across tasks. They are split where the transducer is known to
reset, so the sections' counts can simply be summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_offsets, concat_ranges
from quayside.llm.pretokens import STARTS_PIECE, Pretokenizer
from quayside.llm.transducer import END, PAD, START, BpeTransducer, MergeTable
from quayside.llm.words import apply_text_udf

SECTION_CHARS = 256 * 1024

_LOOKBACK = 16
# A compiled transition takes about 200 bytes, including amortized state storage.
_MAX_TRANSITIONS = 1_000_000


def prefix_scan_transitions(exits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose the chunks' transition maps with a Hillis-Steele inclusive prefix scan.

    From its k-th entry state, chunk i emits `counts[i, k]` tokens and leads to the next chunk's
    entry state at index `exits[i, k]`. Returns the cumulative token count at the end of each chunk,
    for each entry state of the first chunk.
    """
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exits):
        entries = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entries, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entries, axis=1)
        stride *= 2
    return counts


class TokenCounter:
    """Counts tokens in texts. Only the merge table is serialized; each worker compiles it once."""

    def __init__(self, merges: MergeTable, chunk_symbols: int = 128) -> None:
        self._merges, self._width = merges, chunk_symbols
        self._machine: BpeTransducer | None = None

    def _chunks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol matrix with one chunk per column, and each text's chunk offsets."""
        symbols, offsets = self._pretokenizer.symbols(texts)
        sizes = np.diff(offsets)
        chunk_offsets = sizes_to_offsets(sizes // self._width + 1)
        starts = chunk_offsets[:-1] * self._width
        padded = np.full(chunk_offsets[-1] * self._width, PAD, np.int16)
        padded[concat_ranges(starts, sizes)], padded[starts + sizes] = symbols, END
        return padded.reshape(-1, self._width).T.copy(), chunk_offsets

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(len(states), np.int64)
        for symbols in chunks:
            states, n_emitted = self._machine.step(states, symbols)
            totals += n_emitted
        return states, totals

    def _likely_exits(self, chunks: np.ndarray) -> np.ndarray:
        """Predict each chunk's exit state from its last pre-token. Exact unless that is long."""
        suffixes = chunks[-_LOOKBACK:].copy()
        has_boundary_ahead = np.logical_or.accumulate(
            (suffixes & STARTS_PIECE)[::-1] > 0
        )[::-1]
        suffixes[:-1][has_boundary_ahead[1:]] = PAD
        return self._run(np.full(chunks.shape[1], START), suffixes)[0]

    def _state_maps(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build each chunk's transition map for `prefix_scan_transitions`.

        A map covers every possible exit state of the previous chunk.
        """
        entries = np.insert(self._likely_exits(chunks), 0, START)
        entries[offsets] = START
        states, counts = self._run(entries[:-1], chunks)
        exits, counts = [np.zeros_like(counts)], [counts]
        candidates_by_chunk: dict[int, list[int]] = {}
        mispredicted = np.flatnonzero(states != entries[1:])
        pending = [(int(chunk), 0, int(states[chunk])) for chunk in mispredicted]
        while pending:
            chunk, slot, state = pending.pop()
            candidates = candidates_by_chunk.setdefault(
                chunk + 1, [int(entries[chunk + 1])]
            )
            if state not in candidates:
                if len(candidates) == len(exits):
                    exits.append(np.zeros_like(exits[0]))
                    counts.append(np.zeros_like(counts[0]))
                exit_state, n_emitted = self._machine.run(
                    state, chunks[:, chunk + 1].tolist()
                )
                counts[len(candidates)][chunk + 1] = n_emitted
                pending.append((chunk + 1, len(candidates), exit_state))
                candidates.append(state)
            exits[slot][chunk] = candidates.index(state)
        return np.column_stack(exits), np.column_stack(counts)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text, treating nulls as empty."""
        if self._machine is None:
            self._machine = BpeTransducer(self._merges)
            self._pretokenizer = Pretokenizer(self._merges.specials)
        elif self._machine.n_transitions > _MAX_TRANSITIONS:
            self._machine.forget()
        chunks, offsets = self._chunks([text or "" for text in texts.to_pylist()])
        cumulative_counts = prefix_scan_transitions(*self._state_maps(chunks, offsets))[
            :, 0
        ]
        return pa.array(np.diff(np.insert(cumulative_counts, 0, 0)[offsets]))


def _split_into_sections(text: Column, n_chars: int) -> Column:
    """Split `text` into sections of at least `n_chars`, only where whitespace follows a word."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?sU).{{1,{n_chars}}}+.*?(?:(?<=\S)(?=\s)|\z)"), 0
    )


def count_tokens(
    docs: DataFrame, merges: MergeTable, section_chars: int = SECTION_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (the UTF-8 size of `text`) and `n_tokens` for each row.

    Counts match the `tokenizers` library without added tokens, truncation or padding. As in that
    library, a special token inside a text counts as one token. Invalid UTF-8 is read as U+FFFD.

    Null texts are treated as empty. Texts longer than `section_chars` are counted in full across
    several tasks; no other rows are shuffled. Each input row produces one output row, including
    duplicates and rows with a null `doc_id`. Empty input produces empty output.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(merges))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    docs = docs.select("doc_id", n_bytes, F.make_valid_utf8(text).alias("text"))
    n_tokens = apply_text_udf(
        F.col("text"), lambda texts: counter.value.count(texts), "long"
    )
    n_tokens = n_tokens.alias("n_tokens")
    is_long = F.col("n_bytes") > section_chars

    key_cols = ["doc_id", "n_bytes", "digest"]
    sections = F.posexplode(_split_into_sections(F.col("text"), section_chars)).alias(
        "section", "text"
    )
    # Duplicate rows share a group, so count its first sections to restore the original row count.
    n_rows = F.count_if(F.col("section") == 0)
    tokens_per_row = (F.sum("n_tokens") / n_rows).cast("long")
    long_doc_counts = (
        docs.filter(is_long)
        .withColumn("digest", F.xxhash64("text"))
        .select(*key_cols, sections)
        .repartition(*key_cols, "section")
        .select(*key_cols, "section", n_tokens)
        .groupBy(key_cols)
        .agg(F.array_repeat(tokens_per_row, n_rows.cast("int")).alias("each"))
        .select("doc_id", "n_bytes", F.explode("each"))
    )
    return (
        docs.filter(~is_long)
        .select("doc_id", "n_bytes", n_tokens)
        .union(long_doc_counts)
    )
