"""Word shingle sets, and the sketches and signatures used to find similar sets.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    factorize,
    splitmix64,
)
from quayside.llm.words import SPACED_WORD, Texts, Words, binary_array

EMPTY_BIN = np.iinfo(np.uint64).max

_PARITY_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle codes of each text in a batch."""

    codes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.codes[start:end] for start, end in pairwise(self.bounds.tolist())]


def _build_shingle_sets(
    words: Words,
    word_codes: np.ndarray,
    shingle_size: int,
    combine: Callable[..., np.ndarray],
) -> ShingleSets:
    """Encode each window of `shingle_size` words as one code and deduplicate within each text.

    Texts shorter than one shingle are padded with code 0.
    """
    sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    ends = np.repeat(words.bounds[1:], sizes)
    codes = word_codes[starts]
    for offset in range(1, shingle_size):
        indices = starts + offset
        codes = combine(
            codes, np.where(indices < ends, word_codes.take(indices, mode="clip"), 0)
        )
    multisets = ShingleSets(codes, sizes_to_offsets(sizes))
    for multiset in multisets.each():
        multiset.sort()
    is_first = codes != np.roll(codes, 1)
    is_first[multisets.bounds[:-1][sizes > 0]] = True
    return ShingleSets(codes[is_first], sizes_to_offsets(is_first)[multisets.bounds])


def hashed_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Encode shingles as 64-bit hashes that are consistent across tasks."""
    words = Texts.of(texts).lower_ascii().words(SPACED_WORD)
    hashes = words.vocabulary_hashes()[words.ids]
    return _build_shingle_sets(
        words, hashes, shingle_size, lambda acc, x: splitmix64(acc) + x
    )


def exact_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Encode shingles as collision-free IDs that are comparable only within this batch."""
    words = Texts.of(texts).lower_ascii().words(SPACED_WORD)
    base = len(words.vocabulary) + 1

    def combine(prefix_codes: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
        return factorize(prefix_codes * base + word_codes)

    return _build_shingle_sets(words, words.ids + 1, shingle_size, combine)


def fast_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute a similarity sketch of `n_bins` values for each set, one per row.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every shingle to a bin and a rank, and a bin keeps the lowest rank from the
    earliest round that hit it. After `n_bins` rounds, each further round assigns all shingles to
    one specific bin, so no bin of a non-empty set stays empty. Later rounds cannot change a full
    sketch, so a set is skipped once its sketch is full: a large set is hashed only once.
    """
    sketches = np.full((len(sets.sizes), n_bins), EMPTY_BIN)
    codes = sets.codes
    set_ids = row_indices(sets.sizes)
    round_start = 0
    while len(codes):
        round_end = min(round_start + 1 + round_start // 2, 2 * n_bins)
        rounds = np.arange(round_start, round_end, dtype=np.uint64)[:, None]
        hashes = splitmix64(codes ^ splitmix64(rounds))
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds % n_bins
        )
        slots = set_ids * n_bins + bins.view(np.int64)
        np.minimum.at(
            sketches.ravel(), slots.ravel(), (rounds << 32 | hashes >> 32).ravel()
        )
        has_empty_bin = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        codes = codes[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        round_start = round_end
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> pa.Array:
    """Hash each sketch into one LSH key per band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys) + bins
    offsets = np.arange(len(sketches) + 1, dtype=np.int32) * n_bands
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def compute_set_digests(sets: ShingleSets) -> pa.Array:
    """Compute a 128-bit digest of each set, used to detect identical sets."""
    return pa.array(
        [hashlib.sha256(codes).digest()[:16] for codes in sets.each()], pa.binary()
    )


def parities(sets: ShingleSets) -> pa.Array:
    """Build a parity bitmap of power-of-two length for each set. Each shingle toggles one bit."""
    min_bits = np.maximum(sets.sizes * _PARITY_BITS_PER_SHINGLE, _MIN_PARITY_BITS)
    widths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    set_ids = row_indices(sets.sizes)
    bit_indices = offsets[set_ids] + (sets.codes.view(np.int64) & (widths[set_ids] - 1))
    flip_counts = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8)
    return binary_array(np.packbits(flip_counts & 1).tobytes(), offsets // 8).cast(
        pa.binary()
    )


def symmetric_difference_lower_bounds(
    left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each left/right pair of sets.

    The parity bitmaps on each side must share one width. Wider bitmaps are XOR-folded down to the
    narrower width. Shared shingles cancel out, so each differing bit implies at least one shingle
    that is in only one of the sets.
    """
    n_words = min(len(left[0]), len(right[0])) // 8

    def xor_fold(bitmaps: Sequence[bytes]) -> np.ndarray:
        words = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(
            len(bitmaps), -1, n_words
        )
        return np.bitwise_xor.reduce(words, axis=1)

    columns = xor_fold(right).T.copy()
    rows = [
        np.bitwise_count(columns ^ bitmap[:, None]).sum(axis=0)
        for bitmap in xor_fold(left)
    ]
    return np.array(rows, np.int64)
