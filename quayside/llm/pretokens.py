r"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Before applying merges, these tokenizers extract special tokens and split the remaining text with

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a character starts a pre-token (a "piece") depends only on a few neighboring characters.
The pattern is therefore a local automaton, which this module evaluates at all positions at once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.arrays import sizes_to_offsets

# Flag added to the first byte of each pre-token.
STARTS_PIECE = 256

_UNSEEN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pretokenizer:
    """Converts texts to input symbols for a `BpeTransducer`."""

    def __init__(self, special_tokens: Sequence[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes depend on the Unicode version, so probe the tokenizer library and cache the results.
        """
        classes = self._classes[code_points]
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            probes = ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _BLANK)
        return self._classes[code_points]

    def _piece_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts, always splitting where `is_boundary` is set."""
        classes = self._classify(code_points)
        is_whitespace = classes == _BLANK
        starts = np.zeros(len(code_points) + 1, bool)
        starts[1:-1] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        starts[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        starts |= is_boundary
        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts[:-1]

    def symbols(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' UTF-8 bytes, flagged with `STARTS_PIECE`, and the offsets of each text.

        A special token counts as one token, so it is reduced to a pre-token of just its first byte.
        """
        joined = "".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._special.finditer(joined, start, end)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        starts = self._piece_starts(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), is_boundary
        )

        symbols = np.frombuffer(joined.encode(), np.uint8).astype(np.int16)
        byte_offsets = np.append(np.flatnonzero(symbols & 0xC0 != 0x80), len(symbols))
        symbols[byte_offsets[:-1][starts]] += STARTS_PIECE
        if not special_spans:
            return symbols, byte_offsets[text_offsets]
        keep_mask = np.ones(len(symbols), bool)
        for start, end in special_spans:
            keep_mask[byte_offsets[start] + 1 : byte_offsets[end]] = False
        return (
            symbols[keep_mask],
            sizes_to_offsets(keep_mask)[byte_offsets[text_offsets]],
        )
