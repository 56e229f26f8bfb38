"""Byte-pair encoding (BPE) as a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). A nondeterministic automaton over token
boundaries therefore only needs to track the previous token and the bytes read since. The transducer
determinizes that automaton with the weighted subset construction (Mohri, 1997): a state is the set
of active hypotheses, and a transition emits the tokens that all of them have completed.

There are far too many states to enumerate, and a corpus visits few of them, so each transition is
compiled lazily on first use.
"""

from __future__ import annotations

import json
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from quayside.llm.pretokens import STARTS_PIECE

START = 0
# Non-byte symbols: END terminates a text, and PAD is a no-op that pads a chunk.
END, PAD = 2 * STARTS_PIECE, 2 * STARTS_PIECE + 1

_N_BYTES = 256
_NO_TOKEN, _ROOT = -1, 0
_SYMBOL_BITS, _COUNT_BITS = 10, 16
_SLOT_BITS, _TAG_BITS = 22, 17


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in tokenizer files to byte values.

    Printable bytes represent themselves. The rest are assigned code points starting at U+0100.
    """
    escaped = [
        byte
        for byte in range(_N_BYTES)
        if not chr(byte).isprintable() or chr(byte) == " "
    ]
    printable = {chr(byte): byte for byte in range(_N_BYTES) if byte not in escaped}
    return printable | {chr(_N_BYTES + i): byte for i, byte in enumerate(escaped)}


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pretokenizer.get("use_regex", True)
        and not pretokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in match_flags
        )
        and not any(
            c.isspace() for token in config["added_tokens"] for c in token["content"]
        )
        and _byte_alphabet().keys() <= model["vocab"].keys()
    )


@dataclass(frozen=True)
class MergeTable:
    """The merge rules of a byte-level BPE tokenizer.

    Tokens 0 to 255 are the raw bytes. `halves` lists the pair that forms each later token, in merge
    order. `specials` are the special tokens, which are never split.
    """

    halves: tuple[tuple[int, int], ...]
    specials: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Load a `tokenizers` JSON file. Raises `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab, merge_pairs = _byte_alphabet(), []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"In {path}, {left + right} is not made once from earlier tokens"
                )
            merge_pairs.append((vocab[left], vocab[right]))
            vocab[left + right] = len(vocab)
        return cls(
            tuple(merge_pairs),
            tuple(token["content"] for token in config["added_tokens"]),
        )


class BpeTransducer:
    """A lazily compiled transducer for a merge table. `step` advances a batch of states at once."""

    def __init__(self, merges: MergeTable) -> None:
        self._halves = [None] * _N_BYTES + list(merges.halves)
        self._joined = {
            pair: token for token, pair in enumerate(merges.halves, _N_BYTES)
        }
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token, token_bytes in self._possible_tokens().items():
            node = _ROOT
            for byte in token_bytes:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._has_children = {edge >> 8 for edge in self._children}
        self.forget()

    def forget(self) -> None:
        """Clear the transition cache. This invalidates every state ID except `START`."""
        self._states = [array("i", [_ROOT, _NO_TOKEN, 0]).tobytes()]
        self._numbers = {self._states[START]: START}
        self._moves: dict[int, int] = {}
        self._table = np.full(1 << _SLOT_BITS, -1)

    @property
    def n_transitions(self) -> int:
        return len(self._moves)

    def _possible_tokens(self) -> dict[int, bytes]:
        """Map each token to its bytes, excluding tokens that an earlier merge makes unreachable."""
        reachable = {byte: bytes([byte]) for byte in range(_N_BYTES)}
        for (left, right), token in self._joined.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, token)
            ):
                reachable[token] = reachable[left] + reachable[right]
        return reachable

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge with a token ID below `rank_limit` spans two adjacent tokens.

        Undoes their own merges in reverse order to visit every pair that occurs at their boundary.
        """
        while self._joined.get((left, right), rank_limit) >= rank_limit:
            if left < _N_BYTES and right < _N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _read_byte(self, hypotheses: list[int], byte: int) -> tuple[int, int]:
        """Consume one byte and return the next state and the number of tokens emitted.

        `hypotheses` is a flat list of triples: the trie node of a partial token, the previous
        token, and the number of completed tokens not yet emitted. The last hypothesis starts a new
        token at the current position.
        """
        next_hypotheses, completed = [], None
        for node, prev, n_tokens in zip(
            hypotheses[::3], hypotheses[1::3], hypotheses[2::3]
        ):
            child = self._children.get(node << 8 | byte)
            if child in self._has_children:
                next_hypotheses += child, prev, n_tokens
            token = None if completed else self._token_at.get(child)
            if token is not None:
                if prev == _NO_TOKEN or self._stay_apart(
                    prev, token, len(self._halves)
                ):
                    completed = _ROOT, token, n_tokens + 1
        next_hypotheses += completed
        n_emitted = min(next_hypotheses[2::3])
        next_hypotheses[2::3] = [
            n_tokens - n_emitted for n_tokens in next_hypotheses[2::3]
        ]
        state = array("i", next_hypotheses).tobytes()
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state], n_emitted

    def _move(self, key: int) -> int:
        """Return the packed next state and token count for a packed state and unflagged symbol."""
        if key not in self._moves:
            state, symbol = divmod(key, 1 << _SYMBOL_BITS)
            hypotheses = array("i", self._states[state]).tolist()
            if symbol == END:
                state, count = START, hypotheses[-1]
            else:
                state, count = (
                    (state, 0) if symbol == PAD else self._read_byte(hypotheses, symbol)
                )
            self._moves[key] = state << _COUNT_BITS | count
        return self._moves[key]

    def _moves_of(self, keys: np.ndarray) -> np.ndarray:
        """Apply `_move` to an array of keys, using a direct-mapped cache.

        The hash is one-to-one, so a slot and its stored tag uniquely identify the key.
        """
        hashes = keys * 0x4F1BBCDCBF & ((1 << (_SLOT_BITS + _TAG_BITS)) - 1)
        slots = hashes >> _TAG_BITS
        tag_mask = (1 << _TAG_BITS) - 1
        entries = self._table[slots]
        transitions = entries >> _TAG_BITS
        misses = np.flatnonzero((entries < 0) | ((entries ^ hashes) & tag_mask != 0))
        transitions[misses] = [self._move(key) for key in keys[misses].tolist()]
        self._table[slots[misses]] = (
            transitions[misses] << _TAG_BITS | hashes[misses] & tag_mask
        )
        return transitions

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts.

        A byte that starts a pre-token is treated as `END` followed by that byte.
        """
        keys = states << _SYMBOL_BITS | symbols
        boundaries = np.flatnonzero(symbols & STARTS_PIECE)
        flushed = self._moves_of(states[boundaries] << _SYMBOL_BITS | END)
        keys[boundaries] = symbols[boundaries] - STARTS_PIECE
        transitions = self._moves_of(keys)
        transitions[boundaries] += flushed
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def run(self, state: int, symbols: list[int]) -> tuple[int, int]:
        """Advance one state through `symbols` and return the final state and total token count."""
        total = 0
        for symbol in symbols:
            for unflagged in (
                (END, symbol - STARTS_PIECE) if symbol & STARTS_PIECE else (symbol,)
            ):
                transition = self._move(state << _SYMBOL_BITS | unflagged)
                state, n_emitted = divmod(transition, 1 << _COUNT_BITS)
                total += n_emitted
        return state, total
