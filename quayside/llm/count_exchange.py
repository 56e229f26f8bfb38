"""Distributed aggregation that gives each shard the corpus-wide counts of its keys.

This is equivalent to a grouped sum joined back to its input, for cardinalities at which one row
per key is too expensive. Each shard sends its sorted 64-bit keys in compressed blocks to the groups
that own their key ranges. The totals are returned in the same order, without the keys.

Each sender targets at most `fan_out` groups. With more groups than that, blocks are routed over
multiple hops and merged at each hop. This keeps blocks from shrinking as the corpus grows, and hot
keys are tree-aggregated instead of being summed in a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quayside.llm.arrays import sizes_to_offsets, splitmix64

BLOCK_SCHEMA = "receiver long, sender long, keys binary, counts binary"
_TOTALS_SCHEMA = "receiver long, sender long, totals binary, n_counted long"


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffling first because the high bytes vary little."""
    byte_width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress_integers` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class ButterflyRouting:
    """Routing over group IDs of `n_hops` digits in base `fan_out`. Each hop resolves one digit."""

    fan_out: int
    n_hops: int

    @classmethod
    def among(cls, n_groups: int, max_fan_out: int) -> ButterflyRouting:
        n_hops = max(1, math.ceil(math.log(n_groups, max_fan_out)))
        return cls(math.ceil(n_groups ** (1 / n_hops)), n_hops)

    def blocks(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Partition sorted, distinct keys and their counts into one block per next-hop group."""
        n_groups = self.fan_out**self.n_hops
        origin = sender if hop else int(splitmix64(np.array([sender], np.uint64))[0])
        stride = n_groups // self.fan_out ** (hop + 1)
        owners = ((keys >> 32) * n_groups >> 32).view(np.int64)
        receivers = owners // stride * stride + origin % stride
        block_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        slices = [
            slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(keys)])
        ]
        return pa.table(
            {
                "receiver": receivers[block_starts],
                "sender": np.full(len(slices), sender),
                "keys": [
                    int(keys[s.start]).to_bytes(8) + compress_integers(np.diff(keys[s]))
                    for s in slices
                ],
                "counts": [compress_integers(counts[s]) for s in slices],
            }
        )


def _merge_counts(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each block's indices into those keys."""
    keys = [
        np.cumsum(np.insert(unpack(packed[8:]), 0, int.from_bytes(packed[:8])))
        for packed in blocks["keys"].to_pylist()
    ]
    offsets, keys = sizes_to_offsets(
        [len(block_keys) for block_keys in keys]
    ), np.concatenate(keys)
    keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(keys), np.uint64)
    np.add.at(
        sums, key_indices, np.concatenate([*map(unpack, blocks["counts"].to_pylist())])
    )
    return keys, sums, np.split(key_indices, offsets[1:-1])


def _build_replies(
    blocks: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray, n_counted: int
) -> pa.Table:
    return pa.table(
        {
            "receiver": blocks["sender"],
            "sender": blocks["receiver"],
            "totals": [compress_integers(totals[indices]) for indices in key_indices],
            "n_counted": [n_counted] + [0] * (len(key_indices) - 1),
        }
    )


def _aggregate_and_reply(blocks: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge_counts(blocks)
    return _build_replies(blocks, key_indices, sums, int(np.count_nonzero(sums)))


def _propagate_totals(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    _, _, key_indices = _merge_counts(blocks)
    return _build_replies(
        blocks, key_indices, read_totals(replies), sum(replies["n_counted"].to_pylist())
    )


def read_totals(replies: pa.Table) -> np.ndarray:
    """Decode the totals from all replies to one receiver, in the order of the keys it sent."""
    packed_totals = replies.sort_by("sender")["totals"].to_pylist()
    return np.concatenate([*map(unpack, packed_totals)]).view(np.int64)


def exchange_counts(
    blocks: DataFrame, routing: ButterflyRouting, hop: int = 1
) -> DataFrame:
    """Return the corpus-wide `totals` of each block's keys, with its sender as the `receiver`.

    The sum of `n_counted` over all rows is the number of distinct keys with a nonzero total.
    """
    groups = blocks.groupBy("receiver")
    if hop == routing.n_hops:
        return groups.applyInArrow(_aggregate_and_reply, _TOTALS_SCHEMA)

    def merge_and_forward(received: pa.Table) -> pa.Table:
        keys, sums, _ = _merge_counts(received)
        return routing.blocks(received["receiver"][0].as_py(), keys, sums, hop)

    replies = exchange_counts(
        groups.applyInArrow(merge_and_forward, BLOCK_SCHEMA), routing, hop + 1
    )
    return groups.cogroup(replies.groupBy("receiver")).applyInArrow(
        _propagate_totals, _TOTALS_SCHEMA
    )
