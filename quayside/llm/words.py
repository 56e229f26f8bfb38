"""Word patterns and executor-side tokenization of Arrow text batches."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.arrays import bounded_slices, sizes_to_offsets

# One or more characters other than ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# One or more digits, lowercase letters or non-ASCII characters. Apply `lower_ascii` first.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Processing a slice of texts takes a few dozen times its size in memory.
SLICE_BYTES = 1024 * 1024

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

_TEXT_CONF_DEFAULTS = {
    # Text fills Spark's default 64 MiB batches, and the JVM and worker each hold several copies.
    BATCH_BYTES_CONF_KEY: BATCH_BYTES,
    # On a mounted file system, each vectored read thread retains a buffer the size of the largest
    # column chunk it has read, and a text column chunk is nearly a whole row group.
    "parquet.hadoop.vectored.io.enabled": False,
}

_ROW_BYTES = 128

_BatchMapper = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def build_byte_mask(pattern: str) -> bytes:
    """Build a lookup table with 1 for each byte that matches `pattern` and 0 otherwise."""
    matches = re.compile(pattern.encode()).fullmatch
    return bytes(matches(bytes([byte])) is not None for byte in range(256))


def binary_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, using `bounds` as offsets."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded as `ids` into `vocabulary`.

    `bounds` holds each text's offsets into `ids`, and `starts` holds each word's byte offset.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )


@dataclass(frozen=True)
class Texts:
    """A batch of newline-terminated texts in one UTF-8 buffer. Nulls are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        values = [value or b"" for value in texts.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"\n".join([*values, b""]),
            sizes_to_offsets([len(value) + 1 for value in values]),
        )

    def lower_ascii(self) -> Texts:
        return Texts(self.data.lower(), self.bounds)

    def mask(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match a character class."""
        return np.frombuffer(self.data.translate(build_byte_mask(pattern)), bool)

    def words(self, pattern: str) -> Words:
        """Tokenize into runs of bytes matching a character class, which must exclude newline."""
        edges = np.flatnonzero(np.diff(self.mask(pattern), prepend=False))
        starts, ends = edges[::2].copy(), edges[1::2]
        delimiters = bytes(
            byte
            for byte, is_match in enumerate(build_byte_mask(pattern))
            if not is_match
        )
        words = binary_array(
            self.data.translate(None, delimiters), sizes_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return Words(
            ids, encoded.dictionary, np.searchsorted(starts, self.bounds), starts
        )


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes, plus a per-row overhead so empty texts still count."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words, encoded with a shared vocabulary, and the word count per text.

    Texts are tokenized one slice at a time, retaining only four bytes per word from earlier slices.
    """
    encoded, counts = [], []
    for row_slice in bounded_slices(text_sizes(texts), SLICE_BYTES):
        words = Texts.of(texts[row_slice]).lower_ascii().words(pattern)
        encoded.append(
            pa.DictionaryArray.from_arrays(words.ids.astype(np.int32), words.vocabulary)
        )
        counts.append(words.counts)
    return pa.concat_arrays(encoded), np.concatenate(counts)


def _limit_buffers(spark: SparkSession) -> None:
    """Limit off-heap memory used for text, without overriding explicit session settings.

    Plans read these settings at execution time, so they are not reset. They do not affect results.
    """
    for key, value in _TEXT_CONF_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_texts(
    df: DataFrame, mapper: _BatchMapper, schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` over text rows in batches of a few megabytes."""
    _limit_buffers(df.sparkSession)
    return df.mapInArrow(mapper, schema)


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, one size-bounded slice of rows at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        row_slices = bounded_slices(text_sizes(texts), SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])

    _limit_buffers(SparkSession.active())
    # Mark the UDF nondeterministic, or Catalyst re-evaluates it in every filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(text)


def split_into_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into shards of at most `max_bytes` of `text`, with job-wide unique IDs.

    Shard boundaries are independent of batch boundaries. An oversized row gets its own shard.
    """

    def iter_shards() -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            *full_slices, last_slice = bounded_slices(
                text_sizes(rows["text"]), max_bytes
            )
            yield from (rows[row_slice] for row_slice in full_slices)
            pending = [rows[last_slice]]
        yield from pending

    return enumerate(iter_shards(), TaskContext.get().partitionId() << 32)
