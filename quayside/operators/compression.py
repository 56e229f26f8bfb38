"""Decompress files on executors.

Spark's built-in codecs match only lowercase suffixes, do not support zip, and return partial
content for corrupt files. Here decompression is all-or-nothing for each file.
"""

from __future__ import annotations

import bz2
import hashlib
import io
import logging
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructType

from quayside.functions.paths import file_suffix
from quayside.operators.arrow_batches import flat_map_rows

log = logging.getLogger(__name__)

Compression = Literal["auto", "gzip", "none"]

RAW_BYTES_SCHEMA = StructType().add("raw_bytes", BinaryType())
_FINGERPRINT_SCHEMA = (
    StructType()
    .add("readable", BooleanType())
    .add("n_bytes", LongType())
    .add("sha256", StringType())
)

GZIP_MAGIC = b"\x1f\x8b"
CODEC_BY_SUFFIX = {
    "gz": "gzip",
    "bz2": "bzip2",
    "zip": "zip",
    "deflate": "deflate",
    "zlib": "deflate",
}

# Exceptions the standard library raises for missing, truncated or corrupt files.
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)

_CHUNK_BYTES = 4 * 1024 * 1024

# Keep each decoder input small, since the decoder copies any unconsumed bytes.
_DECODER_INPUT_BYTES = 64 * 1024

# Maximum bytes read into one row. Decoding may triple the size, and Spark's limit is 2 GiB.
MAX_WHOLE_FILE_BYTES = 512 * 1024 * 1024


def resolve_codec(path: Column, compression: Compression) -> Column:
    """Infer the codec from the file suffix in `auto` mode; otherwise use the specified codec."""
    if compression in ("gzip", "none"):
        return F.lit(compression)
    if compression != "auto":
        raise ValueError(f"Unknown compression mode: {compression!r}")
    codecs = F.create_map(
        *(F.lit(text) for pair in CODEC_BY_SUFFIX.items() for text in pair)
    )
    return F.coalesce(
        F.try_element_at(codecs, F.lower(file_suffix(path))), F.lit("none")
    )


def is_gzip(raw: Column) -> Column:
    return F.substring(raw, 1, len(GZIP_MAGIC)).eqNullSafe(F.lit(GZIP_MAGIC))


def _new_decoder(codec: str):
    if codec == "bzip2":
        return bz2.BZ2Decompressor()
    return zlib.decompressobj(zlib.MAX_WBITS + (16 if codec == "gzip" else 0))


def _chunks(stream: BinaryIO, chunk_size: int = _CHUNK_BYTES) -> Iterator[bytes]:
    return iter(partial(stream.read, chunk_size), b"")


def _iter_decoder_inputs(stream: BinaryIO) -> Iterator[bytes]:
    for chunk in _chunks(stream):
        yield from _chunks(io.BytesIO(chunk), _DECODER_INPUT_BYTES)


def _inflate(decoder, compressed: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks of bounded size, stopping at the end of the current member."""
    while not decoder.eof:
        yield (chunk := decoder.decompress(compressed, _CHUNK_BYTES))
        # zlib returns unconsumed input, while bz2 buffers it internally.
        compressed = getattr(decoder, "unconsumed_tail", b"")
        if len(chunk) < _CHUNK_BYTES:
            return


def _decompress_members(stream: BinaryIO, codec: str) -> Iterator[bytes]:
    """Decompress concatenated members. Only zero padding is allowed between or after them."""
    decoder = _new_decoder(codec)
    for compressed in _iter_decoder_inputs(stream):
        while compressed := compressed.lstrip(b"\0") if decoder.eof else compressed:
            if decoder.eof:
                decoder = _new_decoder(codec)
            yield from _inflate(decoder, compressed)
            compressed = decoder.unused_data
    if not decoder.eof:
        raise EOFError(f"The {codec} data is cut short")


def iter_decompressed_chunks(stream: BinaryIO, codec: str) -> Iterator[bytes]:
    """Yield the decompressed content of a seekable stream in chunks.

    An empty file yields nothing under any codec, and `gzip` passes non-gzip data through unchanged.
    """
    first_chunk = stream.read(_CHUNK_BYTES)
    if len(first_chunk) < _CHUNK_BYTES:
        # The whole file is already in memory, so avoid a second read from storage.
        stream = io.BytesIO(first_chunk)
    stream.seek(0)
    if (
        codec == "none"
        or not first_chunk
        or (codec == "gzip" and not first_chunk.startswith(GZIP_MAGIC))
    ):
        yield from _chunks(stream)
    elif codec == "zip":
        with zipfile.ZipFile(stream) as archive:
            for entry in archive.infolist():
                with archive.open(entry) as content:
                    yield from _chunks(content)
    else:
        yield from _decompress_members(stream, codec)


def read_or_none(
    path: str,
    codec: str,
    open_stream: Callable[[], BinaryIO],
    limit: int = MAX_WHOLE_FILE_BYTES,
) -> bytes | None:
    """Read and decompress a file. Log and return None if it is unreadable or exceeds `limit`."""
    try:
        with open_stream() as stream, io.BytesIO() as content:
            for chunk in iter_decompressed_chunks(stream, codec):
                if content.tell() + len(chunk) > limit:
                    raise OSError("Too large to be read whole")
                content.write(chunk)
            return content.getvalue()
    except READ_ERRORS as error:
        log.warning("Cannot read %s: %s", path, error)
        return None


def _decompress(
    path: str, codec: str, raw: bytes | None
) -> Iterator[tuple[bytes | None]]:
    yield (raw and read_or_none(path, codec, partial(io.BytesIO, raw)),)


def decompress(files: DataFrame, compression: Compression = "auto") -> DataFrame:
    """Replace `raw_bytes` with the decompressed content and add a `codec` column.

    The content is null if the file is corrupt or its decompressed size exceeds the row limit.
    Callers that do not need the whole file in one row should stream it with `flat_map_files`.
    """
    if compression == "none":
        return files.withColumn("codec", F.lit(compression))
    return flat_map_files(files, compression, _decompress, RAW_BYTES_SCHEMA)


def open_raw_bytes(raw: bytes | None) -> BinaryIO:
    """Open a stream over a file's raw bytes, raising `OSError` if they are null."""
    if raw is None:
        raise OSError("The content is missing")
    return io.BytesIO(raw)


def flat_map_files(
    files: DataFrame, compression: Compression, func: Callable, added_schema: StructType
) -> DataFrame:
    """Replace `raw_bytes` with `codec` and the columns yielded by `func(path, codec, raw)`."""
    files = files.withColumn("codec", resolve_codec(F.col("file_path"), compression))
    input_cols = ["file_path", "codec", "raw_bytes"]
    return flat_map_rows(
        files, func, given=input_cols, adding=added_schema, dropping=["raw_bytes"]
    )


def _compute_fingerprint(path: str, codec: str, raw: bytes | None) -> Iterator[tuple]:
    digest, n_bytes = hashlib.sha256(), 0
    try:
        for chunk in iter_decompressed_chunks(open_raw_bytes(raw), codec):
            digest.update(chunk)
            n_bytes += len(chunk)
    except READ_ERRORS as error:
        log.warning("Cannot read %s: %s", path, error)
        yield False, None, None
    else:
        yield True, n_bytes, digest.hexdigest()


def fingerprint_files(files: DataFrame, compression: Compression = "none") -> DataFrame:
    """Replace `raw_bytes` with `codec`, a `readable` flag, and the length and SHA-256 digest of
    the decompressed content, which has no size limit."""
    return flat_map_files(files, compression, _compute_fingerprint, _FINGERPRINT_SCHEMA)
