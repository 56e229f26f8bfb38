"""Tests for archive decompression. All data, including corrupt data, is synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import random
import zlib

import pytest

from quayside.operators.compression import iter_decompressed_chunks, read_or_none
from tests.helpers import zipped

COMPRESSORS = {
    "gzip": gzip.compress,
    "bzip2": bz2.compress,
    "deflate": zlib.compress,
    "zip": zipped,
}
CONTENT = b"".join(b"name %d;%d\n" % (n, n % 90) for n in range(40))


def decompress_or_none(raw: bytes, codec: str) -> bytes | None:
    return read_or_none("archive", codec, lambda: io.BytesIO(raw))


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_truncated_archive_is_unreadable(codec):
    compressed = COMPRESSORS[codec](CONTENT)
    assert {
        decompress_or_none(compressed[:length], codec)
        for length in range(2, len(compressed))
    } == {None}


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_bit_flip_never_returns_wrong_content_or_raises(codec):
    compressed = COMPRESSORS[codec](CONTENT)
    for position in range(2, len(compressed)):
        for bit in range(8):
            corrupt = bytearray(compressed)
            corrupt[position] ^= 1 << bit
            assert decompress_or_none(bytes(corrupt), codec) in (None, CONTENT)


@pytest.mark.parametrize("codec", ["gzip", "bzip2"])
def test_all_members_must_be_valid_and_trailing_bytes_must_be_zero(codec):
    member = COMPRESSORS[codec](CONTENT)
    corrupt = member[:40] + bytes(8) + member[48:]
    assert decompress_or_none(member * 2000 + bytes(100_000), codec) == CONTENT * 2000
    assert decompress_or_none(member + corrupt, codec) is None
    assert decompress_or_none(member + b"junk", codec) is None


@pytest.mark.parametrize("codec", ["gzip", "zip", "none"])
def test_content_larger_than_one_chunk_round_trips(codec):
    content = random.Random(0).randbytes(9_000_000)
    assert decompress_or_none(COMPRESSORS.get(codec, bytes)(content), codec) == content


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_highly_compressed_archive_decompresses_in_bounded_chunks(codec):
    compressed = COMPRESSORS[codec](bytes(24 << 20))
    sizes = [
        len(chunk) for chunk in iter_decompressed_chunks(io.BytesIO(compressed), codec)
    ]
    assert sum(sizes) == 24 << 20 and max(sizes) <= 4 << 20


@pytest.mark.parametrize("codec", ["gzip", "none"])
def test_file_over_row_size_limit_is_logged_and_returns_none(codec, caplog):
    stream = io.BytesIO(COMPRESSORS.get(codec, bytes)(CONTENT))
    assert read_or_none("huge", codec, lambda: stream, limit=len(CONTENT) - 1) is None
    assert "huge: Too large to be read whole" in caplog.text
