"""Helpers for decoding, measuring, splitting and formatting text."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"
_WORD = r"\p{L}+"


def quote_regex(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regex."""
    return "".join("\\" + char if char in r"\.[]{}()*+?^$|" else char for char in text)


def decode_utf8(raw: Column) -> Column:
    """Decode UTF-8, replacing each truncated sequence or other invalid byte with one U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1).cast("long")


def split_lines(text: Column, *, at_file_start: Column | bool = True) -> Column:
    """Split text into lines, removing the line terminators.

    Lines end with LF, CRLF or CR. An unterminated last line is included unless it is empty. One
    byte-order mark (BOM) is stripped at the start of a file.
    """
    lines_without_bom = F.regexp_extract_all(
        text, F.lit(rf"(?:\A{BYTE_ORDER_MARK})?+{_LINE}"), 1
    )
    raw_lines = F.regexp_extract_all(text, F.lit(_LINE), 1)
    return F.when(F.lit(at_file_start), lines_without_bom).otherwise(raw_lines)


def split_words(text: Column) -> Column:
    """Tokenize text into words, defined as maximal sequences of Unicode letters."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of `substring` in `text`."""
    matched_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring), F.lit(""))
    )
    return (matched_bytes / len(substring.encode())).cast("long")


def format_line(separator: str, *columns: str) -> Column:
    """Concatenate `columns` into an unquoted delimited line, formatting nulls as `null`.

    Values that contain the separator or a line break do not round-trip.
    """
    formatted = [
        F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns
    ]
    return F.concat_ws(separator, *formatted)


@F.arrow_udf(StringType())
def _compose_and_lower(texts: pa.Array) -> pa.Array:
    """Apply NFC and lowercase. Spark lacks NFC, and its `lower` can depend on the system locale."""
    normalized = [
        text and unicodedata.normalize("NFC", text).lower()
        for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def normalize_text(text: Column) -> Column:
    """Normalize text to NFC, lowercase it, and collapse and trim whitespace."""
    return F.trim(
        F.regexp_replace(_compose_and_lower(text), r"\p{IsWhite_Space}+", " ")
    )
