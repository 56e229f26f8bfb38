"""Test column expressions against Python reference implementations on generated input."""

from __future__ import annotations

from datetime import UTC, date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quayside.functions import paths, text, values
from tests import formats
from tests.helpers import BOM, assert_same_rows

# A representative byte from each UTF-8 byte class.
UTF8_BOUNDARY_BYTES = (
    b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


def evaluate(spark, inputs, data_type, column_fn):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@given(
    batches_of(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=6).map(bytes))
)
def test_decoding_replaces_invalid_bytes_like_python(spark, inputs):
    assert evaluate(spark, inputs, "binary", text.decode_utf8) == list(
        map(formats.decode, inputs)
    )


@given(batches_of(st.text(f"a\r\n{BOM}\f\x85😀", max_size=7)))
def test_lines_end_only_at_lf_crlf_and_cr(spark, inputs):
    expected = list(map(formats.file_lines, inputs))
    assert evaluate(spark, inputs, "string", text.split_lines) == expected


@given(
    batches_of(
        st.text("0129+- .e٣\n", max_size=4)
        | st.integers(-(2**31) - 2, 2**31 + 2).map(str)
    )
)
def test_strict_int_cast_accepts_only_signed_ascii_digits_in_range(spark, inputs):
    converted = evaluate(
        spark, inputs, "string", lambda v: values.strict_cast(v, IntegerType())
    )
    assert converted == list(map(formats.integer, inputs))


@given(batches_of(st.tuples(st.text("ab/*?", max_size=8), st.text("ab/", max_size=8))))
def test_glob_to_regex_matches_brute_force_reference(spark, pairs):
    df = spark.createDataFrame(pairs, "pattern STRING, path STRING")
    matched_df = df.select("*", F.rlike("path", paths.glob_to_regex(F.col("pattern"))))
    assert_same_rows(matched_df, [(*pair, formats.matches(*pair)) for pair in pairs])


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    for wildcard in ("*", "**"):
        pattern = f"{wildcard}a" * 30 + "b"
        matched_df = spark.range(1).select(
            paths.matches_glob(F.lit("a" * 500), pattern)
        )
        assert matched_df.first()[0] is False


def test_utf16_length_counts_non_bmp_characters_as_two_code_units(spark):
    texts = ["", "é😀", BOM + "\r\n", None]
    assert evaluate(spark, texts, "string", text.utf16_length) == [0, 3, 3, None]


def test_format_line_writes_unquoted_fields_and_literal_null(spark):
    df = spark.createDataFrame(
        [(None, 0), ('a;"b"', -1), ("", None)], "name STRING, age INT"
    )
    formatted_df = df.select(text.format_line(";", "name", "age"))
    assert_same_rows(formatted_df, [("null;0",), ('a;"b";-1',), (";null",)])


def test_path_prefixes_treat_consecutive_slashes_as_one_separator(spark):
    file_paths = ["s3://b/x/f.csv", "file:///a//", "f"]
    assert evaluate(spark, file_paths, "string", paths.path_prefixes) == [
        ["s3://", "s3://b/", "s3://b/x/"],
        ["file:///", "file:///a//"],
        [],
    ]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    last_microsecond = datetime(2024, 3, 1, 23, 59, 59, 999999, UTC)
    timestamps = [last_microsecond, datetime(1969, 12, 31, 1, tzinfo=UTC)]
    dates = evaluate(spark, timestamps, "timestamp", values.utc_date)
    assert dates == [date(2024, 3, 1), date(1969, 12, 31)]
