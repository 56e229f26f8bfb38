"""Column expressions for casting string fields to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

XML_WHITE_SPACE = " \t\r\n"


def is_integer(text: Column) -> Column:
    """Check whether `text` consists only of an optional sign followed by ASCII digits."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast to `data_type`, or return null. Unlike Spark, reject whitespace-padded integers."""
    if isinstance(data_type, IntegralType):
        return F.when(is_integer(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def xml_cast(text: Column, data_type: DataType) -> Column:
    """Cast XML element text to `data_type`, or return null. Non-string types are trimmed first."""
    if isinstance(data_type, StringType):
        return text
    return strict_cast(F.btrim(text, F.lit(XML_WHITE_SPACE)), data_type)


def xml_value(text: Column, data_type: DataType) -> Column:
    """Apply `xml_cast`, defaulting missing or unparseable numbers to 0."""
    value = xml_cast(text, data_type)
    if isinstance(data_type, NumericType):
        return F.coalesce(value, F.lit(0).cast(data_type))
    return value


def interval_start(instant: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    seconds_per_day = 24 * 60 * 60
    day_start = F.unix_seconds(interval_start(instant, seconds_per_day))
    return F.date_from_unix_date((day_start / seconds_per_day).cast("int"))
