"""String cleaning and strict parsing of strings into typed values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from clinlake.functions.dates import utc_from_micros

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_8601 = "iso8601"

# Accepted formats. These are stricter than Spark's casts, which also allow padding, "NaN", "1d" and partial dates.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_PATTERNS_BY_TYPE = {
    DoubleType: _NUMBER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    BooleanType: "(?i:true|false)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN} {_TIME_PATTERN}",
}
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))?\z"


def parse_as(
    text: Column,
    data_type: DataType,
    time_formats: Sequence[str] = (DEFAULT_TIMESTAMP_FORMAT,),
) -> Column:
    """Strictly parse a string as ``data_type``. Invalid values become null rather than raising, even in ANSI mode.

    Timestamps may match any of ``time_formats``: Spark datetime patterns without a time zone, or ``iso8601``, which
    allows a ``T`` separator, fractional seconds and an offset. The result is in UTC.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType) and list(time_formats) != [
        DEFAULT_TIMESTAMP_FORMAT
    ]:
        return coalesce(
            *[_parse_timestamp(text, time_format) for time_format in time_formats]
        )
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")
    if isinstance(data_type, DoubleType):
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def _parse_timestamp(text: Column, time_format: str) -> Column:
    if time_format != ISO_8601:
        parsed_ts = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
        return utc_from_micros(unix_micros(parsed_ts))
    local_ts, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    offset_interval = when(
        offset != "", offset.try_cast("interval hour to minute")
    ).otherwise(lit(dt.timedelta(0)))
    return local_ts.try_cast("timestamp_ntz") - offset_interval


def parse_finite_number(text: Column) -> Column:
    """Trim a string and parse it as a finite double. Return null for values such as ``<0.5`` and ``7,4``."""
    return parse_as(trim(text), DoubleType())


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return regexp_replace(trim(text), " {2,}", " ")


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression at every reference in the filter.
    It cannot inline the output of a generator. Use at most one such column per ``select``.
    """
    return explode(array(expr))
