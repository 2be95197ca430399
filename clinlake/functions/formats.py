"""Parsers for single-line CSV and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from clinlake.functions.text import evaluate_once

# Matches a field delimiter. If the next field is quoted, group 1 captures its contents.
_CSV_DELIMITER = r',(?:"((?:[^"]++|"")*+)"(?![^,]))?'
# Unless charToEscapeQuoteEscaping is set, the parser drops a NUL before a quote.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}
# Above this many fields, Spark's parser fails the job instead of marking the line as malformed.
_MAX_CSV_COLUMNS = 20_480
_SPARE_FIELDS = 4
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_csv_fields(
    df: DataFrame, name: str, line: Column, width: Column, usual_width: int
) -> DataFrame:
    """Parse a CSV line into the array column ``name``, which is null unless the line has exactly ``width`` fields.

    ``from_csv`` needs a fixed schema, so lines are padded with commas to slightly more than ``usual_width`` fields.
    This lets files with different headers share a scan, but the array may have trailing padding. Wider lines fall
    back to :func:`parse_csv_fields`.
    """
    field_names = [f"field_{i}" for i in range(usual_width + _SPARE_FIELDS)]
    fits_schema = (width <= len(field_names)) & (
        octet_length(line) < _MAX_CSV_COLUMNS - len(field_names)
    )
    # Lines never contain a newline, so it is a safe sentinel: it lands in the last field only if the width is correct.
    padded = when(
        fits_schema,
        concat(line, repeat(lit(","), len(field_names) - width), lit(',"\n"')),
    )
    parsed = from_csv(
        padded,
        ", ".join(f"{field} string" for field in [*field_names, "last"]),
        _CSV_OPTIONS,
    )
    parsed_fields = when(
        col(name)["last"] == "\n", array(*[col(name)[field] for field in field_names])
    )
    parsed_df = df.withColumns(
        {name: parsed, "_wide": when(~fits_schema, parse_csv_fields(line))}
    )
    fields = when(col(name).isNotNull(), parsed_fields).when(
        array_size("_wide") == width, col("_wide")
    )
    # Inlining this into downstream expressions would make the generated method too large for the JVM to compile.
    return (
        parsed_df.withColumn(name, fields)
        .drop("_wide")
        .withColumn(name, evaluate_once(col(name)))
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line of any width into an array of unquoted fields."""
    # Lines never contain a newline, so it is a safe replacement for commas outside quotes.
    delimited = substr(
        regexp_replace(concat(lit(","), line), _CSV_DELIMITER, "\n$1"), lit(2)
    )
    unquoted = split(replace(delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def parse_csv_header(header: Column) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    unpadded = regexp_replace(
        header, r'(?<![^,]) *+("(?:[^"]++|"")*+") *+(?![^,])', "$1"
    )
    return transform(parse_csv_fields(lower(unpadded)), lambda name: trim(name))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a string containing exactly one JSON object. Return null for any other input.

    ``from_json`` ignores trailing content after the first value. Wrapping the input as the first
    element of a two-element array ensures that trailing content is rejected.
    """
    wrapped = when(text.rlike(r"\}\s*+\z"), concat(lit("["), text, lit(",null]")))
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON)
    return get(
        transform(
            array(parsed), lambda elements: when(size(elements) == 2, get(elements, 0))
        ),
        0,
    )
