"""Unit tests for column expressions. All identifiers and messages are synthetic."""

import csv
import datetime as dt
import hashlib
import io
import itertools
import re
import time

import pytest
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    TimestampNTZType,
)

from clinlake.functions import clinical, formats, hl7, privacy, text
from tests.brute_force import parse_hl7_timestamp
from tests.comparing import rows


def apply_column_function(session, function, values):
    df = session.createDataFrame([(value,) for value in values], "value string")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(session, function, cases):
    assert dict(zip(cases, apply_column_function(session, function, cases))) == cases


def generate_all_strings(tokens, max_tokens):
    return [
        "".join(combination)
        for size in range(max_tokens + 1)
        for combination in itertools.product(tokens, repeat=size)
    ]


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            DoubleType(),
            {"+.5": 0.5, "-5.": -5.0, "1E3": 1000.0},
            [" 1", "1d", "NaN", "1e999", ".", "1\n"],
        ),
        (
            IntegerType(),
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "٣", "", None],
        ),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1"]),
        (
            DateType(),
            {"2024-02-29": dt.date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025"],
        ),
        (
            TimestampNTZType(),
            {"2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:60",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parse_as_requires_strict_format(either_session, data_type, accepted, refused):
    assert_maps(
        either_session,
        lambda value: text.parse_as(value, data_type),
        accepted | dict.fromkeys(refused),
    )


def test_parse_as_supports_multiple_timestamp_formats(either_session):
    timestamp = dt.datetime(2025, 3, 9, 2, 30)
    valid = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.000Z",
        "2025-03-08T21:00:00-05:30",
        "09.03.2025 02:30",
    ]
    invalid = [
        "2025-03-09T02:30",
        "2025-02-30T00:00:00",
        "2025-03-09T02:30:00.1234567",
        "2025-03-09T02:30:00+05",
        "",
    ]
    expected = dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid)
    timestamp_formats = ["iso8601", "dd.MM.yyyy HH:mm"]
    assert_maps(
        either_session,
        lambda value: text.parse_as(value, TimestampNTZType(), timestamp_formats),
        expected,
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    records = [
        list(fields)
        for fields in itertools.product(generate_all_strings('é,"$\0', 2), repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_column_function(
            spark, formats.parse_csv_fields, buffer.getvalue().splitlines()
        )
        == records
    )
    lines = spark.createDataFrame(
        enumerate(buffer.getvalue().splitlines()), "number int, line string"
    )
    parsed = rows(
        formats.with_csv_fields(lines, "fields", lines.line, lit(3), 3),
        "number",
        "fields",
    )
    assert [[field or "" for field in fields[:3]] for _, fields in parsed] == records


@pytest.mark.parametrize("width", [1, 2, 6, 7, 30_000])
def test_csv_field_count_must_match_header(spark, width):
    counts = sorted({1, 2, 5, 6, 7, 8, 30_000, 30_001})
    lines = spark.createDataFrame(
        [(count, ",".join(["#"] * count)) for count in counts], "count int, line string"
    )
    parsed = formats.with_csv_fields(
        lines, "fields", lines.line, lit(width), usual_width=2
    )
    assert rows(parsed.dropna(), "count") == [(width,)]


def test_long_quoted_csv_field_is_not_truncated(spark):
    field = 'a,"' * 100_000
    assert apply_column_function(
        spark, formats.parse_csv_fields, ['x,"' + field.replace('"', '""') + '"']
    ) == [["x", field]]


def test_header_names_are_normalised(spark):
    assert apply_column_function(
        spark, formats.parse_csv_header, ['ID, Name , " City" ,"a,b",']
    ) == [["id", "name", "city", "a,b", ""]]


def test_parse_json_object_requires_single_valid_object(either_session):
    schema = MapType(StringType(), StringType())
    invalid = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{}', "{}],[{}", '[{"a": 1}]']
    invalid += ["{'a': 1}", '{"a": NaN}', "null", " "]
    cases = {' {"a": "\\u00e9"} ': {"a": "é"}, "{}": {}} | dict.fromkeys(invalid)
    assert_maps(
        either_session, lambda value: formats.parse_json_object(value, schema), cases
    )


def test_hl7_escapes_are_decoded_exactly_once(spark):
    def decode_second_component(field):
        components = [*field.split("~")[0].split("^"), ""]
        return (
            re.sub(r"\\([FSTRE])\\", lambda match: hl7.ESCAPES[match[1]], components[1])
            or None
        )

    fields = [
        "x^" + suffix
        for suffix in generate_all_strings(
            ["\\", "F", "R", "\\E\\", "\\R\\", "\\S\\", "\\T\\", "^", "~"], 4
        )
    ]
    decoded = apply_column_function(
        spark,
        lambda segment: hl7.value(hl7.fields(segment), 1, 2),
        [f"NTE|{f}|y^z" for f in fields],
    )
    assert decoded == [decode_second_component(field) for field in fields]


def test_hl7_timestamp_parsing_matches_reference(either_session):
    dates = ["20250309", "20240229", "20250229", "00000101", "2025030"]
    times = ["", "02", "0230", "023059", "023060", "2400"]
    offsets = ["", "+0530", "-0030", "+2359", "+2400", "-0160", "+05", "Z"]
    values = ["".join(parts) for parts in itertools.product(dates, times, offsets)] + [
        "",
        "junk",
        None,
    ]
    assert_maps(
        either_session,
        hl7.parse_utc_timestamp,
        {value: parse_hl7_timestamp(value) for value in values},
    )


@pytest.mark.parametrize(
    "mask, cases",
    [
        (
            privacy.mask_tail,
            {
                "900-11-2222": "***-2222",
                "ab": "***-ab",
                "": "***-",
                "x𝒳𝒳𝒳𝒳": "***-𝒳𝒳𝒳𝒳",
            },
        ),
        (
            privacy.mask_ssn,
            {
                "900 11 2222": "***-**-2222",
                "2222": "***",
                "": "***",
                "9001122223": "***",
            },
        ),
        (
            privacy.mask_phone,
            {
                "(555) 010-0001": "***-***-0001",
                "555-0102": "***-***-0102",
                "550102": "***",
            },
        ),
        (
            privacy.mask_email,
            {" A@Mail.Example ": "***@mail.example", "a@b@c": "***", "a@": "***"},
        ),
    ],
)
def test_masks(spark, mask, cases):
    assert_maps(spark, mask, cases | {None: None})


def test_record_hash_includes_record_key_and_link_token_does_not(spark):
    def sha256(content):
        return hashlib.sha256(content.encode()).hexdigest()

    hashes = {"é": sha256("E1::é::pepper"), None: sha256("E1::pepper")}
    assert_maps(
        spark, lambda value: privacy.record_hash(lit("E1"), value, "pepper"), hashes
    )
    assert_maps(
        spark,
        lambda value: privacy.link_token(value, "pepper"),
        {"é": sha256("é::pepper"), None: None},
    )
    with pytest.raises(ValueError, match="salt"):
        privacy.link_token(lit("x"), "")


def test_email_regex_runs_in_linear_time(spark):
    start_time = time.monotonic()
    notes = ["a" * 1_000_000 + " @ b@mail.example"]
    assert apply_column_function(
        spark, lambda note: regexp_count(note, lit(privacy.EMAIL_IN_TEXT)), notes
    ) == [1]
    assert time.monotonic() - start_time < 60


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = spark.createDataFrame(
        [(41, 40), (-41, 40), (1, 3), (1, 0), (None, 2)], "a long, b long"
    )
    ratios = pairs.select(clinical.rounded_ratio(pairs.a, pairs.b, 2))
    assert [ratio for (ratio,) in ratios.collect()] == [1.03, -1.03, 0.33, None, None]
