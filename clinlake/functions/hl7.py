"""Field extraction and timestamp parsing for HL7 v2 messages that use the default delimiters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    substring_index,
    when,
)

from clinlake.functions.text import empty_to_null

HEADER = "MSH|^~\\&|"

# Standard HL7 escape code -> delimiter.
ESCAPES = {"F": "|", "S": "^", "T": "&", "R": "~", "E": "\\"}
# Segments never contain line breaks, so these are safe placeholders for decoded delimiters until after splitting.
_DELIMITER_PLACEHOLDERS = {"|": "\n", "^": "\r"}

_TIMESTAMP_PATTERN = r"\A((?!0000)[0-9]{8}(?:[0-9]{4}(?:[0-9]{2})?)?)(?:[+-](?:[01][0-9]|2[0-3])[0-5][0-9])?\z"


def has_header(payload: Column) -> Column:
    return coalesce(payload.startswith(HEADER), lit(False))


def is_message_type(payload: Column, message_type: str) -> Column:
    """Check whether the payload has a header whose MSH-9 matches the given type, such as ``ORU``."""
    return payload.rlike(
        rf"\A\Q{HEADER}\E(?:[^|\r\n]*+\|){{6}}{message_type}(?:[|^~\r\n]|\z)"
    )


def fields(segment: Column) -> Column:
    """Split a segment into an array with the first repetition of field n at index n. Read it with :func:`value`.

    Escape sequences are decoded once per segment, which keeps the generated code for each value small.
    """
    # Mark all escapes with a tilde in a single pass, so that a decoded backslash cannot start another
    # escape. No other tildes remain once repetitions are dropped. Escaped tildes are decoded last.
    decoded = regexp_replace(
        regexp_replace(segment, r"~[^|]*", ""), rf"\\([{''.join(ESCAPES)}])\\", "~$1"
    )
    for code, delimiter in sorted(ESCAPES.items(), key=lambda escape: escape[1] == "~"):
        decoded = replace(
            decoded,
            lit("~" + code),
            lit(_DELIMITER_PLACEHOLDERS.get(delimiter, delimiter)),
        )
    return split(
        when(segment.contains("\\") | segment.contains("~"), decoded).otherwise(
            segment
        ),
        r"\|",
    )


def get_first_segment(payload: Column, name: str) -> Column:
    """Return the first segment with the given name, or an empty string if missing. The payload must have a header."""
    if name == "MSH":
        # MSH-1 and MSH-2 define the delimiters, so leave them empty.
        return concat(
            lit("MSH|||"), regexp_extract(payload, rf"\A\Q{HEADER}\E([^\r\n]*)", 1)
        )
    return regexp_extract(payload, rf"{name}\|(?<![^\r\n].{{4}})[^\r\n]*", 0)


def value(segment_fields: Column, field_index: int, component: int = 1) -> Column:
    """Extract one component from the output of :func:`fields`. Return null if it is empty or missing."""
    field = get(segment_fields, field_index)
    text = (
        substring_index(field, "^", 1)
        if component == 1
        else get(split(field, r"\^"), component - 1)
    )
    for delimiter, placeholder in _DELIMITER_PLACEHOLDERS.items():
        text = replace(text, lit(placeholder), lit(delimiter))
    return empty_to_null(text)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyyMMdd[HHmm[ss]][+/-HHmm]`` into a UTC timestamp. Return null if it is malformed or out of range."""
    padded = rpad(regexp_extract(text, _TIMESTAMP_PATTERN, 1), 14, "0")
    local_ts = regexp_replace(
        padded, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    # A well-formed timestamp has an odd length only if it includes a UTC offset.
    offset = when(
        length(text) % 2 == 1, overlay(substring(text, -5, 5), lit(":"), 4, 0)
    )
    return local_ts - coalesce(
        offset.try_cast("interval hour to minute"), lit(dt.timedelta(0))
    )
