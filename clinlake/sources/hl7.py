"""Parse HL7 v2 messages (``message_id, received_ts, payload``) into rows.

These transformations are stateless and use no joins, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from clinlake.functions import hl7
from clinlake.functions.text import evaluate_once, strip_byte_order_mark
from clinlake.session import ensure_min_parallelism
from clinlake.sources.feeds import to_quarantine_records

# OBX-11 status codes for final and corrected results, and the OBX-8 flag for a normal result.
FINAL_STATUS_CODES = ("F", "C")
NORMAL_FLAG = "N"

# Within a file, segments are delimited by line breaks and the two MLLP framing bytes. A message extends from its
# MSH header to the next header, batch envelope segment or framing byte.
_SEGMENT = r"[^\r\n\x0B\x1C]++"
_ENVELOPE = r"(?:FHS|BHS|BTS|FTS)\|"
_MESSAGE = rf"(?=MSH\|){_SEGMENT}(?:[\r\n]++(?!MSH\||{_ENVELOPE}){_SEGMENT})*+"


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``messages`` and ``stray_segments`` arrays, both null if content is null.

    ``stray_segments`` holds segments that belong to neither a message nor a batch envelope.
    """
    text = strip_byte_order_mark(col("content").cast("string"))
    split_df = files_df.withColumn(
        "content",
        evaluate_once(regexp_extract_all(text, lit(f"{_MESSAGE}|{_SEGMENT}"), 0)),
    )
    column_exprs = {
        "messages": F.filter("content", lambda part: part.startswith("MSH|")),
        "stray_segments": F.filter(
            "content", lambda part: ~left(part, lit(4)).rlike(rf"MSH\||{_ENVELOPE}")
        ),
    }
    return split_df.withColumns(column_exprs).drop("content")


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return quarantine records for messages without a valid MSH header."""
    return to_quarantine_records(
        messages.filter(~hl7.has_header(col("payload"))), "message_id"
    )


def lab_results(messages: DataFrame) -> DataFrame:
    """Return one row per OBX segment in each ORU message, with its patient and preceding OBR order."""
    payload, obx = col("payload"), col("obx")

    def pair_obr_with_obx(order_group: Column) -> Column:
        obx_segments = regexp_extract_all(order_group, lit(r"[\r\n](OBX\|[^\r\n]*)"), 1)
        obr_segment = regexp_extract(order_group, r"\AOBR\|[^\r\n]*", 0)
        return arrays_zip(
            array_repeat(obr_segment, size(obx_segments)).alias("obr"),
            obx_segments.alias("obx"),
        )

    obr_obx_pairs = flatten(
        transform(split(payload, r"[\r\n](?=OBR\|)"), pair_obr_with_obx)
    )
    abnormal_flag = coalesce(hl7.value(obx, 8), lit(NORMAL_FLAG))
    interpretation = when(abnormal_flag == NORMAL_FLAG, "Normal").otherwise("Abnormal")
    return (
        _with_segment_fields(
            _filter_by_message_type(messages, "ORU"),
            pid=hl7.get_first_segment(payload, "PID"),
        )
        .withColumn("emp_id", hl7.value(col("pid"), 3))
        .select(
            "message_id",
            "received_ts",
            "emp_id",
            posexplode(obr_obx_pairs).alias("index", "pair"),
        )
        .transform(_with_segment_fields, obr=col("pair.obr"), obx=col("pair.obx"))
        .select(
            "message_id",
            "received_ts",
            (col("index") + 1).alias("obx_no"),
            hl7.value(obx, 21).alias("result_id"),
            hl7.value(col("obr"), 2).alias("test_id"),
            "emp_id",
            hl7.value(col("obr"), 4, component=2).alias("test_name"),
            hl7.value(obx, 3).alias("loinc_code"),
            hl7.parse_utc_timestamp(hl7.value(obx, 14)).alias("result_date"),
            when(hl7.value(obx, 11).isin(*FINAL_STATUS_CODES), interpretation)
            .otherwise("Pending")
            .alias("result_status"),
            hl7.value(obx, 5).alias("result_value"),
            hl7.value(obx, 6).alias("units"),
        )
    )


def movements(messages: DataFrame) -> DataFrame:
    """Return one row per ADT (admission, discharge, transfer) message."""
    segments = {
        name: hl7.get_first_segment(col("payload"), name)
        for name in ("MSH", "PID", "PV1")
    }
    header, patient, visit = map(col, segments)
    return _with_segment_fields(
        _filter_by_message_type(messages, "ADT"), **segments
    ).select(
        "message_id",
        hl7.value(header, 10).alias("control_id"),
        hl7.value(header, 4).alias("facility"),
        hl7.value(header, 9, component=2).alias("event_code"),
        hl7.parse_utc_timestamp(hl7.value(header, 7)).alias("event_ts"),
        hl7.value(patient, 3).alias("emp_id"),
        hl7.value(visit, 2).alias("patient_class"),
        hl7.value(visit, 3).alias("ward"),
        hl7.value(visit, 19).alias("visit_id"),
        hl7.parse_utc_timestamp(hl7.value(visit, 44)).alias("admit_ts"),
        hl7.parse_utc_timestamp(hl7.value(visit, 45)).alias("discharge_ts"),
    )


def _with_segment_fields(rows: DataFrame, **segments: Column) -> DataFrame:
    """Add a column of parsed fields for each named segment, splitting each segment only once."""
    for name, segment in segments.items():
        rows = rows.withColumn(name, segment).withColumn(
            name, evaluate_once(hl7.fields(col(name)))
        )
    return rows


def _filter_by_message_type(messages: DataFrame, message_type: str) -> DataFrame:
    return ensure_min_parallelism(
        messages.filter(hl7.is_message_type(col("payload"), message_type)), "message_id"
    )
