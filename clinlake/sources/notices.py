"""Validate file-arrival notifications against object metadata before reading any file."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from clinlake.operators.skew import find_hot_keys, salted_join

LANDING_BUCKET = "landing"
ALLOWED_EXTENSIONS = (".csv", ".parquet", ".json", ".hl7")
MIN_FILE_BYTES = 32
STATUS_ACCEPTED = 200


def validate_notifications(
    notifications_df: DataFrame,
    objects_df: DataFrame,
    bucket: str = LANDING_BUCKET,
    extensions: Sequence[str] = ALLOWED_EXTENSIONS,
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Return an HTTP-style ``status_code`` and a ``reason`` for each distinct notification.

    ``objects_df`` is the listing of ``bucket``. Notifications without a bucket name default to that bucket.
    """
    key = col("object_key")
    error = col("storage_error")
    size = col("size_bytes")
    deduplicated_df = notifications_df.select(
        "event_id", "bucket_name", "object_key"
    ).distinct()
    joined_df = salted_join(
        deduplicated_df,
        objects_df,
        ["object_key"],
        hot=find_hot_keys(notifications_df, ["object_key"]),
    )

    def build_status(
        code: int, reason: str | Column | None, file_size: Column | None = None
    ) -> Column:
        return struct(
            lit(code).alias("code"),
            lit(reason).alias("reason"),
            lit(file_size).alias("size"),
        )

    status = (
        when(key.isNull() | (key == ""), build_status(400, "the notice names no file"))
        .when(
            ~_has_allowed_extension(extensions),
            build_status(422, f"the extension is not one of {', '.join(extensions)}"),
        )
        .when(
            ~_matches_bucket(bucket) | size.isNull() | (error == "404"),
            build_status(404, "the file does not exist"),
        )
        .when(
            error.isNotNull(),
            build_status(500, concat(lit("the store answered "), error)),
        )
        .when(
            size < min_bytes,
            build_status(422, f"the file has fewer than {min_bytes} bytes", size),
        )
        .otherwise(build_status(STATUS_ACCEPTED, None, size))
    )
    is_valid = col("verdict.code") == STATUS_ACCEPTED
    return joined_df.withColumn("verdict", status).select(
        "event_id",
        "object_key",
        col("verdict.code").alias("status_code"),
        is_valid.alias("is_valid"),
        col("verdict.size").alias("file_size"),
        when(is_valid, col("last_modified")).alias("last_modified"),
        when(is_valid, coalesce("content_type", lit("unknown"))).alias("content_type"),
        "verdict.reason",
    )


def find_files_without_notification(
    notifications_df: DataFrame, objects_df: DataFrame, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Return ``object_key, size_bytes, last_modified`` for valid files in ``bucket`` that have no notification."""
    is_valid = col("storage_error").isNull() & (col("size_bytes") >= MIN_FILE_BYTES)
    valid_files_df = objects_df.filter(
        is_valid & _has_allowed_extension(ALLOWED_EXTENSIONS)
    )
    notified_keys_df = (
        notifications_df.filter(_matches_bucket(bucket)).select("object_key").distinct()
    )
    return valid_files_df.join(notified_keys_df, "object_key", "left_anti").select(
        "object_key", "size_bytes", "last_modified"
    )


def _matches_bucket(bucket: str) -> Column:
    return coalesce("bucket_name", lit("")).isin("", bucket)


def _has_allowed_extension(extensions: Sequence[str]) -> Column:
    # Leading dots are part of the file name, so "x/.csv" has no extension.
    return col("object_key").rlike(
        rf"(?i)[^/.][^/]*(?:{'|'.join(map(re.escape, extensions))})\z"
    )
