"""Shared columns and helpers for the message and document feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clinlake.operators.quality import CORRUPT_RECORD, REASON_COLUMN

# Lab result columns common to all source feeds and tables.
RESULT_COLUMNS = [
    "result_id",
    "test_id",
    "emp_id",
    "test_name",
    "loinc_code",
    "result_date",
    "result_status",
    "result_value",
    "units",
]


def to_quarantine_records(malformed_df: DataFrame, id_column: str) -> DataFrame:
    """Build quarantine records that reference malformed input by ID. Payloads are omitted as they may contain PHI."""
    return malformed_df.select(
        id_column, "received_ts", lit(CORRUPT_RECORD).alias(REASON_COLUMN)
    )
