"""Single-scan data profiling. Metrics are counts and lengths, and never expose column values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from clinlake.functions.dates import calendar_date, days_between

MAX_PLACEHOLDER_DATE = dt.date(1970, 1, 1)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and, for strings, blank and space-padded counts and max length."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]

    def build_column_struct(name: str) -> Column:
        text = col(name) if name in string_cols else lit(None).cast("string")
        return struct(
            lit(name).alias("column_name"),
            isnull(name).alias("is_null"),
            text.alias("text"),
        )

    value = col("text")
    is_string = col("column_name").isin(string_cols)
    return (
        df.select(inline(array(*map(build_column_struct, columns))))
        .groupBy("column_name")
        .agg(
            count("*").alias("total_rows"),
            count_if("is_null").alias("null_values"),
            when(is_string, count_if(trim(value) == "")).alias("blank_values"),
            when(is_string, count_if(trim(value) != value)).alias("padded_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def profile_arrival_lag(
    df: DataFrame, event_time_col: str, arrival_time_col: str, late_after_days: int
) -> DataFrame:
    """Return late and future-dated row counts and the arrival lag in days, per ingestion date.

    ``p95_lag_days`` is the discrete 95th percentile of the lag. Dates on or before 1970-01-01 are placeholders for
    an unknown date; those rows are counted separately and have no lag.
    """
    is_placeholder = calendar_date(event_time_col) <= MAX_PLACEHOLDER_DATE
    lag = col("lag")
    with_lag = df.withColumn(
        "lag", when(~is_placeholder, days_between(event_time_col, arrival_time_col))
    )
    return with_lag.groupBy(
        calendar_date(arrival_time_col).alias("ingestion_date")
    ).agg(
        count("*").alias("total_rows"),
        count_if(lag > late_after_days).alias("late_rows"),
        count_if(lag < 0).alias("future_dated_rows"),
        count_if(is_placeholder).alias("placeholder_rows"),
        # The aggregation buffer holds one counter per distinct lag, so its size is bounded by the date range.
        expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag)")
        .cast("int")
        .alias("p95_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
