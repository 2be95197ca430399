"""Conforming, validating and reporting on lab results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    unix_date,
    when,
)

from clinlake.functions import clinical
from clinlake.functions.dates import all_dates_on_or_before, calendar_date, days_between
from clinlake.functions.text import parse_finite_number, evaluate_once
from clinlake.operators.dedup import deduplicate_by_key
from clinlake.operators.ordered import with_window_measures, last_before
from clinlake.operators.skew import HotKeys
from clinlake.sources.feeds import RESULT_COLUMNS

# Feeds in ascending priority order. The table takes precedence over both.
FEEDS = ("CCDA", "HL7")
TABLE = "TABLE"
SERIES_KEYS = ["emp_id", "loinc_code"]


def conform_sources(
    table: DataFrame, hl7: DataFrame, ccda: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return one row per result, taking all fields from the highest-priority source.

    Within a feed, the most recently delivered record is used.
    """
    payload = struct(*RESULT_COLUMNS[1:]).alias("row")

    def prepare_feed(
        results: DataFrame, feed_name: str, id_column: str, position_column: str
    ) -> DataFrame:
        delivery_order = struct(
            "received_ts",
            col(id_column).alias("id"),
            col(position_column).alias("position"),
        )
        with_ids = results.dropna(subset=["result_id"]).withColumn(
            "result_date", evaluate_once(col("result_date"))
        )
        valid_results = with_ids.filter(
            all_dates_on_or_before(["result_date"], run_date)
        )
        priority = lit(FEEDS.index(feed_name)).alias("trust")
        return valid_results.select(
            "result_id", priority, delivery_order.alias("delivery"), payload
        )

    hl7_results = prepare_feed(hl7, "HL7", "message_id", "obx_no")
    ccda_results = prepare_feed(ccda, "CCDA", "document_id", "observation_no")
    feed_results = (
        hl7_results.union(ccda_results)
        .groupBy("result_id")
        .agg(
            F.max(struct("trust", "delivery", "row")).alias("best"),
            F.min("trust").alias("least_trust"),
        )
    )
    # Aggregate the feeds before joining so the large table keeps its existing partitioning.
    in_table = col("row").isNotNull()
    max_priority = col("best.trust")
    feed_count = coalesce(max_priority - col("least_trust") + 1, lit(0))
    return (
        table.select("result_id", payload)
        .join(feed_results, "result_id", "full")
        .withColumn("winner", coalesce("row", "best.row"))
        .select(
            "result_id",
            when(in_table, TABLE)
            .otherwise(get(lit(list(FEEDS)), max_priority))
            .alias("source_name"),
            (in_table.cast("int") + feed_count).alias("source_count"),
            "winner.*",
        )
    )


def reconcile_feed(hl7: DataFrame, results: DataFrame) -> DataFrame:
    """Compare the latest HL7 report of each result with its silver row, ignoring case and surrounding spaces."""
    columns = ["emp_id", "result_status", "result_value"]
    reports = hl7.dropna(subset=["result_id"]).select(
        "result_id", "received_ts", "message_id", "obx_no", *columns
    )
    feed = deduplicate_by_key(reports, ["result_id"]).select(
        "result_id", struct(*columns).alias("feed")
    )
    silver = results.select("result_id", struct(*columns).alias("silver"))

    def is_mismatch(column: str) -> Column:
        reported, stored = (
            lower(trim(coalesce(f"{side}.{column}", lit(""))))
            for side in ("feed", "silver")
        )
        return reported != stored

    match_status = (
        when(col("silver").isNull(), "MISSING")
        .when(is_mismatch("emp_id"), "PATIENT_DIFFERS")
        .when(is_mismatch("result_status"), "STATUS_DIFFERS")
        .when(is_mismatch("result_value"), "VALUE_DIFFERS")
        .otherwise("MATCH")
    )
    return feed.join(silver, "result_id", "left").select(
        "result_id",
        col("feed.result_value").alias("feed_value"),
        col("silver.result_value").alias("silver_value"),
        col("feed.result_status").alias("feed_status"),
        col("silver.result_status").alias("silver_status"),
        match_status.alias("verdict"),
    )


def standardize_units(results: DataFrame) -> DataFrame:
    """Add ``standard_value`` and ``standard_unit``, using null for unrecognized units or unparseable values."""
    converted = results.withColumn("_to", clinical.get_unit_conversion(col("units")))
    value = parse_finite_number(col("result_value")) * col("_to.factor")
    return converted.select(
        *results.columns,
        value.alias("standard_value"),
        col("_to.unit").alias("standard_unit"),
    )


def find_delta_check_failures(
    results: DataFrame,
    factor: float = 5,
    max_gap_days: int = 30,
    shared_accounts: Sequence[str] = (),
    hot_series: HotKeys | None = None,
) -> DataFrame:
    """Find results over ``factor`` times higher or lower than the patient's previous result for the same analyte.

    Such a change within ``max_gap_days`` suggests a specimen mix-up or an incorrect unit. Only positive values
    that convert to a standard unit are compared, and both results must have the same standard unit.
    ``is_shared_account`` flags ``emp_id`` values used by many people, where the previous result may belong
    to a different patient.
    """
    value = col("standard_value")
    previous_value = col("previous.standard_value")
    converted = (
        standardize_units(results)
        .dropna(subset=SERIES_KEYS)
        .withColumn("standard_value", evaluate_once(value))
    )
    readings = converted.filter(value > 0).select(
        "result_id", *SERIES_KEYS, "result_date", value, "standard_unit"
    )
    previous_result = last_before(
        struct("result_id", "result_date", "standard_value", "standard_unit")
    )
    is_recent = days_between("previous.result_date", "result_date") <= max_gap_days
    return (
        with_window_measures(
            readings,
            SERIES_KEYS,
            ["result_date", "result_id"],
            hot_series,
            previous=previous_result,
        )
        .filter(is_recent & (col("standard_unit") == col("previous.standard_unit")))
        .filter(greatest(value, previous_value) > factor * least(value, previous_value))
        .withColumns(
            {
                "previous_result_id": col("previous.result_id"),
                "previous_value": previous_value,
            }
        )
        .withColumn("is_shared_account", col("emp_id").isin(list(shared_accounts)))
        .drop("previous")
    )


def rolling_abnormal_rate(results: DataFrame, days: int = 7) -> DataFrame:
    """Count final and abnormal results per test and day, with rolling totals and the abnormal rate over ``days``."""
    daily_counts = (
        results.filter(clinical.is_final())
        .groupBy("test_name", calendar_date("result_date").alias("result_day"))
        .agg(
            count("*").alias("results"),
            count_if(clinical.is_abnormal()).alias("abnormal_results"),
        )
    )
    window = (
        Window.partitionBy("test_name")
        .orderBy(unix_date("result_day"))
        .rangeBetween(1 - days, 0)
    )
    total_col = f"results_{days}d"
    abnormal_col = f"abnormal_{days}d"
    sums = {
        total_col: F.sum("results").over(window),
        abnormal_col: F.sum("abnormal_results").over(window),
    }
    return daily_counts.withColumns(sums).withColumn(
        f"abnormal_rate_{days}d", col(abnormal_col) / col(total_col)
    )
