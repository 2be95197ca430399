"""Streaming jobs that process all available source data and then stop.

With a fixed ``lake_path``, subsequent calls resume from the checkpoint and read only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.marts.workforce import TRACKED_COLUMNS
from clinlake.queries.dataset import DEMO, EMPLOYEES, RESULTS, TESTS, Dataset, Settings
from clinlake.sources.landing import FileArrivalStream, ObjectTable
from clinlake.streaming import matching, orders, results, silver


def stream_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Ingest newly landed test order files, apply the silver rules and return the silver table."""
    dataset = Dataset(spark, data_dir, settings)
    file_stream = FileArrivalStream(dataset.stream("landing_files"), ObjectTable)
    return silver.ingest_files(
        file_stream,
        dataset.contracts[TESTS],
        dataset.run,
        _get_stream_path(dataset, "landed_tests"),
    ).catch_up()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Upsert employee changes into a masked table of current employee records."""
    dataset = Dataset(spark, data_dir, settings)
    columns = ["emp_id", "emp_name", *TRACKED_COLUMNS, "masked_ssn", "ssn_hash"]
    stream_path = _get_stream_path(dataset, "current_employees")
    return silver.upsert_latest_records(
        dataset.stream(EMPLOYEES),
        dataset.contracts[EMPLOYEES],
        columns,
        dataset.run,
        stream_path,
    ).catch_up()


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Maintain daily counts of distinct lab results and abnormal findings."""
    dataset = Dataset(spark, data_dir, settings)
    stream_path = _get_stream_path(dataset, "daily_result_counts")
    return results.aggregate_daily_counts(
        dataset.stream(RESULTS),
        dataset.contracts[RESULTS],
        settings.run_date,
        stream_path,
    ).catch_up()


def stream_order_result_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Join results to orders, regardless of which arrives first, to compute turnaround in real time."""
    dataset = Dataset(spark, data_dir, settings)
    return matching.match_results(
        dataset.stream(TESTS),
        dataset.stream(RESULTS),
        settings.run_date,
        _get_stream_path(dataset, "order_result_matches"),
        dataset.contracts.max_turnaround_days,
    ).catch_up()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Track overdue test orders, removing each one when it is completed or cancelled."""
    dataset = Dataset(spark, data_dir, settings)
    entity = dataset.contracts[TESTS]
    stream_path = _get_stream_path(dataset, "overdue_orders")
    job = orders.track_overdue_orders(
        dataset.stream(TESTS),
        entity,
        settings.run_date,
        stream_path,
        dataset.contracts.overdue_days,
    )
    return job.catch_up()


def stream_dq_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    threshold: float = 0.05,
) -> DataFrame:
    """Track 24-hour windows in which the rejection rate of incoming test orders exceeds ``threshold``."""
    dataset = Dataset(spark, data_dir, settings)
    stream_path = _get_stream_path(dataset, "quality_alerts")
    return orders.track_quality_alerts(
        dataset.stream(TESTS), dataset.contracts[TESTS], stream_path, threshold
    ).catch_up()


def stream_hl7_abnormal(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Emit one follow-up alert per abnormal finding in the HL7 feed."""
    dataset = Dataset(spark, data_dir, settings)
    return results.emit_abnormal_alerts(
        dataset.stream("hl7_messages"), _get_stream_path(dataset, "abnormal_alerts")
    ).catch_up()


def _get_stream_path(dataset: Dataset, name: str) -> str:
    return dataset.lake.path("streams", name)
