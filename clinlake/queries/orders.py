"""Gold tables and reports on test orders."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from clinlake.contracts import FACT, SUMMARY
from clinlake.functions.dates import all_dates_on_or_before
from clinlake.marts import estimates, orders
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.plans.refresh import IncrementalFact
from clinlake.queries.dataset import DEMO, EMPLOYEES, RESULTS, TESTS, Dataset, Settings
from clinlake.sinks.catalog import register_table
from clinlake.sinks.lake import GOLD
from clinlake.sinks.tables import TARGET_FILE_BYTES

STATE_AND_TEST_REPORT_SQL = """
    SELECT statecode,
           test_name,
           count(DISTINCT test_id) AS tests,
           count(result_id) AS results,
           sum(is_abnormal) AS abnormal_results,
           avg(tat_days) AS avg_tat_days
    FROM IDENTIFIER(:fact)
    WHERE order_dt BETWEEN :first_day AND :last_day
    GROUP BY statecode, test_name
"""


def fact_test_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write the test order fact table with results, location, turnaround time, flags and follow-up priority."""
    dataset = Dataset(spark, data_dir, settings)
    layout = _get_day_layout(dataset)
    return dataset.publish(
        _fact(dataset, layout),
        GOLD,
        FACT,
        *dataset.contracts.gold_partitions(FACT),
        gathered=bool(layout),
    )


def daily_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write KPIs by order date and state: tests, completions, mean turnaround time and abnormal results."""
    dataset = Dataset(spark, data_dir, settings)
    summary = orders.daily_summary_from_silver(
        dataset.current(TESTS, "emp_id", "order_date", "status"),
        dataset.current(RESULTS, "test_id", "result_date", "result_status"),
        dataset.current(EMPLOYEES, "statecode"),
        settings.run_date,
        dataset.hot_keys(TESTS, "emp_id"),
    )
    return dataset.publish(
        summary, GOLD, SUMMARY, *dataset.contracts.gold_partitions(SUMMARY)
    )


def daily_summary_by_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compute daily KPIs, counting each test once using its latest result so that no rate exceeds 1."""
    dataset = Dataset(spark, data_dir, settings)
    employee_states = dataset.current(EMPLOYEES, "statecode")
    hot_keys = dataset.hot_keys(TESTS, "emp_id")
    fact = orders.with_employee(
        fact_latest_result(spark, data_dir, settings), employee_states, hot_keys
    )
    return orders.daily_summary_by_order(fact, settings.run_date)


def gold_sql(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    first_day: dt.date = dt.date(2025, 3, 1),
    last_day: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Write and register the fact table, then query an order date range in SQL with partition pruning."""
    dataset = Dataset(spark, data_dir, settings)
    partition_columns = dataset.contracts.gold_partitions(FACT)
    layout = _get_day_layout(dataset)
    options = {
        "partition_by": partition_columns,
        "max_files": settings.max_files,
        "gathered": bool(layout),
    }
    path = dataset.lake.write(_fact(dataset, layout), GOLD, FACT, **options)
    # One session can serve several lakes, so add a path hash to avoid table name collisions.
    table_name = f"{FACT}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    register_table(spark, table_name, path, partition_columns)
    return spark.sql(
        STATE_AND_TEST_REPORT_SQL,
        {"fact": table_name, "first_day": first_day, "last_day": last_day},
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, days_back: int = 7
) -> DataFrame:
    """Rebuild the fact table as of ``days_back`` days ago, refresh it to the run date and return the changes."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.table(TESTS)
    results = dataset.table(RESULTS)
    cutoff_date = settings.run_date - dt.timedelta(days=days_back)
    ingested_by_cutoff = all_dates_on_or_before([INGEST_TS_COLUMN], cutoff_date)
    fact = IncrementalFact(
        dataset.lake.path(GOLD, "fact_order_status"), dataset.contracts
    )
    fact.rebuild(
        tests.filter(ingested_by_cutoff),
        results.filter(ingested_by_cutoff),
        cutoff_date,
    )
    return fact.refresh(tests, results, settings.run_date)


def fact_latest_result(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Build a fact table with exactly one row per test, using its latest result."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.current(TESTS, "emp_id", "order_date", "status")
    results = dataset.current(RESULTS, "test_id", "result_date", "result_status")
    return orders.latest_result_fact(
        tests, results, settings.run_date, dataset.contracts.overdue_days
    )


def followup_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, length: int = 20
) -> DataFrame:
    """Return each supervisor's highest-priority tests: abnormal results, then overdue orders, oldest first."""
    dataset = Dataset(spark, data_dir, settings)
    return orders.followup_worklist(
        dataset.current(TESTS, "emp_id", "order_date", "status"),
        dataset.current(RESULTS, "test_id", "result_status"),
        dataset.current(EMPLOYEES, "supervisor"),
        settings.run_date,
        dataset.contracts.overdue_days,
        length,
        dataset.hot_keys(TESTS, "emp_id"),
    )


def provider_turnaround(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compute exact turnaround percentiles and the fraction within seven days, by provider and month."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.current(TESTS, "provider_name", "order_date")
    results = dataset.current(RESULTS, "test_id", "result_date")
    return orders.provider_turnaround(tests, results)


def kpi_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Roll up KPIs by month, state and city, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir, settings)
    return orders.kpi_rollup(
        dataset.current(TESTS, "emp_id", "order_date", "status"),
        dataset.current(RESULTS, "test_id", "result_status"),
        dataset.current(EMPLOYEES, "statecode", "city"),
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Count tests awaiting a result per provider for each day of the year to date."""
    dataset = Dataset(spark, data_dir, settings)
    return orders.open_order_backlog(
        dataset.current(TESTS, "provider_name", "order_date", "status"),
        dataset.current(RESULTS, "test_id", "result_date"),
        settings.run_date.replace(month=1, day=1),
        settings.run_date,
        dataset.contracts.overdue_days,
    )


def approx_tested_employees(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write sketches of tested employees by provider and month, then estimate distinct counts at each rollup level."""
    dataset = Dataset(spark, data_dir, settings)
    sketches = estimates.build_tested_employee_sketches(
        dataset.table(TESTS).filter(
            all_dates_on_or_before(["order_date"], settings.run_date)
        )
    )
    return estimates.estimate_tested_employees(
        dataset.publish(sketches, GOLD, "tested_employee_sketches")
    )


def approx_turnaround_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Estimate the median and tail quantiles of turnaround hours by test type."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.current(TESTS, "test_name", "order_date")
    results = dataset.current(RESULTS, "test_id", "result_date")
    return estimates.turnaround_quantiles(
        tests, results, dataset.hot_keys(RESULTS, "test_id")
    )


def _get_day_layout(dataset: Dataset) -> orders.DayPartitioner | None:
    use_day_layout = orders.DayPartitioner.suits(
        dataset.contracts.gold_partitions(FACT), dataset.settings.max_files
    )
    return (
        orders.DayPartitioner.of(
            dataset.table(TESTS), dataset.table(RESULTS), TARGET_FILE_BYTES
        )
        if use_day_layout
        else None
    )


def _fact(dataset: Dataset, layout: orders.DayPartitioner | None) -> DataFrame:
    return orders.order_fact(
        dataset.current(TESTS),
        dataset.current(RESULTS, "test_id", *orders.RESULT_COLUMNS[1:]),
        dataset.current(EMPLOYEES, *orders.EMPLOYEE_COLUMNS),
        dataset.run.date,
        dataset.contracts.overdue_days,
        hot_tests=dataset.hot_keys(RESULTS, "test_id"),
        hot_employees=None if layout else dataset.hot_keys(TESTS, "emp_id"),
        layout=layout,
    )
