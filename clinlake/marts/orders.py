"""The test order fact table and reports on orders and their results.

``tests``, ``results`` and ``employees`` are silver tables with one row per id. ``hot_tests`` are the skewed
``test_id`` values in results and ``hot_employees`` the skewed ``emp_id`` values in tests; if omitted,
they are detected automatically.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from clinlake.contracts import MAX_TURNAROUND_DAYS, OVERDUE_DAYS
from clinlake.functions import clinical
from clinlake.functions.dates import calendar_date, month
from clinlake.operators.dedup import top_n_per_key
from clinlake.operators.quality import ValidationResult, Validator
from clinlake.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from clinlake.session import shuffle_partitions

RESULT_COLUMNS = ["result_id", "result_date", "result_status", "result_value", "units"]
EMPLOYEE_COLUMNS = ["statecode", "city", "supervisor"]
TAT_OUT_OF_RANGE = "TAT_OUT_OF_RANGE"
PATIENT_MISMATCH = "PATIENT_MISMATCH"

_TASK = "_task"
# Number of test and result rows a task can sort in memory, and the approximate size of each in the stored fact table.
_ROWS_PER_TASK = 500_000
_STORED_ROW_BYTES = 32
# Rows to sample per full output file when estimating the size of each date partition.
_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class DayPartitioner:
    """Assigns each order date to one of ``tasks`` partitions, salting ``crowded`` dates that exceed one file."""

    tasks: int
    crowded: HotKeys = NO_HOT_KEYS

    @staticmethod
    def suits(partition_by: Sequence[str], max_files: int | None) -> bool:
        """Return whether these write options call for pre-partitioning the fact table by order date."""
        return list(partition_by) == ["order_dt"] and not max_files

    @classmethod
    def of(
        cls, tests: DataFrame, results: DataFrame, file_bytes: int
    ) -> DayPartitioner:
        """Build a partitioner from counts and a sample. If the inputs are expensive, pass their stored source tables."""
        total_rows = tests.count() + results.count()
        rows_per_file = math.ceil(file_bytes / _STORED_ROW_BYTES)
        num_tasks = max(
            tests.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_rows / min(rows_per_file, _ROWS_PER_TASK)),
        )
        if total_rows <= rows_per_file:
            return cls(num_tasks)
        fraction = min(_SAMPLES_PER_TASK / rows_per_file, 1.0)
        sample = (
            tests.select("test_id")
            .union(results.select("test_id"))
            .sample(fraction, seed=0)
        )
        day_hashes = tests.select(
            "test_id", xxhash64(calendar_date("order_date")).alias("day")
        )
        sample_counts = day_hashes.join(
            sample.groupBy("test_id").count(), "test_id"
        ).distinct()
        files_per_day = sample_counts.groupBy("day").agg(
            ceil(F.sum("count") / (fraction * rows_per_file)).alias("files")
        )
        return cls(
            num_tasks, HotKeys(dict(files_per_day.filter("files > 1").collect()))
        )

    def task(self) -> Column:
        """Return a test's partition id. Dates are assigned round-robin, which balances better than hashing."""
        order_day = calendar_date("order_date")
        salt = pmod(xxhash64("test_id"), self.crowded.pieces([order_day]))
        salted_day = coalesce(unix_date(order_day), lit(0)) + F.hash(salt).cast("long")
        return pmod(salted_day, self.tasks).cast("int")


def with_results(
    tests: DataFrame, results: DataFrame, hot_tests: HotKeys | None = None
) -> DataFrame:
    """Left join tests to results: one row per result, or one row with null result columns if there are none."""
    result_columns = [column for column in RESULT_COLUMNS if column in results.columns]
    result_details = results.select("test_id", *result_columns)
    joined = salted_join(
        result_details,
        tests,
        ["test_id"],
        "right",
        hot=hot_tests,
        spread_by=result_columns[:1],
    )
    return joined.select(*tests.columns, *result_columns)


def with_employee(
    df: DataFrame, employees: DataFrame, hot_employees: HotKeys | None = None
) -> DataFrame:
    """Add the employee's location and supervisor to each row, or nulls if the employee is unmatched."""
    employee_columns = [
        column for column in EMPLOYEE_COLUMNS if column in employees.columns
    ]
    employee_details = employees.select("emp_id", *employee_columns)
    return salted_join(
        df, employee_details, ["emp_id"], hot=hot_employees, spread_by=df.columns[:1]
    )


def with_measures(
    df: DataFrame, run_date: dt.date, overdue_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Add calendar dates, turnaround time, 0/1 flags and follow-up priority to tests joined with results."""
    is_abnormal = clinical.is_abnormal()
    is_overdue = clinical.is_overdue(run_date, overdue_days)
    return df.withColumns(
        {
            "order_dt": calendar_date("order_date"),
            "result_dt": calendar_date("result_date"),
            "tat_days": clinical.turnaround_days().cast("double"),
            "is_abnormal": is_abnormal.cast("int"),
            "is_overdue": is_overdue.cast("int"),
            "followup_priority": clinical.followup_priority(is_abnormal, is_overdue),
        }
    )


def order_fact(
    tests: DataFrame,
    results: DataFrame,
    employees: DataFrame,
    run_date: dt.date,
    overdue_days: int = OVERDUE_DAYS,
    *,
    hot_tests: HotKeys | None = None,
    hot_employees: HotKeys | None = None,
    layout: DayPartitioner | None = None,
) -> DataFrame:
    """Build the gold fact table: one row per test and result, with employee attributes and derived measures.

    With a ``layout``, the same rows are partitioned by ``order_dt`` and can be written without another shuffle.
    """
    if layout:
        joined = _join_partitioned_by_day(tests, results, employees, layout, hot_tests)
    else:
        hot_employees = (
            find_hot_keys(tests, ["emp_id"]) if hot_employees is None else hot_employees
        )
        # Join results last: a later join on emp_id would shuffle a hot test's rows back into one partition.
        joined = with_results(
            with_employee(tests, employees, hot_employees), results, hot_tests
        )
    employee_columns = [
        column for column in EMPLOYEE_COLUMNS if column in employees.columns
    ]
    other_columns = [
        column for column in joined.columns if column not in employee_columns
    ]
    return with_measures(
        joined.select(*other_columns, *employee_columns), run_date, overdue_days
    )


def _join_partitioned_by_day(
    tests: DataFrame,
    results: DataFrame,
    employees: DataFrame,
    layout: DayPartitioner,
    hot_tests: HotKeys | None,
) -> DataFrame:
    """Co-partition and join employees and results with tests, shuffling tests once and avoiding a post-join shuffle."""
    results = results.filter(col("test_id").isNotNull())
    hot_keys = find_hot_keys(results, ["test_id"]) if hot_tests is None else hot_tests
    if hot_keys:
        # A hot test has too many results for one task, so use a salted join and rebalance by date afterwards.
        hot_results, other_results = hot_keys.split(results, ["test_id"])
        is_hot = hot_keys.contains(
            [col("test_id").try_cast(results.schema["test_id"].dataType)]
        )
        hot_joined = with_results(
            with_employee(tests.filter(is_hot), employees, NO_HOT_KEYS),
            hot_results,
            hot_keys,
        )
        rebalanced = (
            hot_joined.withColumn("_day", calendar_date("order_date"))
            .hint("rebalance", "_day")
            .drop("_day")
        )
        return _join_partitioned_by_day(
            tests.filter(~is_hot), other_results, employees, layout, NO_HOT_KEYS
        ).unionByName(rebalanced)

    task_tests = tests.withColumn(_TASK, layout.task())
    # Each employee is looked up once per partition, so this join has no hot keys.
    task_employees = with_employee(
        task_tests.select("emp_id", _TASK).distinct(), employees, NO_HOT_KEYS
    )
    task_results = with_results(
        task_tests.select("test_id", _TASK).repartition("test_id").distinct(),
        results,
        NO_HOT_KEYS,
    )
    task_tests, task_employees, task_results = (
        df.repartitionById(layout.tasks, _TASK)
        for df in (task_tests, task_employees, task_results)
    )
    joined = task_tests.join(task_employees, [_TASK, "emp_id"], "left").join(
        task_results, [_TASK, "test_id"], "left"
    )
    return joined.select(
        *dict.fromkeys(["emp_id", *tests.columns, *joined.columns])
    ).drop(_TASK)


def with_result_summary(
    tests: DataFrame, results: DataFrame, /, **aggregations: Column
) -> DataFrame:
    """Add per-test result aggregates, null for tests without results. Pre-aggregating makes the join one-to-one."""
    per_test = results.groupBy("test_id").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return tests.join(per_test, "test_id", "left")


def with_first_result(tests: DataFrame, results: DataFrame) -> DataFrame:
    """Add the ``result_date`` of each test's earliest result."""
    return with_result_summary(tests, results, result_date=F.min("result_date"))


def latest_result_fact(
    tests: DataFrame,
    results: DataFrame,
    run_date: dt.date,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Build the fact table at one row per test, with its ``result_count`` and the measures of its latest result."""
    latest = F.max(struct("result_date", "result_id", "result_status"))
    summarised = with_result_summary(
        tests, results, result_count=F.count("*"), latest=latest
    )
    flattened = summarised.fillna({"result_count": 0}).select(
        *tests.columns,
        "result_count",
        "latest.result_id",
        "latest.result_date",
        "latest.result_status",
    )
    return with_measures(flattened, run_date, overdue_days).drop(
        "order_dt", "result_dt"
    )


def daily_summary(fact: DataFrame, run_date: dt.date) -> DataFrame:
    """Compute KPIs per order date and state from :func:`order_fact`.

    ``completed_tests`` counts fact rows while ``total_tests`` counts tests, so the completion rate can exceed 1
    when tests have multiple results. Use :func:`daily_summary_by_order` for a true proportion.
    """
    per_test = fact.groupBy("test_id", "order_dt", "statecode").agg(
        count_if(clinical.is_completed()).alias("completed"),
        F.count("tat_days").alias("results"),
        F.sum(col("tat_days").cast("long")).alias("days"),
        F.sum("is_abnormal").alias("abnormal"),
    )
    return _aggregate_daily_tests(per_test, run_date)


def daily_summary_from_silver(
    tests: DataFrame,
    results: DataFrame,
    employees: DataFrame,
    run_date: dt.date,
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Compute the same output as :func:`daily_summary` without building the fact table first."""
    order_epoch_day = unix_date(calendar_date("order_date"))
    result_count = coalesce("results", lit(0))
    per_test = with_result_summary(
        tests,
        results,
        results=F.count("*"),
        result_days=F.sum(unix_date(calendar_date("result_date"))),
        abnormal=count_if(clinical.is_abnormal()),
    ).select(
        "test_id",
        "emp_id",
        calendar_date("order_date").alias("order_dt"),
        when(clinical.is_completed(), coalesce("results", lit(1)))
        .otherwise(0)
        .alias("completed"),
        result_count.alias("results"),
        (col("result_days") - result_count * order_epoch_day).alias("days"),
        coalesce("abnormal", lit(0)).alias("abnormal"),
    )
    return _aggregate_daily_tests(
        with_employee(per_test, employees, hot_employees), run_date
    )


def daily_summary_by_order(latest: DataFrame, run_date: dt.date) -> DataFrame:
    """Compute the daily KPIs from :func:`latest_result_fact` rows that include each test's ``statecode``."""
    per_test = latest.select(
        calendar_date("order_date").alias("order_dt"),
        "statecode",
        clinical.is_completed().cast("int").alias("completed"),
        col("tat_days").isNotNull().cast("int").alias("results"),
        col("tat_days").cast("long").alias("days"),
        col("is_abnormal").alias("abnormal"),
    )
    return _aggregate_daily_tests(per_test, run_date)


def _aggregate_daily_tests(per_test: DataFrame, run_date: dt.date) -> DataFrame:
    return per_test.groupBy(col("order_dt").alias("report_date"), "statecode").agg(
        F.count("*").alias("total_tests"),
        F.sum("completed").alias("completed_tests"),
        clinical.rounded_ratio(F.sum("days"), F.sum("results"), 2).alias(
            "avg_tat_days"
        ),
        F.sum("abnormal").alias("abnormal_results"),
        clinical.rounded_ratio(F.sum("completed"), F.count("*"), 4).alias(
            "completion_rate"
        ),
        lit(run_date).alias("processed_date"),
    )


def check_turnaround(
    tests: DataFrame,
    results: DataFrame,
    max_days: int = MAX_TURNAROUND_DAYS,
    hot_tests: HotKeys | None = None,
) -> ValidationResult:
    """Join results to their tests and reject those dated before the order or more than ``max_days`` after it."""
    result_dates = results.select("result_id", "test_id", "result_date")
    joined = salted_join(
        result_dates,
        tests.select("test_id", "order_date"),
        ["test_id"],
        "inner",
        hot=hot_tests,
    ).select(
        "result_id",
        "test_id",
        "order_date",
        "result_date",
        clinical.turnaround_days().cast("double").alias("tat_days"),
    )
    return (
        Validator(joined)
        .rule(TAT_OUT_OF_RANGE, ~col("tat_days").between(0, max_days))
        .check()
    )


def check_patient_match(
    tests: DataFrame, results: DataFrame, hot_tests: HotKeys | None = None
) -> ValidationResult:
    """Join results to their tests and reject those whose ``emp_id`` differs from the order's.

    The fact table attributes every result to the order's employee, so a mismatch may be in the wrong patient's record.
    """
    result_patients = results.select(
        "result_id", "test_id", col("emp_id").alias("result_emp_id")
    )
    order_patients = tests.select("test_id", col("emp_id").alias("order_emp_id"))
    joined = salted_join(
        result_patients, order_patients, ["test_id"], "inner", hot=hot_tests
    )
    return (
        Validator(joined)
        .rule(PATIENT_MISMATCH, col("result_emp_id") != col("order_emp_id"))
        .check()
    )


def followup_worklist(
    tests: DataFrame,
    results: DataFrame,
    employees: DataFrame,
    run_date: dt.date,
    overdue_days: int = OVERDUE_DAYS,
    length: int = 20,
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Return each supervisor's most urgent tests: abnormal before overdue, then oldest first."""
    flagged = with_result_summary(
        tests, results.filter(clinical.is_abnormal()), abnormal=F.count("*") > 0
    )
    priority = clinical.followup_priority(
        col("abnormal"), clinical.is_overdue(run_date, overdue_days)
    )
    followups = flagged.select(
        "test_id", "emp_id", "order_date", priority.alias("followup_priority")
    )
    followups = with_employee(
        followups.filter(col("followup_priority") != "Low"), employees, hot_employees
    )

    # Count and take the top N per salt bucket first, so a skewed supervisor sends only those rows to a single task.
    order_by = [col("followup_priority") != "High", "order_date", "test_id"]
    salted_keys = ["supervisor", "piece"]
    followups = followups.withColumn(
        "piece",
        pmod(xxhash64("test_id"), lit(shuffle_partitions(followups.sparkSession))),
    )
    counted = followups.withColumn(
        "piece_size", F.count("*").over(Window.partitionBy(*salted_keys))
    )
    list_size = F.sum(when(col("place") == 1, col("piece_size"))).over(
        Window.partitionBy("supervisor")
    )
    top_per_bucket = top_n_per_key(
        counted, salted_keys, order_by, length, "place"
    ).withColumn("list_size", list_size)
    return top_n_per_key(
        top_per_bucket, ["supervisor"], order_by, length, "list_position"
    ).select(
        "supervisor",
        "list_position",
        "test_id",
        "emp_id",
        "order_date",
        "followup_priority",
        "list_size",
    )


def provider_turnaround(
    tests: DataFrame, results: DataFrame, target_days: int = 7
) -> DataFrame:
    """Compute exact percentiles of days to first result, per provider and order month.

    Percentiles come from a histogram of whole days, whose size is bounded by the date range.
    """
    days, count = col("days"), col("count")
    turnaround = clinical.turnaround_days()
    group_keys = ["provider_name", "order_month"]
    histogram = (
        with_first_result(tests, results)
        .withColumns(
            {
                "order_month": month("order_date"),
                "days": when(turnaround >= 0, turnaround),
            }
        )
        .groupBy(*group_keys, days)
        .count()
        .withColumn("measured", when(days.isNotNull(), count).otherwise(0))
        .withColumn(
            "so_far",
            F.sum("measured").over(Window.partitionBy(*group_keys).orderBy(days)),
        )
        .withColumn("in_all", F.sum("measured").over(Window.partitionBy(*group_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("in_all"), days))

    on_time_count = F.sum(when(days <= target_days, count).otherwise(0))
    return histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("tests"),
        F.sum("measured").alias("measured_tests"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        try_divide(on_time_count, F.sum("measured")).alias(
            f"within_{target_days}_days"
        ),
    )


def kpi_rollup(tests: DataFrame, results: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute KPIs by month, state and city, with subtotals; ``rollup_level`` counts the columns rolled up.

    Tests are pre-aggregated to one row per employee and month. Each employee has one location, so distinct
    employee counts are additive within a month. The grand total counts each employee in their first month only.
    """
    flagged = with_result_summary(
        tests, results.filter(clinical.is_abnormal()), abnormal=F.count("*") > 0
    )
    monthly = flagged.groupBy("emp_id", month("order_date").alias("order_month")).agg(
        F.count("*").alias("ordered"),
        count_if(clinical.is_completed()).alias("completed"),
        count_if("abnormal").alias("abnormal"),
    )
    is_first_month = col("order_month") == F.min("order_month").over(
        Window.partitionBy("emp_id")
    )
    monthly_with_location = monthly.withColumn(
        "newcomer", when(is_first_month, col("emp_id"))
    ).join(employees.select("emp_id", "statecode", "city"), "emp_id", "left")
    level = bit_count(grouping_id())
    totals = monthly_with_location.rollup("order_month", "statecode", "city").agg(
        level.alias("rollup_level"),
        F.sum("ordered").alias("tests"),
        when(level == 3, F.count("newcomer"))
        .otherwise(F.count("emp_id"))
        .alias("employees"),
        F.sum("completed").alias("completed_tests"),
        F.sum("abnormal").alias("abnormal_tests"),
        (F.sum("completed") / F.sum("ordered")).alias("completion_rate"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def open_order_backlog(
    tests: DataFrame,
    results: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Count the tests awaiting a first result, and how many of them are overdue, per provider and day.

    Each test emits three delta events (opened, overdue, closed) regardless of how long it stays open.
    Running sums of the deltas per provider then give the daily backlog.
    """
    period_end_exclusive = lit(last_day + dt.timedelta(days=1))
    open_date = greatest(calendar_date("order_date"), lit(first_day))
    close_date = least(calendar_date("result_date"), period_end_exclusive)
    overdue_date = least(
        greatest(date_add(calendar_date("order_date"), overdue_days + 1), open_date),
        close_date,
    )

    def build_event(event_date: Column, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            event_date.alias("since"),
            lit(open_delta).alias("opened"),
            lit(overdue_delta).alias("overdue"),
        )

    events = array(
        build_event(open_date, 1, 0),
        build_event(overdue_date, 0, 1),
        build_event(close_date, -1, -1),
    )
    non_cancelled_tests = with_first_result(
        tests.filter(~col("status").eqNullSafe(clinical.CANCELLED)), results
    )
    provider_window = Window.partitionBy("provider_name").orderBy("since")
    backlog_intervals = (
        non_cancelled_tests.filter(open_date < close_date)
        .select("provider_name", inline(events))
        .groupBy("provider_name", "since")
        .agg(
            F.sum(F.sum("opened")).over(provider_window).alias("open_tests"),
            F.sum(F.sum("overdue")).over(provider_window).alias("overdue_tests"),
            date_sub(lead("since").over(provider_window), 1).alias("until"),
        )
    )
    report_date = explode(sequence(unix_date("since"), unix_date("until")))
    return (
        backlog_intervals.filter(col("open_tests") > 0)
        .select(
            "provider_name",
            report_date.alias("report_date"),
            "open_tests",
            "overdue_tests",
        )
        .withColumn("report_date", date_from_unix_date("report_date"))
    )
