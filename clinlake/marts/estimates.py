"""Approximate reports that use mergeable sketches to avoid the large shuffles of exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from clinlake.functions.dates import hours_between, month
from clinlake.operators.skew import HotKeys, salted_join

# 2**14 registers: about 8 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_tested_employee_sketches(tests: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of tested employees per provider and order month."""
    sketch = hll_sketch_agg(xxhash64("emp_id"), DISTINCT_SKETCH_BITS)
    return (
        tests.dropna(subset=["emp_id"])
        .groupBy("provider_name", month("order_date").alias("order_month"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_tested_employees(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees per provider and month, per provider and overall."""
    return (
        sketches.rollup("provider_name", "order_month")
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
        )
        .select(
            "rollup_level", "provider_name", "order_month", "row_count", "employees"
        )
    )


def turnaround_quantiles(
    tests: DataFrame, results: DataFrame, hot_tests: HotKeys | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 hours from order to result per test name, excluding negative durations."""
    orders = tests.select("test_id", "test_name", "order_date")
    joined = salted_join(
        results.select("test_id", "result_date"),
        orders,
        ["test_id"],
        "inner",
        hot=hot_tests,
    )
    hours = percentile_approx(
        hours_between("order_date", "result_date"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        joined.filter(col("result_date") >= col("order_date"))
        .groupBy("test_name")
        .agg(
            count("*").alias("results"),
            *[hours[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
