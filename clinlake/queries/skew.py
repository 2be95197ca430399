"""Hot key detection, and joins and aggregations on skewed data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clinlake.marts.orders import EMPLOYEE_COLUMNS
from clinlake.operators.skew import count_and_sum, approx_frequent_values, salted_join
from clinlake.queries.dataset import (
    CLAIMS,
    DEMO,
    EMPLOYEES,
    RESULTS,
    TESTS,
    Dataset,
    Settings,
)

JOIN_KEYS = (
    (RESULTS, "emp_id"),
    (RESULTS, "test_id"),
    (TESTS, "emp_id"),
    (TESTS, "provider_name"),
    (CLAIMS, "provider_id"),
)


def skewed_aggregation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    key: str = "provider_name",
    metric: str = "amount",
) -> DataFrame:
    """Compute the count and sum of a test order metric, grouped by a skewed key."""
    return count_and_sum(Dataset(spark, data_dir, settings).table(TESTS), [key], metric)


def salted_aggregation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, buckets: int = 16
) -> DataFrame:
    """Compute the count and exact sum of billed amounts per provider, pre-aggregating by salt bucket."""
    return count_and_sum(
        Dataset(spark, data_dir, settings).table(CLAIMS),
        ["provider_id"],
        "billed_amount",
        buckets,
    )


def skewed_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Enrich every lab result with employee location and supervisor, salting the join to handle a hot ``emp_id``."""
    dataset = Dataset(spark, data_dir, settings)
    results = dataset.table(RESULTS).select(
        "result_id", "test_id", "emp_id", "result_date"
    )
    employees = dataset.current(EMPLOYEES, *EMPLOYEE_COLUMNS).withColumn(
        "found", lit(True)
    )
    is_matched = col("found").isNotNull().alias("is_matched")
    return salted_join(results, employees, ["emp_id"]).select(
        *results.columns, is_matched, *EMPLOYEE_COLUMNS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, share: float = 0.01
) -> DataFrame:
    """Find hot join keys in the large tables using approximate frequency counts.

    Includes every value with a row fraction of at least ``share``, and none below ``share / 2``.
    """
    dataset = Dataset(spark, data_dir, settings)

    def find_frequent_values(table: str, column: str) -> DataFrame:
        return approx_frequent_values(
            dataset.table(table).dropna(subset=[column]), col(column), 0.75 * share
        ).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col("value").cast("string").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )

    return reduce(
        DataFrame.union,
        [find_frequent_values(table, column) for table, column in JOIN_KEYS],
    )
