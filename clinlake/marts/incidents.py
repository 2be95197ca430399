"""Reports on workplace incidents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, trim

from clinlake.operators.skew import HotKeys
from clinlake.operators.temporal_joins import aggregate_following_events

SEVERE_LEVELS = ("high", "critical")
FOLLOWUP_WINDOW = dt.timedelta(days=7)


def compute_incident_rates(incidents: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute incidents per 1,000 employees by state and job. Incidents for unknown employees are ignored."""
    incident_counts = incidents.groupBy("emp_id").agg(
        count("*").alias("all"),
        count_if(lower(trim("severity_level")).isin(*SEVERE_LEVELS)).alias("severe"),
    )
    employee_incidents = employees.select("emp_id", "statecode", "primary_job").join(
        incident_counts, "emp_id", "left"
    )
    return (
        employee_incidents.fillna(0, ["all", "severe"])
        .groupBy("statecode", "primary_job")
        .agg(
            count("*").alias("employees"),
            F.sum("all").alias("incidents"),
            F.sum("severe").alias("severe_incidents"),
            count_if(col("all") > 0).alias("affected_employees"),
            (1000 * F.sum("all") / count("*")).alias("incidents_per_1000"),
        )
    )


def followup_tests(
    incidents: DataFrame,
    tests: DataFrame,
    window: dt.timedelta = FOLLOWUP_WINDOW,
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Count the tests ordered for the employee within ``window`` after each incident, and identify the earliest."""
    return aggregate_following_events(
        incidents.select("incident_id", "emp_id", "incident_date"),
        tests,
        "emp_id",
        window,
        anchor_id="incident_id",
        anchor_time="incident_date",
        event_id="test_id",
        event_time="order_date",
        hot=hot_employees,
    ).withColumnRenamed("event_count", "followup_tests")
