"""The employee dimension, and reports by employee and reporting hierarchy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    initcap,
    lit,
    lower,
    trim,
    upper,
    when,
)

from clinlake.contracts import OVERDUE_DAYS
from clinlake.functions import clinical, privacy
from clinlake.functions.text import normalize_spaces
from clinlake.operators.dedup import INGEST_TS_COLUMN, deduplicate_by_key
from clinlake.operators.hierarchy import resolve_hierarchy
from clinlake.operators.history import prepare_change_records
from clinlake.operators.quality import union_entities
from clinlake.operators.skew import HotKeys
from clinlake.operators.temporal_joins import as_of_join

# A change to any of these attributes creates a new version of the employee record.
TRACKED_COLUMNS = ["supervisor", "active", "city", "statecode", "primary_job"]


def employee_dimension(
    employees: DataFrame, salt: str, corporate_domains: Sequence[str]
) -> DataFrame:
    """Clean names and locations, mask PII and add a joinable SSN hash. Expects unmasked current employee rows."""
    ssn = col("ssn")
    email = col("email")
    state = trim("statecode")
    domain = privacy.email_domain(email)
    domain_category = when(domain.isin(list(corporate_domains)), "Corporate").when(
        domain.isNotNull(), "Webmail"
    )
    return employees.select(
        "emp_id",
        initcap(normalize_spaces(col("emp_name"))).alias("emp_name"),
        privacy.mask_ssn(ssn, malformed=None).alias("masked_ssn"),
        privacy.link_token(privacy.normalize_ssn(ssn), salt).alias("ssn_hash"),
        "supervisor",
        when(lower(trim("active")) == "active", "Active")
        .otherwise("Inactive")
        .alias("employment_status"),
        trim("city").alias("city"),
        when(state.rlike(r"\A[A-Za-z]{2}\z"), upper(state)).alias("statecode"),
        privacy.mask_email(email, malformed=None).alias("masked_email"),
        domain_category.alias("email_domain"),
    )


def with_employee_as_of_order(
    tests: DataFrame,
    employee_versions: DataFrame,
    attributes: Sequence[str],
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Add the employee attributes last ingested at or before the order, with their ``known_since`` timestamp."""
    changes = deduplicate_by_key(
        prepare_change_records(
            employee_versions, ["emp_id"], INGEST_TS_COLUMN, attributes
        ),
        ["emp_id", "valid_from"],
    )
    employee_history = changes.select(
        "emp_id", col("valid_from").alias("known_since"), *attributes
    )
    return as_of_join(
        tests,
        employee_history,
        "emp_id",
        event_id="test_id",
        event_time="order_date",
        state_time="known_since",
        hot=hot_employees,
    )


def health_profile(
    employees: DataFrame,
    tests: DataFrame,
    results: DataFrame,
    surveys: DataFrame,
    incidents: DataFrame,
    run_date: dt.date,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Return one row per employee with counts from all four activity tables, unioned to avoid join fan-out."""

    def select_activity(
        df: DataFrame, time_column: str, is_flagged: Column | bool = False
    ) -> DataFrame:
        return df.select(
            "emp_id", col(time_column).alias("time"), lit(is_flagged).alias("flagged")
        )

    unioned = union_entities(
        {
            "employee": employees.select("emp_id"),
            "test": select_activity(
                tests, "order_date", clinical.is_overdue(run_date, overdue_days)
            ),
            "result": select_activity(results, "result_date", clinical.is_abnormal()),
            "survey": select_activity(surveys, "order_date"),
            "incident": select_activity(incidents, "incident_date"),
            "witness": incidents.select(col("witness_emp_id").alias("emp_id")),
        }
    )
    entity = col("entity")
    is_flagged = col("flagged")
    profiles = unioned.groupBy("emp_id").agg(
        bool_or(entity == "employee").alias("is_employee"),
        count_if(entity == "test").alias("tests"),
        count_if((entity == "test") & is_flagged).alias("overdue_tests"),
        count_if(entity == "result").alias("results"),
        count_if((entity == "result") & is_flagged).alias("abnormal_results"),
        count_if(entity == "survey").alias("surveys"),
        count_if(entity == "incident").alias("incidents"),
        count_if(entity == "witness").alias("witnessed_incidents"),
        F.max("time").alias("last_activity"),
    )
    return profiles.filter("is_employee").drop("is_employee")


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's hierarchy root and depth, or flag them as in or below a reporting cycle."""
    hierarchy = resolve_hierarchy(employees, "emp_id", "supervisor")
    cycle_status = when(col("on_cycle"), "IN_CYCLE").otherwise("BELOW_CYCLE")
    return (
        hierarchy.rooted.withColumn("chain_status", lit("OK"))
        .unionByName(
            hierarchy.trapped.select("node", cycle_status.alias("chain_status")),
            allowMissingColumns=True,
        )
        .withColumnsRenamed({"node": "emp_id", "head": "head_emp_id"})
    )


def compliance_rollup(
    employees: DataFrame,
    tests: DataFrame,
    run_date: dt.date,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Count each supervisor's direct and indirect reports, and those employees' total and overdue tests."""
    test_counts = tests.groupBy("emp_id").agg(
        count("*").alias("tests"),
        count_if(clinical.is_overdue(run_date, overdue_days)).alias("overdue_tests"),
    )
    nodes = employees.select(
        "emp_id", "supervisor", lit(1).cast("long").alias("all_reports")
    )
    nodes_with_counts = nodes.join(test_counts, "emp_id", "left").fillna(
        0, ["tests", "overdue_tests"]
    )
    hierarchy = resolve_hierarchy(
        nodes_with_counts,
        "emp_id",
        "supervisor",
        ["all_reports", "tests", "overdue_tests"],
    )
    direct_reports = hierarchy.links.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_reports")
    )
    return direct_reports.join(hierarchy.totals_below(), "node").withColumnRenamed(
        "node", "emp_id"
    )
