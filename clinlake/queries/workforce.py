"""Workforce queries: employee dimension, history, identity resolution, hierarchy, questionnaires and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.marts import identity, incidents, questionnaires, workforce
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.operators.history import build_scd2_history
from clinlake.operators.skew import HotKeys, find_hot_keys
from clinlake.queries.dataset import (
    DEMO,
    EMPLOYEES,
    INCIDENTS,
    RESULTS,
    SURVEYS,
    TESTS,
    Dataset,
    Settings,
)
from clinlake.sinks.lake import GOLD, SILVER


def dim_employee(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write the employee dimension partitioned by state: cleaned names and locations, masked PHI and a linkage hash."""
    dataset = Dataset(spark, data_dir, settings)
    employees = dataset.current(
        EMPLOYEES,
        "emp_name",
        "ssn",
        "email",
        "supervisor",
        "active",
        "city",
        "statecode",
    )
    dimension = workforce.employee_dimension(
        employees, settings.salt, settings.corporate_domains
    )
    return dataset.publish(dimension, GOLD, "dim_employee", "statecode")


def scd2_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write SCD Type 2 employee history, tracking changes to supervisor, status, location and job."""
    dataset = Dataset(spark, data_dir, settings)
    history = build_scd2_history(
        dataset.table(EMPLOYEES),
        ["emp_id"],
        INGEST_TS_COLUMN,
        workforce.TRACKED_COLUMNS,
    )
    return dataset.publish(history, SILVER, "employee_history")


def orders_point_in_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Add the employee attributes known at order time to each test using a point-in-time join."""
    dataset = Dataset(spark, data_dir, settings)
    return workforce.with_employee_as_of_order(
        dataset.current(TESTS, "emp_id", "order_date"),
        dataset.table(EMPLOYEES),
        ["statecode", "supervisor", "primary_job", "active"],
        _find_hot_employee_keys(dataset, TESTS, EMPLOYEES),
    )


def employee_health_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Aggregate tests, results, questionnaires and incidents into one row per employee."""
    dataset = Dataset(spark, data_dir, settings)
    return workforce.health_profile(
        dataset.current(EMPLOYEES, "emp_id"),
        dataset.current(TESTS, "emp_id", "order_date", "status"),
        dataset.current(RESULTS, "emp_id", "result_date", "result_status"),
        dataset.current(SURVEYS, "emp_id", "order_date"),
        dataset.current(INCIDENTS, "incident_date", "emp_id", "witness_emp_id"),
        settings.run_date,
        dataset.contracts.overdue_days,
    )


def supervisor_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each employee's root supervisor and depth in the reporting hierarchy, flagging cycles."""
    return workforce.reporting_chains(
        Dataset(spark, data_dir, settings).current(EMPLOYEES, "supervisor")
    )


def supervisor_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Roll up test compliance across each supervisor's direct and indirect reports."""
    dataset = Dataset(spark, data_dir, settings)
    employees = dataset.current(EMPLOYEES, "supervisor")
    tests = dataset.current(TESTS, "emp_id", "order_date", "status")
    return workforce.compliance_rollup(
        employees, tests, settings.run_date, dataset.contracts.overdue_days
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, max_holders: int = 10
) -> DataFrame:
    """Build the master person index by clustering ids linked directly or transitively by a shared identifier."""
    return identity.build_master_person_index(
        Dataset(spark, data_dir, settings).table(EMPLOYEES), max_holders
    )


def identity_fuzzy_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Find likely duplicate registrations by fuzzy matching employee names within each city."""
    employees = Dataset(spark, data_dir, settings).current(
        EMPLOYEES, "emp_name", "city"
    )
    return identity.find_duplicate_registrations(employees)


def survey_completion(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compute completion rates and response times by questionnaire, month and state."""
    dataset = Dataset(spark, data_dir, settings)
    surveys = dataset.current(
        SURVEYS, "survey_name", "emp_id", "order_date", "completion_date", "status"
    )
    employees = dataset.current(EMPLOYEES, "statecode")
    return questionnaires.completion_summary(
        surveys, employees, settings.run_date, dataset.hot_keys(SURVEYS, "emp_id")
    )


def survey_answer_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Count responses by questionnaire, question and answer."""
    surveys = Dataset(spark, data_dir, settings).current(
        SURVEYS, "survey_name", "answers_raw"
    )
    return questionnaires.answer_counts(surveys)


def incident_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compute workplace incidents per thousand employees, by state and job."""
    dataset = Dataset(spark, data_dir, settings)
    employees = dataset.current(EMPLOYEES, "statecode", "primary_job")
    return incidents.compute_incident_rates(
        dataset.current(INCIDENTS, "emp_id", "severity_level"), employees
    )


def incident_followup_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Flag whether each incident was followed by a test for that employee within seven days."""
    dataset = Dataset(spark, data_dir, settings)
    incident_reports = dataset.current(INCIDENTS, "incident_date", "emp_id")
    tests = dataset.current(TESTS, "emp_id", "order_date")
    return incidents.followup_tests(
        incident_reports,
        tests,
        hot_employees=_find_hot_employee_keys(dataset, INCIDENTS, TESTS),
    )


def _find_hot_employee_keys(dataset: Dataset, first: str, second: str) -> HotKeys:
    return find_hot_keys(
        dataset.table(first)
        .select("emp_id")
        .union(dataset.table(second).select("emp_id")),
        ["emp_id"],
    )
