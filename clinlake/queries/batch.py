"""End-to-end batch pipelines and per-entity silver jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans import arrivals, declared, medallion, silver
from clinlake.queries.dataset import (
    DEMO,
    EMPLOYEES,
    HEALTH_RECORDS,
    INCIDENTS,
    RESULTS,
    SURVEYS,
    TESTS,
    Dataset,
    Settings,
)
from clinlake.sinks.lake import SILVER


def medallion_batch_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Process landing zone CSV files into silver, quarantine and gold, and return the daily summary."""
    dataset = Dataset(spark, data_dir, settings)
    return medallion.run_medallion(
        spark,
        settings.contract_file,
        dataset.lake.base_path,
        settings.run_date,
        settings.salt,
        zone=dataset.landing_zone(),
        max_files=settings.max_files,
    )


def landing_to_gold(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Process five entities' CSV and JSON files to gold with all contract rules, and return a per-file report."""
    dataset = Dataset(spark, data_dir, settings)
    return declared.run_contract_pipeline(
        spark,
        settings.contract_file,
        dataset.lake.base_path,
        settings.run_date,
        settings.salt,
        entities=HEALTH_RECORDS,
        zone=dataset.landing_zone(),
        max_files=settings.max_files,
    )


def file_arrival_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Run the batch job on files with a valid arrival notification, and return each notification's outcome."""
    dataset = Dataset(spark, data_dir, settings)
    return arrivals.process_arrivals(
        dataset.table("landing_events"),
        dataset.landing_zone(),
        _create_medallion_job(dataset),
    ).drop("error")


def batch_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Simulate recovery: stop after silver, resume, rerun the whole job, then return each table's row count."""
    dataset = Dataset(spark, data_dir, settings)
    job = _create_medallion_job(dataset)
    bronze_tables = {name: dataset.table(name) for name in medallion.ENTITIES}
    job.execute(bronze_tables, layers=[SILVER])
    job.execute(bronze_tables, resume=True)
    job.execute(bronze_tables)
    return medallion.get_row_counts(dataset.lake)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Build all five silver tables with every enforced rule, and count the stored rows by outcome."""
    dataset = Dataset(spark, data_dir, settings)
    silver.build_all_silver(
        {name: dataset.table(name) for name in HEALTH_RECORDS},
        dataset.contracts,
        dataset.lake,
        dataset.run,
    )
    return silver.get_outcome_counts(dataset.lake, list(HEALTH_RECORDS), dataset.run.id)


def silver_employees(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write each employee's latest record with valid dates to silver, masked, and quarantine the rest."""
    return _build_silver_table(Dataset(spark, data_dir, settings), EMPLOYEES)


def silver_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write each test order's latest record with valid dates to silver, partitioned by status, and quarantine the rest."""
    return _build_silver_table(Dataset(spark, data_dir, settings), TESTS)


def silver_labs(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write each lab result's latest record with valid dates to silver, and quarantine the rest."""
    return _build_silver_table(Dataset(spark, data_dir, settings), RESULTS)


def silver_surveys(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write each survey's latest record with valid dates to silver, and quarantine the rest."""
    return _build_silver_table(Dataset(spark, data_dir, settings), SURVEYS)


def silver_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write each incident's latest record with valid dates to silver, and quarantine the rest."""
    return _build_silver_table(Dataset(spark, data_dir, settings), INCIDENTS)


def _create_medallion_job(dataset: Dataset) -> medallion.MedallionJob:
    return medallion.MedallionJob(
        dataset.lake, dataset.contracts, dataset.run, dataset.settings.max_files
    )


def _build_silver_table(dataset: Dataset, name: str) -> DataFrame:
    entity = dataset.contracts[name]
    return silver.build_silver(
        dataset.table(name),
        entity,
        dataset.lake,
        dataset.run,
        max_files=dataset.settings.max_files,
    )
