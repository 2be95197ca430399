"""Validate and ingest landing zone files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clinlake.contracts import GZIP, Entity
from clinlake.functions.text import ISO_8601
from clinlake.operators.quality import union_entities
from clinlake.plans import bronze
from clinlake.queries.dataset import (
    DEMO,
    HEALTH_RECORDS,
    RESULTS,
    TESTS,
    Dataset,
    Settings,
)
from clinlake.session import run_concurrently
from clinlake.sinks.lake import BRONZE
from clinlake.sources import records
from clinlake.sources.landing import Folder
from clinlake.sources.notices import (
    find_files_without_notification,
    validate_notifications,
)


def landing_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Validate the name, existence and size of the file in each arrival notification."""
    dataset = Dataset(spark, data_dir, settings)
    return validate_notifications(
        dataset.table("landing_events"), dataset.landing_zone().objects()
    )


def landing_unannounced_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Find otherwise valid landing zone files that are never loaded because they have no arrival notification."""
    dataset = Dataset(spark, data_dir, settings)
    return find_files_without_notification(
        dataset.table("landing_events"), dataset.landing_zone().objects()
    )


def scan_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Read the test-order CSV files, mapping columns to the schema by header name and dropping corrupt records."""
    dataset = Dataset(spark, data_dir, settings)
    return records.drop_corrupt_records(
        records.read_records(dataset.landing_zone(), dataset.contracts[TESTS])
    ).drop("last_modified")


def scan_csv_positional(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Read all records from the lab CSV files, mapping columns by position. Malformed records keep their raw line."""
    dataset = Dataset(spark, data_dir, settings)
    entity = replace(dataset.contracts[RESULTS], bind_by="position")
    return records.read_records(dataset.landing_zone(), entity).drop(
        "last_modified", records.DEFECT
    )


def scan_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Read all records from the lab JSON Lines files. Malformed records keep their raw line."""
    dataset = Dataset(spark, data_dir, settings)
    entity = replace(dataset.contracts[RESULTS], format="json")
    return records.read_records(dataset.landing_zone(), entity).drop(
        "last_modified", records.DEFECT
    )


def scan_parquet(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """The test orders read from Parquet files with the declared schema, which leaves out undeclared columns."""
    entity = replace(
        Dataset(spark, data_dir, settings).contracts[TESTS],
        format="parquet",
        folder=f"{TESTS}.parquet",
    )
    return records.read_records(Folder(spark, str(data_dir)), entity).select(
        *entity.columns
    )


def scan_parquet_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Read test orders from landing zone Parquet files of any schema, quarantining incompatible values and files."""
    dataset = Dataset(spark, data_dir, settings)
    entity = replace(dataset.contracts[TESTS], format="parquet")
    return bronze.scan_with_quarantine(
        dataset.blob_zone(), entity, dataset.lake, dataset.run
    )


def scan_compressed(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Read lab results from plain and gzip files with ISO 8601 timestamps, quarantining corrupt records and files."""
    dataset = Dataset(spark, data_dir, settings)
    entity = replace(
        dataset.contracts[RESULTS], compression=[GZIP], time_formats=[ISO_8601]
    )
    return bronze.scan_with_quarantine(
        dataset.blob_zone(), entity, dataset.lake, dataset.run, records.TEXT_FORMATS
    )


def scan_corrupt_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Quarantine malformed CSV lines for all entities, identifying each line only by its salted hash."""
    dataset = Dataset(spark, data_dir, settings)
    return bronze.validate_csv_lines(
        dataset.landing_zone(),
        dataset.entities(*HEALTH_RECORDS),
        dataset.lake,
        dataset.run,
    ).findings


def schema_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Report schema drift between each CSV header and its contract, quarantining data that cannot be aligned."""
    dataset = Dataset(spark, data_dir, settings)
    return bronze.validate_csv_headers(
        dataset.landing_zone(),
        dataset.entities(*HEALTH_RECORDS),
        dataset.lake,
        dataset.run,
    ).findings


def raw_to_bronze(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Append new CSV and JSON files to the bronze tables, and return each table's daily load counts."""
    dataset = Dataset(spark, data_dir, settings)
    zone, lake = dataset.landing_zone(), dataset.lake

    def load_entity(entity: Entity) -> tuple[str, DataFrame]:
        bronze.load_new_files(zone, entity, lake, dataset.run)
        return entity.name, bronze.get_daily_load_counts(lake.read(BRONZE, entity.name))

    return union_entities(
        dict(run_concurrently(spark, load_entity, dataset.entities(*HEALTH_RECORDS)))
    )
