"""Ingest raw records from the landing zone into bronze, with their source file and ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from clinlake.contracts import Entity
from clinlake.functions.dates import calendar_date
from clinlake.operators.privacy import mask_and_hash_entity
from clinlake.operators.quality import REASON_COLUMN, ValidationResult
from clinlake.run import Run
from clinlake.session import cached, run_concurrently
from clinlake.sinks.lake import AUDIT, BRONZE, Lake
from clinlake.sinks.scratch import materialize
from clinlake.sinks.tables import commit_pending_appends
from clinlake.sources import records
from clinlake.sources.landing import LandingZone, in_folder

CORRUPT_LINES_TABLE = "corrupt_lines"
UNALIGNED_FILES_TABLE = "unaligned_files"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"


def load_new_files(
    zone: LandingZone,
    entity: Entity,
    lake: Lake,
    run: Run,
    formats: Sequence[str] = records.TEXT_FORMATS,
) -> None:
    """Append records from the entity's files that are not yet in bronze, keeping the raw text of corrupt records.

    The bronze table itself tracks which files were loaded, so there is no separate manifest to get out of sync.
    An interrupted load is committed first if all its rows were written, and is rerun otherwise.
    """
    commit_pending_appends(lake.spark, lake.path(BRONZE, entity.name))
    if lake.has(BRONZE, entity.name):
        existing_df = lake.read(BRONZE, entity.name)
        landed_files_df = (
            zone.objects().filter(in_folder(entity.folder)).select("object_key")
        )
        new_files_df = landed_files_df.join(
            existing_df.select(col("source_file").alias("object_key")).distinct(),
            "object_key",
            "left_anti",
        )
        zone = zone.only(materialize(new_files_df, "new-files"))
    bronze_df = records.read_records(zone, entity, formats).select(
        *entity.columns,
        records.DEFECT,
        records.RAW_LINE,
        lit(run.id).alias("batch_id"),
        col("last_modified").alias("ingest_ts"),
        col("object_key").alias("source_file"),
        calendar_date("last_modified").alias("ingestion_date"),
    )
    lake.write(
        bronze_df,
        BRONZE,
        entity.name,
        partition_by=["ingestion_date"],
        append=True,
        run_id=run.id,
    )


def get_daily_load_counts(bronze_df: DataFrame) -> DataFrame:
    """Count files, records and corrupt records per ingestion date in a table written by :func:`load_new_files`."""
    return bronze_df.groupBy("ingestion_date").agg(
        count_distinct("source_file").alias("file_count"),
        count("*").alias("record_count"),
        count(records.DEFECT).alias("corrupt_count"),
    )


def scan_with_quarantine(
    zone: LandingZone, entity: Entity, lake: Lake, run: Run, formats: Sequence[str] = ()
) -> DataFrame:
    """Return an entity's masked records, with a ``quarantine_reason`` for each corrupt record or unreadable file.

    Rejected rows are also appended to quarantine, identified only by their file, defect and salted hash.
    """
    validator = records.build_record_validator(
        mask_and_hash_entity(
            records.read_records(zone, entity, formats), entity, run.salt
        ),
        run.salt,
    )
    result = ValidationResult(materialize(validator.check().rows, "scanned"))
    lake.quarantine(
        result.rejected.select(
            *zone.file_columns, REASON_COLUMN, records.DEFECT, "line_hash"
        ),
        entity.name,
        run,
    )
    return result.rows.drop("last_modified", records.DEFECT, "line_hash")


@dataclass(frozen=True)
class CsvValidationResult:
    """The ``findings`` from validating CSV files, and a ``zone`` restricted to the accepted files."""

    findings: DataFrame
    zone: LandingZone

    def clean_records(self, entity: Entity) -> DataFrame:
        """Return the entity's well-formed records, aligned to its declared schema."""
        return records.drop_corrupt_records(
            records.read_records(self.zone, entity, ["csv"])
        )


def validate_csv_lines(
    zone: LandingZone, entities: Sequence[Entity], lake: Lake, run: Run
) -> CsvValidationResult:
    """Quarantine corrupt CSV lines, storing only their file, defect and salted hash, and return them as findings."""
    corrupt_df = records.hash_raw_lines(
        records.find_corrupt_csv_records(zone, entities), run.salt
    )
    rejected_df = corrupt_df.select(
        "entity",
        "object_key",
        records.corruption_reason().alias(REASON_COLUMN),
        records.DEFECT,
        "line_hash",
    )
    with cached(rejected_df):
        return CsvValidationResult(
            lake.quarantine(rejected_df, CORRUPT_LINES_TABLE, run).select(
                *rejected_df.columns
            ),
            zone,
        )


def validate_csv_headers(
    zone: LandingZone, entities: Sequence[Entity], lake: Lake, run: Run
) -> CsvValidationResult:
    """Quarantine CSV files with incompatible headers, and corrupt lines in the other files. Findings are per file."""
    drift_df = lake.add_run(
        records.detect_header_drift(zone, entities), AUDIT, "header_drift", run.id
    )
    accepted_zone = zone.only(drift_df.filter("is_accepted"))
    rejected_files_df = drift_df.filter(~col("is_accepted")).withColumn(
        REASON_COLUMN, lit(SCHEMA_MISMATCH)
    )
    steps = [
        lambda: lake.quarantine(rejected_files_df, UNALIGNED_FILES_TABLE, run),
        lambda: validate_csv_lines(accepted_zone, entities, lake, run),
    ]
    run_concurrently(lake.spark, lambda step: step(), steps)
    return CsvValidationResult(drift_df, accepted_zone)
