"""Streaming ingestion into silver tables.

A micro-batch can be replayed after a restart, so writes are idempotent: valid rows are appended only once,
and rejected rows are quarantined under the batch ID, so a replay overwrites them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clinlake.contracts import Entity
from clinlake.operators.dedup import (
    INGEST_TS_COLUMN,
    deduplicate_by_key,
    has_valid_key_and_dates,
)
from clinlake.operators.privacy import mask_and_hash_entity, get_columns_after_masking
from clinlake.operators.quality import ValidationResult
from clinlake.run import Run, utc_now
from clinlake.session import cached
from clinlake.sinks.lake import Lake
from clinlake.sinks.tables import read_parquet
from clinlake.sources.landing import FileArrivalStream, in_folder
from clinlake.sources.records import build_record_validator, read_records
from clinlake.streaming.jobs import StreamJob, build_foreach_batch_job
from clinlake.streaming.ledger import ChangeLog


def ingest_files(
    arrivals: FileArrivalStream, entity: Entity, run: Run, job_dir: str
) -> StreamJob:
    """Mask and validate each newly landed file, keeping the record from the latest file for each key.

    Rejected rows are written to ``<job_dir>/quarantine/<entity>``.
    """
    spark = arrivals.stream.sparkSession
    columns = [*get_columns_after_masking(entity), "object_key"]

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df.select(*columns, "last_modified"), entity.keys, ["last_modified"]
        )

    record_schema = StructType(
        [*entity.schema, *arrivals.stream.select("object_key", "last_modified").schema]
    )
    empty_df = mask_and_hash_entity(
        read_parquet(spark, record_schema), entity, run.salt
    )
    table = ChangeLog(
        get_latest_records(empty_df), f"{job_dir}/table", get_latest_records
    )

    def process_batch(batch_df: DataFrame, batch_id: int, run_date: dt.date) -> None:
        masked_df = mask_and_hash_entity(
            read_records(arrivals.zone_of(batch_df), entity), entity, run.salt
        )
        with cached(
            build_record_validator(masked_df, run.salt)
            .essentials(entity, run_date)
            .check()
            .rows
        ) as checked_df:
            table.add(get_latest_records(ValidationResult(checked_df).valid), batch_id)
            batch_run = replace(run, id=f"batch_{batch_id}", started_at=utc_now())
            Lake(spark, job_dir).quarantine(
                ValidationResult(checked_df).rejected, entity.name, batch_run
            )

    entity_files_df = arrivals.stream.filter(in_folder(entity.folder))
    return build_foreach_batch_job(
        entity_files_df,
        job_dir,
        run.date,
        process_batch,
        lambda: table.read().select(*columns),
    )


def upsert_latest_records(
    changes_df: DataFrame,
    entity: Entity,
    columns: Sequence[str],
    run: Run,
    job_dir: str,
) -> StreamJob:
    """Upsert the latest valid version of each record, keeping only the given columns of the masked entity.

    Masking is applied first, so no plaintext identifier reaches a shuffle, a checkpoint or the table.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df.select(*columns, INGEST_TS_COLUMN), entity.keys, [INGEST_TS_COLUMN]
        )

    masked_df = mask_and_hash_entity(changes_df, entity, run.salt).select(
        *dict.fromkeys([*columns, *entity.dates, INGEST_TS_COLUMN])
    )
    table = ChangeLog(
        masked_df.select(*columns, INGEST_TS_COLUMN),
        f"{job_dir}/table",
        get_latest_records,
    )

    def process_batch(batch_df: DataFrame, batch_id: int, run_date: dt.date) -> None:
        table.add(
            get_latest_records(
                batch_df.filter(has_valid_key_and_dates(entity, run_date))
            ),
            batch_id,
        )

    return build_foreach_batch_job(
        masked_df, job_dir, run.date, process_batch, table.read
    )
