"""Incremental upserts and SCD Type 2 merges into stored tables.

Merges are idempotent, and the result does not depend on how increments are ordered or batched. A merge
rewrites only the affected partitions, and an interrupted merge leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, trunc

from clinlake.contracts import Entity
from clinlake.functions.dates import calendar_date
from clinlake.operators import history
from clinlake.operators.dedup import INGEST_TS_COLUMN, number_duplicates
from clinlake.operators.privacy import mask_and_hash_entity, get_columns_after_masking
from clinlake.operators.quality import REASON_COLUMN
from clinlake.operators.skew import NO_HOT_KEYS, HotKeys
from clinlake.run import Run, new_run_id
from clinlake.session import run_concurrently
from clinlake.sinks.lake import QUARANTINE, SILVER, Lake
from clinlake.sinks.scratch import materialize
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sources.records import build_record_validator

# Records are partitioned by the period in which they were first seen. Updates mostly affect recent
# records, so old partitions are rarely rewritten.
COHORT_COLUMN = "cohort"
FIRST_INGEST_TS_COLUMN = "first_ingest_ts"
# A rejected row is identified by its hash and its sequence number among exact duplicates.
REJECT_KEY_COLUMNS = ["row_hash", "copy_number"]


def upsert(
    increment: DataFrame, entity: Entity, lake: Lake, run: Run, period: str = "month"
) -> DataFrame:
    """Upsert bronze rows into ``<entity>_current`` and return that table.

    An existing row is replaced in full, and only by a newer one; ``first_ingest_ts`` keeps the key's earliest
    ingestion time. ``period`` is ``week``, ``month``, ``quarter`` or ``year``, and is fixed for a table.
    A rejected row is quarantined only once, even if it appears in several increments.
    """
    validation_result = (
        build_record_validator(
            mask_and_hash_entity(increment, entity, run.salt), run.salt
        )
        .essentials(entity, run.date)
        .check()
    )
    columns = get_columns_after_masking(entity)
    non_key_columns = [column for column in columns if column not in entity.keys]

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*entity.keys).agg(
            F.max(struct(INGEST_TS_COLUMN, *non_key_columns)).alias("latest"),
            F.min(FIRST_INGEST_TS_COLUMN).alias(FIRST_INGEST_TS_COLUMN),
            F.min(COHORT_COLUMN).alias(COHORT_COLUMN),
        )
        return latest_df.select(
            *entity.keys, "latest.*", FIRST_INGEST_TS_COLUMN, COHORT_COLUMN
        )

    metadata_columns = {
        FIRST_INGEST_TS_COLUMN: col(INGEST_TS_COLUMN),
        COHORT_COLUMN: _cohort_start_date(INGEST_TS_COLUMN, period),
    }
    updates_df = validation_result.valid.select(*columns, INGEST_TS_COLUMN).withColumns(
        metadata_columns
    )
    table = SnapshotTable(
        lake.spark,
        lake.path(SILVER, f"{entity.name}_current"),
        updates_df.schema,
        COHORT_COLUMN,
    )
    steps = [
        lambda: _quarantine_new_rejects(
            validation_result.rejected, entity.name, lake, run
        ),
        lambda: table.merge(updates_df, get_latest_records, entity.keys),
    ]
    run_concurrently(lake.spark, lambda step: step(), steps)
    return table.read().drop(COHORT_COLUMN)


def merge_scd2_history(
    increment: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    path: str,
    period: str = "month",
) -> DataFrame:
    """Merge bronze rows into the SCD Type 2 history stored at ``path``, and return that history.

    Rows with no change in the tracked columns are stored but not returned, so that a late-arriving row
    can split a version at the correct point. Mask protected columns before calling this.
    """

    def rebuild_versions(df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        versioned_df = history.assign_versions(
            df.drop(COHORT_COLUMN), keys, tracked_columns, hot, keep_untracked=True
        )
        return versioned_df.withColumn(
            COHORT_COLUMN, _cohort_start_date("first_seen", period)
        )

    changes_df = history.prepare_change_records(
        increment, keys, INGEST_TS_COLUMN, tracked_columns
    ).withColumn(COHORT_COLUMN, _cohort_start_date("valid_from", period))
    table = SnapshotTable(
        increment.sparkSession,
        path,
        rebuild_versions(changes_df, NO_HOT_KEYS).schema,
        COHORT_COLUMN,
    )
    table.merge(changes_df, rebuild_versions, keys)
    return history.extract_versions(table.read(), keys, tracked_columns)


def _cohort_start_date(timestamp_column: str, period: str) -> Column:
    return trunc(calendar_date(timestamp_column), period)


def _quarantine_new_rejects(
    rejected_df: DataFrame, name: str, lake: Lake, run: Run
) -> None:
    row_json = to_json(
        struct(*rejected_df.drop(REASON_COLUMN, "batch_id").columns),
        {"timestampNTZFormat": "y-M-d H:m:s.SSSSSS"},
    )
    keyed_df = number_duplicates(rejected_df, "copy_number").withColumn(
        "row_hash", sha2(row_json, 256)
    )
    if (
        existing_df := lake.read_runs(QUARANTINE, name)
    ) and "row_hash" in existing_df.columns:
        keyed_df = keyed_df.join(
            existing_df.select(*REJECT_KEY_COLUMNS), REJECT_KEY_COLUMNS, "left_anti"
        )
    # One run can merge several increments, so use a unique ID to keep their rejected rows from overwriting each other.
    lake.quarantine(
        materialize(keyed_df, "new-rejects"),
        name,
        replace(run, id=f"{run.id}.{new_run_id()}"),
    )
