"""Build silver tables from bronze. Every input row is masked and written to either silver or quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from clinlake.contracts import Contracts, Entity
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.operators.privacy import mask_and_hash_entity, get_columns_after_masking
from clinlake.operators.quality import (
    REASON_COLUMN,
    ValidationResult,
    reject_duplicates,
    split_reject_candidates,
    union_entities,
)
from clinlake.operators.skew import HotKeyFinder, find_hot_keys
from clinlake.run import Run
from clinlake.session import run_concurrently
from clinlake.sinks.lake import QUARANTINE, SILVER, Lake
from clinlake.sinks.scratch import materialize
from clinlake.sources.records import build_record_validator

VALID = "VALID"
# A partition with at least this fraction of the rows gets reasonably sized files from every write task.
DOMINANT_SHARE = 0.1


@dataclass(frozen=True)
class ValidatedBatch(ValidationResult):
    """Masked rows with their validation results. ``gathered`` means rejects are clustered, not spread across all partitions."""

    gathered: bool = False


def judge(
    bronze: DataFrame,
    entity: Entity,
    run: Run,
    silver_tables: Mapping[str, DataFrame] | None = None,
    hot_key_finder: HotKeyFinder | None = None,
) -> ValidatedBatch:
    """Classify each bronze row as corrupt, failing a rule, superseded, or valid.

    Without ``silver_tables``, only the date and business key rules apply. Given the silver tables of
    the entity's prerequisites, all rules enforced by its contract apply.

    Invalid rows and potential duplicates are ranked, masked and materialized once in shared storage. The rest
    are re-read from ``bronze`` without a shuffle. When re-reading is expensive, because the rules join other
    tables or ``hot_key_finder`` replaces sampling ``bronze``, all rows are ranked and materialized.
    """
    validator = build_record_validator(bronze, run.salt, hot_key_finder)
    hot_keys = validator.hot_keys(entity.keys)
    if silver_tables is None:
        validator.essentials(entity, run.date)
    else:
        validator.declared(entity, run.date, silver_tables)
        if lifecycle := entity.lifecycle:
            validator.lifecycle(
                lifecycle,
                silver_tables[lifecycle.results],
                hot_keys if [lifecycle.key] == entity.keys else None,
            )

    def flag_duplicates_and_mask(validation: ValidationResult) -> DataFrame:
        flagged_df = reject_duplicates(
            validation, entity.keys, [INGEST_TS_COLUMN, *entity.columns], hot_keys
        ).rows
        return mask_and_hash_entity(flagged_df, entity, run.salt)

    if silver_tables or hot_key_finder:
        return ValidatedBatch(
            materialize(flag_duplicates_and_mask(validator.check()), "judged")
        )
    reject_candidates, known_valid = split_reject_candidates(
        validator.check(), entity.keys
    )
    candidates_df = materialize(
        flag_duplicates_and_mask(reject_candidates), "judged", "zstd"
    )
    return ValidatedBatch(
        candidates_df.unionByName(
            mask_and_hash_entity(known_valid.rows, entity, run.salt)
        ),
        gathered=True,
    )


def prerequisites(entity: Entity, lake: Lake) -> dict[str, DataFrame]:
    """Read the silver tables that the entity's enforced rules depend on."""
    return {name: lake.read(SILVER, name) for name in entity.prerequisites}


def write_validated_batch(
    batch: ValidatedBatch,
    entity: Entity,
    lake: Lake,
    run: Run,
    max_files: int | None = None,
    extra_columns: Sequence[str] = (),
) -> None:
    """Overwrite silver with the valid rows, including ``extra_columns``, and append rejected rows to quarantine."""
    valid_df = batch.valid.select(*get_columns_after_masking(entity), *extra_columns)

    def write_silver() -> None:
        write_options = {"partition_by": entity.partition_by, "max_files": max_files}
        if entity.partition_by and not max_files:
            write_options["dominant"] = find_hot_keys(
                valid_df, entity.partition_by, min_share=DOMINANT_SHARE
            )
        lake.write(valid_df, SILVER, entity.name, run_id=run.id, **write_options)

    writes = [
        write_silver,
        partial(
            lake.quarantine, batch.rejected, entity.name, run, gathered=batch.gathered
        ),
    ]
    run_concurrently(lake.spark, lambda write: write(), writes)


def build_silver(
    bronze: DataFrame,
    entity: Entity,
    lake: Lake,
    run: Run,
    *,
    all_rules: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Overwrite the entity's silver table, append its rejects to quarantine and return the stored table.

    With ``all_rules``, the silver tables of the entity's prerequisites must already exist in the lake.
    """
    batch = judge(
        bronze, entity, run, prerequisites(entity, lake) if all_rules else None
    )
    write_validated_batch(batch, entity, lake, run, max_files)
    return lake.read(SILVER, entity.name)


def build_all_silver(
    bronze: Mapping[str, DataFrame], contracts: Contracts, lake: Lake, run: Run
) -> None:
    """Build the entities' silver tables in dependency order, applying all enforced rules."""
    for group in contracts.in_dependency_order(bronze):
        run_concurrently(
            lake.spark,
            lambda entity: build_silver(
                bronze[entity.name], entity, lake, run, all_rules=True
            ),
            group,
        )


def get_outcome_counts(lake: Lake, entity_names: list[str], run_id: str) -> DataFrame:
    """Count a run's rows by entity and outcome, using the stored silver and quarantine tables."""
    outcomes = {}
    for name in entity_names:
        outcomes[name] = lake.read(SILVER, name).select(lit(VALID).alias("outcome"))
        if rejected_df := lake.read_run(QUARANTINE, name, run_id):
            outcomes[name] = outcomes[name].union(rejected_df.select(REASON_COLUMN))
    return (
        union_entities(outcomes)
        .groupBy("entity", "outcome")
        .agg(count("*").alias("row_count"))
    )
