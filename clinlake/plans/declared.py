"""Contract-driven batch job covering every declared entity, text format and rule, with record count reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from clinlake.contracts import FACT, load_contracts
from clinlake.operators.quality import REASON_COLUMN, union_entities
from clinlake.plans.medallion import EMPLOYEES, RESULTS, TESTS, MedallionJob
from clinlake.plans.silver import VALID
from clinlake.run import Run, new_run_id
from clinlake.sinks.lake import GOLD, QUARANTINE, SILVER, Lake
from clinlake.sources.landing import Folder, LandingZone

# The fact table's join key for each entity.
_FACT_KEYS = {EMPLOYEES: "emp_id", TESTS: "test_id", RESULTS: "result_id"}


def run_contract_pipeline(
    spark: SparkSession,
    contract_file: str | Path | None,
    base_path: str,
    run_date: dt.date,
    salt: str,
    *,
    entities: Sequence[str] | None = None,
    zone: LandingZone | None = None,
    run_id: str | None = None,
    resume: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Load the entities' files into silver, quarantine and gold, and return the result of :func:`get_file_outcomes`.

    Files are read from each entity's folder under ``base_path``, or from ``zone`` if one is given. The contracts
    define table locations, and silver rows keep their source file's ``object_key``. If ``contract_file`` is None,
    the default contracts are used. ``entities`` defaults to all declared entities.
    """
    contracts = load_contracts(contract_file)
    run = Run(run_date, salt, run_id or new_run_id())
    lake = Lake(spark, base_path).laid_out_by(contracts)
    entities = list(entities or contracts.entities)
    job_options = {
        "entities": entities,
        "all_rules": True,
        "all_formats": True,
        "silver_extras": ["object_key"],
    }
    job = MedallionJob(lake, contracts, run, max_files, **job_options)
    job.execute_on_files(zone or Folder(spark, base_path), resume=resume)
    return get_file_outcomes(lake, entities, run.id)


def get_file_outcomes(lake: Lake, entities: Sequence[str], run_id: str) -> DataFrame:
    """Return ``entity, object_key, outcome, record_count, fact_rows``, aggregated from the tables a run wrote.

    The outcome is ``VALID`` or a quarantine reason. ``fact_rows`` counts the fact rows that reference these records.
    """
    fact_df = lake.read(GOLD, FACT)
    outcomes_by_entity = {}
    for name in entities:
        valid_df = lake.read(SILVER, name)
        if join_key := _FACT_KEYS.get(name):
            valid_df = valid_df.join(
                fact_df.groupBy(join_key).agg(count("*").alias("facts")),
                join_key,
                "left",
            )
        else:
            valid_df = valid_df.withColumn("facts", lit(0))
        outcomes_by_entity[name] = valid_df.select(
            "object_key", lit(VALID).alias("outcome"), "facts"
        )
        if rejected_df := lake.read_run(QUARANTINE, name, run_id):
            outcomes_by_entity[name] = outcomes_by_entity[name].union(
                rejected_df.select("object_key", REASON_COLUMN, lit(0))
            )
    aggregates = count("*").alias("record_count"), coalesce(
        F.sum("facts"), lit(0)
    ).alias("fact_rows")
    return (
        union_entities(outcomes_by_entity)
        .groupBy("entity", "object_key", "outcome")
        .agg(*aggregates)
    )
