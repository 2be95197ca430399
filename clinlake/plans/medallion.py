"""Main batch job: load entities into silver and quarantine, then build gold from employees, tests and lab results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clinlake.contracts import (
    FACT,
    GOLD_TABLES,
    OBSERVATIONS,
    SUMMARY,
    Contracts,
    Entity,
    load_contracts,
)
from clinlake.marts import fhir, orders
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.operators.quality import ValidationResult
from clinlake.operators.skew import HotKeyFinder
from clinlake.plans.run_log import PENDING, SUCCESS, RunLog
from clinlake.plans.silver import judge, prerequisites, write_validated_batch
from clinlake.run import Run, new_run_id
from clinlake.session import run_concurrently
from clinlake.sinks.lake import GOLD, QUARANTINE, SILVER, Lake
from clinlake.sinks.tables import TARGET_FILE_BYTES, target_file_size
from clinlake.sources.landing import Folder, LandingZone
from clinlake.sources.records import TEXT_FORMATS, build_hot_key_finder, read_records

EMPLOYEES, TESTS, RESULTS = ENTITIES = ("employee_master", "test_master", "lab_results")
# Default partition columns for silver tables whose contract specifies none.
SILVER_PARTITIONS = {TESTS: ["status"]}

# Returns an entity's bronze rows and, optionally, a hot key finder that is cheaper than sampling those rows.
BronzeSource = Callable[[Entity], tuple[DataFrame, HotKeyFinder | None]]
Step = tuple[str, Sequence[str]]


@dataclass(frozen=True)
class MedallionJob:
    """Builds the tables of a lake, and can be resumed or rerun under the same run ID.

    By default, rows are validated on their dates and keys. With ``all_rules`` they must pass every rule their
    contract enforces, and parent entities are built first. ``all_formats`` reads an entity's CSV and JSON files
    together, and ``silver_extras`` lists undeclared columns to keep in silver, such as ``object_key``.
    """

    lake: Lake
    contracts: Contracts
    run: Run
    max_files: int | None = None
    file_bytes: int = TARGET_FILE_BYTES
    entities: Sequence[str] = ENTITIES
    all_rules: bool = False
    all_formats: bool = False
    silver_extras: Sequence[str] = ()

    def execute(
        self,
        bronze_tables: Mapping[str, DataFrame],
        *,
        resume: bool = False,
        layers: Sequence[str] = (SILVER, GOLD),
    ) -> None:
        """Overwrite the tables in ``layers``; with ``resume``, only those that this run has not finished."""
        self._execute(lambda entity: (bronze_tables[entity.name], None), resume, layers)

    def execute_on_files(
        self, zone: LandingZone, *, resume: bool = False
    ) -> dict[str, ValidationResult]:
        """Run on landed files, parsing each once, and return the masked validation result for each entity built."""

        def read_entity(entity: Entity) -> tuple[DataFrame, HotKeyFinder]:
            formats = (
                TEXT_FORMATS
                if self.all_formats and entity.format in TEXT_FORMATS
                else [entity.format]
            )
            records_df = read_records(zone, entity, formats).withColumnRenamed(
                "last_modified", INGEST_TS_COLUMN
            )
            return records_df, build_hot_key_finder(
                zone, entity, formats, self.lake.spark
            )

        return self._execute(read_entity, resume, (SILVER, GOLD))

    def _execute(
        self, source: BronzeSource, resume: bool, layers: Sequence[str]
    ) -> dict[str, ValidationResult]:
        run_log = RunLog(self.lake, self.run.id)
        validation_results = {}
        config_signature = repr(
            (
                self.contracts,
                list(self.entities),
                self.all_rules,
                self.all_formats,
                list(self.silver_extras),
            )
        )
        resume = resume and run_log.run_date() is not None
        run = run_log.resumed(self.run, config_signature) if resume else self.run
        remaining_steps = self._remaining_steps(run_log) if resume else self._steps()
        # Mark tables pending up front so that, if this attempt is interrupted, earlier output is not mistaken for its own.
        for layer, names in remaining_steps:
            for name in names:
                run_log.record(f"{layer}.{name}", PENDING)
        if not resume:
            run_log.begin(run, config_signature)

        def build_table(table: tuple[str, str]) -> None:
            layer, name = table
            with run_log.stage(f"{layer}.{name}"):
                if layer == SILVER:
                    bronze_df, hot_key_finder = source(entity := self._entity(name))
                    parents = (
                        prerequisites(entity, self.lake) if self.all_rules else None
                    )
                    validation_results[name] = judge(
                        bronze_df, entity, run, parents, hot_key_finder
                    )
                    write_validated_batch(
                        validation_results[name],
                        entity,
                        self.lake,
                        run,
                        self.max_files,
                        self.silver_extras,
                    )
                else:
                    write_options = {
                        "partition_by": self.contracts.gold_partitions(name),
                        "max_files": self.max_files,
                    }
                    partition_by_day = name == FACT and orders.DayPartitioner.suits(
                        **write_options
                    )
                    self.lake.write(
                        self._gold(name, partition_by_day),
                        GOLD,
                        name,
                        run_id=run.id,
                        gathered=partition_by_day,
                        **write_options,
                    )

        with target_file_size(self.lake.spark, self.file_bytes):
            for layer, names in remaining_steps:
                if layer in layers:
                    run_concurrently(
                        self.lake.spark, build_table, [(layer, name) for name in names]
                    )
        return validation_results

    def _entity(self, name: str) -> Entity:
        entity = self.contracts[name]
        return replace(
            entity, partition_by=entity.partition_by or SILVER_PARTITIONS.get(name, [])
        )

    def _steps(self) -> list[Step]:
        """Return the steps in order. Each step's tables are built concurrently from the output of earlier steps."""
        groups = [self.entities]
        if self.all_rules:
            groups = [
                [entity.name for entity in group]
                for group in self.contracts.in_dependency_order(self.entities)
            ]
        return [
            *[(SILVER, group) for group in groups],
            (GOLD, (FACT, OBSERVATIONS)),
            (GOLD, (SUMMARY,)),
        ]

    def _remaining_steps(self, run_log: RunLog) -> list[Step]:
        """Return the first incomplete step's unfinished tables, plus all downstream steps, which depend on them."""
        for index, (layer, names) in enumerate(steps := self._steps()):
            unfinished_tables = [
                name
                for name in names
                if run_log.entry(f"{layer}.{name}")["status"] != SUCCESS
                or not self.lake.has(layer, name, self.run.id)
            ]
            if unfinished_tables:
                return [(layer, unfinished_tables), *steps[index + 1 :]]
        return []

    def _gold(self, name: str, partition_by_day: bool) -> DataFrame:
        def read_silver(entity_name: str) -> DataFrame:
            return self.lake.read(SILVER, entity_name).drop(*self.silver_extras)

        if name == SUMMARY:
            return orders.daily_summary(self.lake.read(GOLD, FACT), self.run.date)
        if name == OBSERVATIONS:
            return fhir.build_observations(read_silver(RESULTS))
        tests_df, results_df, employees_df = map(
            read_silver, (TESTS, RESULTS, EMPLOYEES)
        )
        partitioner = (
            orders.DayPartitioner.of(tests_df, results_df, self.file_bytes)
            if partition_by_day
            else None
        )
        return orders.order_fact(
            tests_df,
            results_df,
            employees_df,
            self.run.date,
            self.contracts.overdue_days,
            layout=partitioner,
        )


def run_medallion(
    spark: SparkSession,
    contract_file: str | Path | None,
    base_path: str,
    run_date: dt.date,
    salt: str,
    *,
    zone: LandingZone | None = None,
    run_id: str | None = None,
    resume: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Run the job end to end and return the stored daily summary.

    Source files are read from each entity's folder under ``base_path``, or from ``zone`` if one is
    given. Tables are written under ``base_path``. If ``contract_file`` is None, the default contracts are used.
    """
    contracts = load_contracts(contract_file)
    run = Run(run_date, salt, run_id or new_run_id())
    lake = Lake(spark, base_path).laid_out_by(contracts)
    MedallionJob(lake, contracts, run, max_files).execute_on_files(
        zone or Folder(spark, base_path), resume=resume
    )
    return lake.read(GOLD, SUMMARY)


def get_row_counts(lake: Lake) -> DataFrame:
    """Return ``layer, table_name, row_count`` for the job's nine tables, with 0 for a missing quarantine table."""
    tables = {(SILVER, name): lake.read(SILVER, name) for name in ENTITIES}
    tables |= {
        (QUARANTINE, name): lake.read_runs(QUARANTINE, name) or lake.spark.range(0)
        for name in ENTITIES
    }
    tables |= {(GOLD, name): lake.read(GOLD, name) for name in GOLD_TABLES}
    count_dfs = [
        df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for (layer, name), df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)
