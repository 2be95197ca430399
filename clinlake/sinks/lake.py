"""Data lake directory layout: ``<base path>/<layer>/<table>``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clinlake.contracts import Contracts
from clinlake.run import Run
from clinlake.sinks import files, tables

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
AUDIT = "audit"

_RUN_PREFIX = "run_id="


@dataclass(frozen=True)
class Lake:
    """Reads and writes the tables under one base path.

    ``locations`` maps ``(layer, table)`` to a path override, either absolute or relative to the base path.
    """

    spark: SparkSession
    base_path: str
    locations: Mapping[tuple[str, str], str] = field(default_factory=dict)

    def laid_out_by(self, contracts: Contracts) -> Lake:
        """Return a copy that uses the silver and gold table paths defined in the contracts."""
        silver_paths = {
            (SILVER, name): entity.silver_path
            for name, entity in contracts.entities.items()
        }
        gold_paths = {
            (GOLD, name): table.path for name, table in contracts.gold.items()
        }
        return replace(
            self,
            locations={
                table: path
                for table, path in (silver_paths | gold_paths).items()
                if path
            },
        )

    def path(self, layer: str, name: str) -> str:
        location = self.locations.get((layer, name), f"{layer}/{name}").rstrip("/")
        return (
            location
            if location.startswith("/") or ":/" in location
            else f"{self.base_path.rstrip('/')}/{location}"
        )

    def has(self, layer: str, name: str, run_id: str | None = None) -> bool:
        return tables.is_committed(self.spark, self.path(layer, name), run_id)

    def read(self, layer: str, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, **options) -> str:
        """Write a table and return its path. Options are passed to :func:`clinlake.sinks.tables.write_table`."""
        tables.write_table(df, path := self.path(layer, name), **options)
        return path

    def publish(self, df: DataFrame, layer: str, name: str, **options) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        self.write(df, layer, name, **options)
        return self.read(layer, name)

    def add_run(self, df: DataFrame, layer: str, name: str, run_id: str) -> DataFrame:
        """Write rows to a run's partition and read them back. A rerun overwrites only that partition."""
        run_dir = self._run_folder(layer, name, run_id)
        tables.write_table(df, run_dir, run_id=run_id)
        return tables.read_table(self.spark, run_dir)

    def read_run(self, layer: str, name: str, run_id: str) -> DataFrame | None:
        """Read a run's partition, returning None if it is missing or uncommitted."""
        run_dir = self._run_folder(layer, name, run_id)
        return (
            tables.read_table(self.spark, run_dir)
            if tables.is_committed(self.spark, run_dir)
            else None
        )

    def run_ids(self, layer: str, name: str) -> list[str]:
        """Return the sorted IDs of the table's committed runs."""
        dir_names = files.list_child_names(self.spark, self.path(layer, name))
        ids = [
            dir_name.removeprefix(_RUN_PREFIX)
            for dir_name in dir_names
            if dir_name.startswith(_RUN_PREFIX)
        ]
        return [
            run_id
            for run_id in ids
            if tables.is_committed(self.spark, self._run_folder(layer, name, run_id))
        ]

    def read_runs(self, layer: str, name: str) -> DataFrame | None:
        """Union all committed runs, merging their schemas and adding ``run_id``. Return None if there are none."""
        paths_by_schema = defaultdict(list)
        for run_id in self.run_ids(layer, name):
            run_dir = self._run_folder(layer, name, run_id)
            paths_by_schema[
                tables.read_table_schema(self.spark, run_dir)
                .toNullable()
                .add("run_id", "string")
            ].append(run_dir)
        table_path = self.path(layer, name)
        dfs = [
            tables.read_parquet(self.spark, schema, *paths, basePath=table_path)
            for schema, paths in paths_by_schema.items()
        ]
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
            if dfs
            else None
        )

    def quarantine(
        self, rejected_df: DataFrame, name: str, run: Run, *, gathered: bool = False
    ) -> DataFrame:
        """Append a run's rejected records to a quarantine table, adding the run timestamp.

        The write is skipped if there are no rejected records, unless an earlier attempt's output must be cleared.
        Set ``gathered`` to skip the shuffle when the records are already in a few Spark partitions.
        """
        quarantine_df = rejected_df.withColumn("quarantine_ts", run.timestamp())
        if (
            not files.exists(self.spark, self._run_folder(QUARANTINE, name, run.id))
            and rejected_df.isEmpty()
        ):
            return quarantine_df.limit(0)
        # Rejected records are sparse across the input, so rebalance to avoid one small file per task.
        return self.add_run(
            quarantine_df if gathered else quarantine_df.hint("rebalance"),
            QUARANTINE,
            name,
            run.id,
        )

    def _run_folder(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.path(layer, name)}/{_RUN_PREFIX}{run_id}"
