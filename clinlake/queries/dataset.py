"""Input tables, settings and output location for the built-in queries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinlake.contracts import Entity, load_contracts
from clinlake.operators.dedup import get_latest_records
from clinlake.operators.skew import HotKeys, find_hot_keys
from clinlake.run import Run
from clinlake.sinks.lake import Lake
from clinlake.sinks.scratch import new_scratch_path
from clinlake.sinks.tables import target_file_size
from clinlake.sources.landing import BlobTable, ObjectTable
from clinlake.streaming.jobs import read_parquet_stream

EMPLOYEES = "employee_master"
TESTS = "test_master"
RESULTS = "lab_results"
SURVEYS = "survey_master"
INCIDENTS = "incident_master"
CLAIMS = "claims"
HEALTH_RECORDS = (EMPLOYEES, TESTS, RESULTS, SURVEYS, INCIDENTS)


@dataclass(frozen=True)
class Settings:
    """Deployment configuration.

    Without a ``lake_path``, each call writes to a new directory under the session's checkpoint directory.
    Without a ``contract_file``, the default contracts apply. ``max_files`` limits the number of files per table.
    ``shared_accounts`` lists employee IDs under which many people are tested, such as a walk-in account.
    """

    run_date: dt.date
    salt: str = field(repr=False)
    lake_path: str | None = None
    contract_file: str | None = None
    max_files: int | None = None
    corporate_domains: tuple[str, ...] = ()
    shared_accounts: tuple[str, ...] = ()


# Settings for running the queries on synthetic data. This salt is public and provides no protection.
DEMO = Settings(
    run_date=dt.date(2025, 6, 30),
    salt="demo-salt",
    corporate_domains=("staff.example",),
    shared_accounts=("E00000000",),
)


class Dataset:
    """Access to the tables in a data directory for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.contracts = load_contracts(settings.contract_file)
        self.run = Run(settings.run_date, settings.salt)
        self._data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def lake(self) -> Lake:
        return Lake(
            self.spark, self.settings.lake_path or new_scratch_path(self.spark, "lake")
        ).laid_out_by(self.contracts)

    def entities(self, *names: str) -> list[Entity]:
        return [self.contracts[name] for name in names]

    def table(self, name: str) -> DataFrame:
        """Read a source table without filtering or deduplication."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self._path(name))
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self.spark, self._path(name))

    def current(self, name: str, *columns: str) -> DataFrame:
        """Compute the entity's unmasked silver rows on the fly, selecting its keys and ``columns`` (default: all)."""
        entity = self.contracts[name]
        selected_columns = (
            list(dict.fromkeys([*entity.keys, *columns])) if columns else entity.columns
        )
        return get_latest_records(
            self.table(name), entity, self.run.date, selected_columns
        )

    def hot_keys(self, name: str, *columns: str) -> HotKeys:
        """Find hot keys in the source table. This scans ``columns`` and shuffles a small sample."""
        return find_hot_keys(self.table(name), columns)

    def landing_zone(self) -> ObjectTable:
        return ObjectTable(self.table("landing_files"))

    def blob_zone(self) -> BlobTable:
        return BlobTable(self.table("landing_blobs"))

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *partition_by: str,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite a lake table and return the stored table."""
        write_options = {
            "partition_by": partition_by,
            "max_files": self.settings.max_files,
            "run_id": self.run.id,
        }
        with target_file_size(self.spark):
            return self.lake.publish(
                df, layer, name, gathered=gathered, **write_options
            )

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
