"""Quarantine invalid test orders at ingestion and release them once they pass validation."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampNTZType

from clinlake.contracts import Entity
from clinlake.functions.dates import calendar_date
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.operators.quality import (
    ORPHAN_KEY,
    REASON_COLUMN,
    ValidationResult,
    Validator,
)
from clinlake.operators.skew import salted_join
from clinlake.run import Run
from clinlake.session import cached
from clinlake.sinks.lake import QUARANTINE, SILVER, Lake
from clinlake.sinks.scratch import materialize
from clinlake.sinks.snapshots import SnapshotTable

FIRST_REASON_COLUMN = "first_reason"


@dataclass(frozen=True)
class ReplayableQuarantine:
    """The accepted table and replayable quarantine for an entity with a foreign key to employees.

    An order is quarantined if its date is missing or in the future, or if its employee has not been ingested yet.
    """

    lake: Lake
    entity: Entity

    def accepted(self) -> DataFrame | None:
        return self.lake.read_runs(SILVER, f"{self.entity.name}_accepted")

    def held(self) -> DataFrame:
        return self._quarantine().read()

    def admit(self, orders_df: DataFrame, employees_df: DataFrame, run: Run) -> None:
        """Validate bronze rows as of their ingestion time and accept or quarantine them. A rerun replaces its rows."""
        quarantine = self._quarantine()
        incoming_df = orders_df.select(*self.entity.columns, INGEST_TS_COLUMN)
        with cached(
            self._judge(
                incoming_df,
                employees_df,
                calendar_date(INGEST_TS_COLUMN),
                col("_known_since") <= col(INGEST_TS_COLUMN),
            )
        ) as validated_df:
            self._accept(ValidationResult(validated_df).valid, run.id)
            audit_columns = {
                FIRST_REASON_COLUMN: col(REASON_COLUMN),
                "quarantine_ts": run.timestamp(),
                "run_id": lit(run.id),
            }
            rejected_df = ValidationResult(validated_df).rejected.withColumns(
                audit_columns
            )
            is_current_run = col("run_id") == run.id
            if quarantine.read().filter(is_current_run).isEmpty():
                quarantine.append(rejected_df)
            else:
                quarantine.replace(
                    quarantine.read().filter(~is_current_run).unionByName(rejected_df)
                )

    def replay(self, employees_df: DataFrame, as_of_date: dt.date) -> DataFrame:
        """Revalidate the quarantined rows and return each with its ``replay_reason`` and ``released`` flag.

        Released rows are written under the quarantine version they came from. This makes retries
        idempotent: restarting an interrupted replay overwrites those rows instead of duplicating them.
        """
        quarantine = self._quarantine()
        version = quarantine.manifest()["version"]
        validated_df = self._judge(
            quarantine.read().drop(REASON_COLUMN),
            employees_df,
            lit(as_of_date),
            col("_known_since").isNotNull(),
        )
        validation = ValidationResult(materialize(validated_df, "replay"))
        self._accept(validation.valid, f"replay_{version}")
        quarantine.replace(validation.rejected)
        return validation.rows.withColumn(
            "released", col(REASON_COLUMN).isNull()
        ).withColumnRenamed(REASON_COLUMN, "replay_reason")

    def _judge(
        self,
        orders_df: DataFrame,
        employees_df: DataFrame,
        max_date: Column,
        employee_exists: Column,
    ) -> DataFrame:
        first_seen_df = employees_df.groupBy("emp_id").agg(
            F.min(INGEST_TS_COLUMN).alias("_known_since")
        )
        validator = Validator(salted_join(orders_df, first_seen_df, ["emp_id"])).dates(
            self.entity.dates, max_date
        )
        validator.rule(ORPHAN_KEY.format("emp_id"), ~employee_exists.eqNullSafe(True))
        return validator.check().rows.select(*orders_df.columns, REASON_COLUMN)

    def _accept(self, valid_df: DataFrame, run_id: str) -> None:
        self.lake.add_run(
            valid_df.select(*self.entity.columns, INGEST_TS_COLUMN),
            SILVER,
            f"{self.entity.name}_accepted",
            run_id,
        )

    def _quarantine(self) -> SnapshotTable:
        schema = StructType(list(self.entity.schema)).add(
            INGEST_TS_COLUMN, TimestampNTZType()
        )
        schema.add(FIRST_REASON_COLUMN, "string").add(REASON_COLUMN, "string").add(
            "quarantine_ts", TimestampNTZType()
        )
        path = self.lake.path(QUARANTINE, f"{self.entity.name}_held")
        return SnapshotTable(
            self.lake.spark, path, schema.add("run_id", "string"), regroup=True
        )
