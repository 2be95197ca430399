"""Incrementally refresh the test-order fact table without a full rebuild."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    struct,
    when,
)

from clinlake.contracts import Contracts, Entity
from clinlake.functions.clinical import is_open
from clinlake.functions.dates import calendar_date
from clinlake.marts import orders
from clinlake.operators.dedup import INGEST_TS_COLUMN, get_latest_records
from clinlake.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, lookup_join
from clinlake.plans.medallion import RESULTS, TESTS
from clinlake.session import run_concurrently
from clinlake.sinks.scratch import materialize
from clinlake.sinks.snapshots import SnapshotTable

KEY_COLUMNS = ["test_id", "result_id"]
VALUE_COLUMNS = [
    "order_dt",
    "status",
    "result_status",
    "result_value",
    "tat_days",
    "is_overdue",
]
_ORDER_COLUMNS = ["test_id", "order_date", "status"]
_RESULT_COLUMNS = [*KEY_COLUMNS, "result_date", "result_status", "result_value"]


@dataclass(frozen=True)
class IncrementalFact:
    """A fact table at ``path``, partitioned by ``order_dt`` and built from append-only bronze tests and results.

    The table stores its run date and ingestion watermarks. Loads must be committed to
    bronze atomically and in ``ingest_ts`` order.
    """

    path: str
    contracts: Contracts

    def rebuild(
        self, tests: DataFrame, results: DataFrame, run_date: dt.date
    ) -> SnapshotTable:
        """Recompute the fact table from all source rows and overwrite it."""
        fact_df = self._fact(
            tests, results, run_date, find_hot_keys(results, ["test_id"])
        )
        table = self._table(fact_df)
        table.replace(fact_df, **_get_watermarks(tests, results, run_date))
        return table

    def refresh(
        self, tests: DataFrame, results: DataFrame, run_date: dt.date
    ) -> DataFrame:
        """Recompute the affected tests, overwrite the changed partitions, and return the change set.

        ``INSERT`` and ``UPDATE`` rows carry the new values; ``DELETE`` rows carry the old values.
        """
        table = self._table(self._fact(tests, results, run_date, NO_HOT_KEYS))
        if not (watermarks := table.manifest()["notes"]):
            raise ValueError(
                f"there is no fact at {self.path} to refresh; rebuild it first"
            )
        steps = [partial(self._changes, table, watermarks), _get_watermarks]
        changes_df, new_watermarks = run_concurrently(
            table.spark, lambda step: step(tests, results, run_date), steps
        )

        order_dates_df = changes_df.select(
            explode(array("old.order_dt", "new.order_dt")).alias("order_dt")
        ).dropna()
        changed_partitions = table.partitions_of(order_dates_df)
        unchanged_df = lookup_join(
            _to_key_value_structs(table.read(changed_partitions), "new"),
            changes_df.select("key"),
            ["key"],
            "left_anti",
        )
        merged_df = unchanged_df.union(
            changes_df.select("key", "new").dropna(subset=["new"])
        ).select("key.*", "new.*")
        table.replace(merged_df, changed_partitions, **new_watermarks)

        change_type = (
            when(col("old").isNull(), "INSERT")
            .when(col("new").isNull(), "DELETE")
            .otherwise("UPDATE")
        )
        change_values_df = changes_df.withColumn("row", coalesce("new", "old"))
        return change_values_df.select(
            "key.*", change_type.alias("change_type"), "row.*"
        )

    def _changes(
        self,
        table: SnapshotTable,
        watermarks: dict,
        tests: DataFrame,
        results: DataFrame,
        run_date: dt.date,
    ) -> DataFrame:
        """Return the ``key`` and the ``old`` and ``new`` values of each changed fact row.

        Each bronze table is scanned twice: first its keys and dates to detect changes, then all versions of the
        affected records. Only the fact partitions of the affected tests are read.
        """
        start_date, end_date = sorted(
            [dt.date.fromisoformat(watermarks["run_date"]), run_date]
        )

        def needs_refresh(entity: Entity) -> Column:
            condition = col(INGEST_TS_COLUMN) > lit(
                watermarks[entity.name] or "0001-01-01"
            ).cast("timestamp_ntz")
            for column in entity.dates:
                condition |= _is_in_date_range(column, start_date, end_date)
            return condition

        grace_period = dt.timedelta(days=self.contracts.overdue_days + 1)
        overdue_changed = is_open() & _is_in_date_range(
            "order_date", start_date - grace_period, end_date - grace_period
        )
        changed_test_ids_df = _materialize_distinct_values(
            tests.filter(needs_refresh(self.contracts[TESTS]) | overdue_changed),
            "test_id",
        )
        flagged_df = results.select(
            *KEY_COLUMNS, needs_refresh(self.contracts[RESULTS]).alias("is_news")
        )
        flagged_df = lookup_join(
            flagged_df,
            changed_test_ids_df.withColumn("test_changed", lit(True)),
            ["test_id"],
        )
        changed_result_ids_df = _materialize_distinct_values(
            flagged_df.filter("is_news OR test_changed"), "result_id"
        )
        result_versions_df = self._versions(
            results, RESULTS, _RESULT_COLUMNS, changed_result_ids_df
        )

        # A correction can reassign a result to another test, so include the test_id of every version.
        affected_test_ids_df = _materialize_distinct_values(
            changed_test_ids_df.union(result_versions_df.select("test_id")), "test_id"
        )
        order_versions_df = self._versions(
            tests, TESTS, _ORDER_COLUMNS, affected_test_ids_df
        )
        partitions = table.partitions_of(
            order_versions_df.select(calendar_date("order_date").alias("order_dt"))
        )
        old_df = materialize(
            lookup_join(
                table.read(partitions), affected_test_ids_df, ["test_id"], "left_semi"
            ),
            "old-facts",
        )
        unchanged_results_df = lookup_join(
            old_df.dropna(subset=["result_id"]),
            changed_result_ids_df,
            ["result_id"],
            "left_anti",
        )
        unchanged_results_df = unchanged_results_df.withColumn(
            "result_date", date_add("order_dt", col("tat_days").cast("int"))
        )
        hot_tests = find_hot_keys(
            result_versions_df.select("test_id").union(old_df.select("test_id")),
            ["test_id"],
        )
        new_df = self._fact(
            order_versions_df,
            result_versions_df,
            run_date,
            hot_tests,
            unchanged_results_df,
        )
        return materialize(_get_changed_rows(old_df, new_df), "changes")

    def _versions(
        self,
        bronze_df: DataFrame,
        entity_name: str,
        required_columns: list[str],
        keys_df: DataFrame,
    ) -> DataFrame:
        """Return all record versions for the given keys, including the columns needed for deduplication."""
        columns = self.contracts[entity_name].columns
        projected_df = bronze_df.select(
            INGEST_TS_COLUMN, *columns[: max(map(columns.index, required_columns)) + 1]
        )
        return materialize(
            lookup_join(projected_df, keys_df, keys_df.columns, "left_semi"), "versions"
        )

    def _table(self, fact_df: DataFrame) -> SnapshotTable:
        return SnapshotTable(
            fact_df.sparkSession, self.path, fact_df.schema, "order_dt", regroup=True
        )

    def _fact(
        self,
        tests: DataFrame,
        results: DataFrame,
        run_date: dt.date,
        hot_tests: HotKeys,
        unchanged_results_df: DataFrame | None = None,
    ) -> DataFrame:
        tests = get_latest_records(
            tests, self.contracts[TESTS], run_date, _ORDER_COLUMNS
        )
        results = get_latest_records(
            results, self.contracts[RESULTS], run_date, _RESULT_COLUMNS
        )
        if unchanged_results_df is not None:
            results = results.unionByName(unchanged_results_df.select(*_RESULT_COLUMNS))
        joined_df = orders.with_results(tests, results, hot_tests)
        return orders.with_measures(
            joined_df, run_date, self.contracts.overdue_days
        ).select(*KEY_COLUMNS, *VALUE_COLUMNS)


def _is_in_date_range(column: str, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether the column's date is in ``(start_date, end_date]``. Plain comparisons allow data skipping."""
    lower_bound, upper_bound = (
        lit(bound + dt.timedelta(days=1)) for bound in (start_date, end_date)
    )
    return (col(column) >= lower_bound) & (col(column) < upper_bound)


def _get_watermarks(
    tests: DataFrame, results: DataFrame, run_date: dt.date
) -> dict[str, str | None]:
    def get_max_ingest_ts(entity_name: str, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.agg(lit(entity_name), F.max(INGEST_TS_COLUMN).cast("string"))

    watermarks = dict(
        get_max_ingest_ts(TESTS, tests)
        .union(get_max_ingest_ts(RESULTS, results))
        .collect()
    )
    return {"run_date": run_date.isoformat(), **watermarks}


def _materialize_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Materialize a column's distinct values so that Spark knows their size and can choose a broadcast join."""
    return materialize(df.select(column).distinct(), column)


def _to_key_value_structs(fact_df: DataFrame, value_alias: str) -> DataFrame:
    """Pack the key and value columns into structs, whose fields compare null-safely."""
    return fact_df.select(
        struct(*KEY_COLUMNS).alias("key"), struct(*VALUE_COLUMNS).alias(value_alias)
    )


def _get_changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        _to_key_value_structs(old_df, "old")
        .join(_to_key_value_structs(new_df, "new"), "key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
    )
