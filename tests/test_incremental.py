"""Test that incremental loads match a full rebuild regardless of input batching, ordering or redelivery."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, to_date

from clinlake.operators.dedup import get_latest_records, has_valid_key_and_dates
from clinlake.operators.history import build_scd2_history
from clinlake.plans import star_schema
from clinlake.plans.merges import merge_scd2_history, upsert
from clinlake.plans.refresh import IncrementalFact
from clinlake.plans.replay import ReplayableQuarantine
from clinlake.queries import DEMO, Dataset, claims
from clinlake.sinks.lake import GOLD, QUARANTINE, Lake
from clinlake.sinks.snapshots import SnapshotTable
from tests.comparing import assert_same_rows, rows


def split_out_of_order_increments(df):
    """Return three increments: the latest batches first, then the remaining rows split by row hash."""
    is_recent = col("batch_id") >= 6
    has_odd_hash = F.hash(*df.columns) % 2 != 0
    return [
        df.filter(is_recent),
        df.filter(~is_recent & has_odd_hash),
        df.filter(~is_recent & ~has_odd_hash),
    ]


@pytest.fixture
def stopped_commit(monkeypatch):
    def fail_commit(*_):
        raise RuntimeError("stopped on purpose")

    def run_with_commit_failure(action):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="on purpose"
        ):
            patch.setattr(SnapshotTable, "_commit", fail_commit)
            action()

    return run_with_commit_failure


def test_upsert(either_session, awkward_dir, tmp_path, contracts, run, stopped_commit):
    results = Dataset(either_session, awkward_dir, DEMO).table("lab_results")
    entity = contracts["lab_results"]
    lake = Lake(either_session, str(tmp_path))
    first, second, third = split_out_of_order_increments(results)
    before = rows(upsert(first, entity, lake, run))
    stopped_commit(lambda: upsert(second, entity, lake, run))
    assert rows(upsert(first, entity, lake, run)) == before

    for increment in (
        second,
        third,
        second,
        results.filter("batch_id BETWEEN 4 AND 7"),
    ):
        merged = upsert(increment, entity, lake, run)
    valid_results = results.filter(has_valid_key_and_dates(entity, run.date))
    assert_same_rows(
        merged.select(entity.columns), get_latest_records(results, entity, run.date)
    )
    assert rows(merged, "result_id", "first_ingest_ts") == rows(
        valid_results.groupBy("result_id").agg(F.min("ingest_ts"))
    )
    assert (
        lake.read_runs(QUARANTINE, entity.name).count()
        == results.count() - valid_results.count()
    )


def test_scd2_merge_splits_versions_for_late_arriving_rows(
    either_session, awkward_dir, tmp_path
):
    tests = Dataset(either_session, awkward_dir, DEMO).table("test_master")
    tracked_columns = ["provider_name"]
    for increment in [
        *split_out_of_order_increments(tests),
        tests.filter("batch_id = 3"),
    ]:
        history = merge_scd2_history(
            increment, ["test_id"], tracked_columns, str(tmp_path)
        )
    assert_same_rows(
        history, build_scd2_history(tests, ["test_id"], "ingest_ts", tracked_columns)
    )

    assert_same_rows(
        merge_scd2_history(
            split_out_of_order_increments(tests)[0],
            ["test_id"],
            tracked_columns,
            str(tmp_path),
        ),
        history,
    )


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path, contracts):
    def build_bronze_table(name, columns, records):
        df = spark.createDataFrame(records, [*columns, "ingest_ts"])
        timestamp_columns = {
            column: concat(lit("2025-06-"), column).cast("timestamp_ntz")
            for column in df.columns[-2:]
        }
        return spark.createDataFrame([], contracts[name].schema).unionByName(
            df.withColumns(timestamp_columns), True
        )

    order_records = [("same", "Completed", 1, 9), ("aging", "Ordered", 8, 9)]
    order_records += [("moved", "Completed", 2, 9), ("moved", "Completed", 3, 11)]
    tests = build_bronze_table(
        "test_master",
        ["test_id", "status", "order_date"],
        [*order_records, ("gains", "Completed", 4, 9)],
    )
    result_records = [("R1", "moved", 5, 9), ("R1", "gains", 5, 12)]
    results = build_bronze_table(
        "lab_results", ["result_id", "test_id", "result_date"], result_records
    )
    fact = IncrementalFact(str(tmp_path), contracts)
    in_initial_load = F.day("ingest_ts") <= 10
    table = fact.rebuild(
        tests.filter(in_initial_load),
        results.filter(in_initial_load),
        dt.date(2025, 6, 10),
    )
    partitions_before = table.manifest()["partitions"]

    assert rows(
        fact.refresh(tests, results, DEMO.run_date),
        "test_id",
        "result_id",
        "change_type",
    ) == [
        ("aging", None, "UPDATE"),
        ("gains", None, "DELETE"),
        ("gains", "R1", "INSERT"),
        ("moved", None, "INSERT"),
        ("moved", "R1", "DELETE"),
    ]
    partitions_after = table.manifest()["partitions"]
    assert sorted(partitions_after) == [
        "2025-06-01",
        "2025-06-03",
        "2025-06-04",
        "2025-06-08",
    ]
    assert [
        day
        for day in partitions_after
        if partitions_after[day] == partitions_before.get(day)
    ] == ["2025-06-01"]
    assert fact.refresh(tests, results, DEMO.run_date).isEmpty()
    assert table.manifest()["partitions"] == partitions_after


def test_incremental_refresh_matches_full_rebuild(
    strained, awkward_dir, tmp_path, contracts
):
    dataset = Dataset(strained, awkward_dir, DEMO)
    initial_run_date = dt.date(2025, 4, 20)
    tests = dataset.table("test_master")
    results = dataset.table("lab_results")
    in_initial_load = to_date("ingest_ts") <= initial_run_date
    fact = IncrementalFact(f"{tmp_path}/refreshed", contracts)
    table = fact.rebuild(
        tests.filter(in_initial_load), results.filter(in_initial_load), initial_run_date
    )
    fact.refresh(tests, results, DEMO.run_date)
    rebuilt = IncrementalFact(f"{tmp_path}/rebuilt", contracts).rebuild(
        tests, results, DEMO.run_date
    )
    assert_same_rows(table.read(), rebuilt.read())


def test_quarantine_replay_releases_rows_exactly_once(
    spark, awkward_dir, lake, contracts, run, stopped_commit
):
    dataset = Dataset(spark, awkward_dir, DEMO)
    quarantine = ReplayableQuarantine(lake, contracts["test_master"])
    tests = dataset.table("test_master").drop("batch_id")
    employees = dataset.table("employee_master")
    early_batch = tests.filter("ingest_ts < '2025-05-01'")
    late_batch = tests.filter("ingest_ts >= '2025-05-01'")
    for orders, run_id in [
        (early_batch, "early"),
        (late_batch, "late"),
        (early_batch, "early"),
    ]:
        quarantine.admit(orders, employees, replace(run, id=run_id))
    stopped_commit(lambda: quarantine.replay(employees, run.date))
    replayed = quarantine.replay(employees, run.date)
    assert not replayed.filter("released").isEmpty()
    assert quarantine.replay(employees, run.date).filter("released").isEmpty()
    assert rows(quarantine.held(), "quarantine_reason") == rows(
        replayed.filter("NOT released"), "replay_reason"
    )
    assert_same_rows(
        quarantine.accepted()
        .select(tests.columns)
        .union(quarantine.held().select(tests.columns)),
        tests,
    )


def test_claims_marts_match_report_queries(spark, awkward_dir, lake):
    dataset = Dataset(spark, awkward_dir, DEMO)
    employees = dataset.current("employee_master")
    star_schema.build_star_schema(
        dataset.current("claims"), employees, dataset.table("providers"), lake
    )
    assert_same_rows(
        lake.read(GOLD, "claims_cost"), claims.claims_cost(spark, awkward_dir)
    )
    assert_same_rows(
        lake.read(GOLD, "readmissions"), claims.readmissions(spark, awkward_dir)
    )
    patients = lake.read(GOLD, star_schema.PATIENT_DIM_TABLE)
    assert patients.count() == employees.count() + 1
    assert {"ssn", "email", "phone_number"}.isdisjoint(patients.columns)
