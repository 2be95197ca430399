"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts.

All identifiers and malformed records in these tests are synthetic.
"""

import datetime as dt
import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake.queries import DEMO, ready_made
from clinlake.sinks.lake import QUARANTINE, Lake
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sources.landing import Folder
from clinlake.streaming import jobs, ledger, orders, silver
from clinlake.streaming.jobs import read_parquet_stream
from tests.comparing import list_data_files, rows

INPUTS = {
    "stream_ingest": ["landing_files"],
    "stream_silver_upsert": ["employee_master"],
    "stream_daily_kpis": ["lab_results"],
    "stream_order_result_match": ["test_master", "lab_results"],
    "stream_overdue_orders": ["test_master"],
    "stream_dq_alerts": ["test_master"],
    "stream_hl7_abnormal": ["hl7_messages"],
}


def test_table_and_checkpoint_contain_no_plaintext_pii(spark, awkward_dir, tmp_path):
    ready_made()["stream_silver_upsert"](
        spark, awkward_dir, replace(DEMO, lake_path=str(tmp_path))
    )
    for file in filter(Path.is_file, tmp_path.rglob("*")):
        content = str(
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert not any(
            pii in content for pii in ("900-11-2222", "@mail.example", "555-010-")
        )


def test_ingests_new_files_as_they_arrive(spark, tmp_path, contracts, run):
    (folder := tmp_path / "landing" / "test_master").mkdir(parents=True)
    (folder / "a.csv").write_text(
        "test_id,order_date,status\nT1,2025-06-01 08:00:00,Completed\nT2,,Ordered"
    )
    file_stream = Folder(spark, str(folder.parent)).arrivals("test_master")
    job = silver.ingest_files(
        file_stream, contracts["test_master"], run, str(tmp_path / "home")
    )
    assert rows(job.catch_up(), "test_id", "status") == [("T1", "Completed")]

    (folder / "b.csv").write_text(
        "status,test_id,order_date\nOrdered,T3,2025-06-02 08:00:00\nOrdered,T4"
    )
    query = job.start("1 second")
    query.processAllAvailable()
    query.stop()
    assert rows(job.read(), "test_id", "object_key") == [
        ("T1", "test_master/a.csv"),
        ("T3", "test_master/b.csv"),
    ]
    quarantine_df = Lake(spark, job.home).read_runs(QUARANTINE, "test_master")
    assert rows(quarantine_df, "quarantine_reason") == [
        ("CORRUPT_RECORD",),
        ("TEMPORAL_VIOLATION",),
    ]


def test_running_stream_advances_run_date_and_ingests_old_files(
    spark, tmp_path, contracts, run, monkeypatch
):
    (folder := tmp_path / "landing" / "test_master").mkdir(parents=True)
    file_stream = Folder(spark, str(folder.parent), large_file_bytes=10).arrivals(
        "test_master"
    )
    job = silver.ingest_files(
        file_stream, contracts["test_master"], run, str(tmp_path / "home")
    )
    query = job.start("1 second")
    for days, test_id in enumerate(["early", "on time"]):
        monkeypatch.setattr(
            jobs,
            "utc_now",
            lambda days=days: dt.datetime(2025, 6, 30) + dt.timedelta(days=days),
        )
        (file := tmp_path / f"{days}.csv").write_text(
            f"test_id,order_date\n{test_id},2025-07-01 08:00:00"
        )
        os.utime(file, (0, time.time() - days * 30 * 86_400))
        file.rename(folder / file.name)
        query.processAllAvailable()
    query.stop()
    assert rows(job.read(), "test_id") == [("on time",)]


@pytest.mark.parametrize(
    "name",
    ["stream_silver_upsert", "stream_overdue_orders", "stream_order_result_match"],
)
def test_small_batch_has_bounded_write_amplification(spark, sample_dir, tmp_path, name):
    def ingest_and_count_stored_rows(row_slice):
        for table in INPUTS[name]:
            source_table = pq.read_table(f"{sample_dir}/{table}.parquet").sort_by(
                "ingest_ts"
            )
            (folder := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                source_table[row_slice], folder / f"{row_slice.start}.parquet"
            )
        ready_made()[name](
            spark, str(tmp_path), replace(DEMO, lake_path=str(tmp_path / "lake"))
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "lake")
        )

    initial_count = ingest_and_count_stored_rows(slice(0, -40))
    assert (
        initial_count > 700
        and 0 < ingest_and_count_stored_rows(slice(-40, None)) - initial_count <= 3 * 40
    )


def test_change_log_is_compacted_when_changes_exceed_base_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "TARGET_FILE_BYTES", 0)
    change_log = ledger.ChangeLog(
        spark.range(0), str(tmp_path), lambda changes_df: changes_df.distinct()
    )
    for batch_id in [0, 1, 1, 2, 3, 4]:
        change_log.add(spark.range(1_000, numPartitions=1), batch_id)
    assert change_log.read().count() == 1_000
    assert SnapshotTable.open(spark, str(tmp_path)).read().count() <= 2_000


def test_order_becomes_overdue_and_clears_when_completed(spark, tmp_path, contracts):
    entity = contracts["test_master"]
    source = str(tmp_path / "orders")

    def ingest_and_get_overdue(test_id, status, day):
        row = (test_id, status, dt.datetime(2025, 6, 1), dt.datetime(2025, 6, day))
        schema = "test_id string, status string, order_date timestamp_ntz, ingest_ts timestamp_ntz"
        order_df = spark.createDataFrame([], entity.schema).unionByName(
            spark.createDataFrame([row], schema), True
        )
        order_df.coalesce(1).write.parquet(source, mode="append")
        job = orders.track_overdue_orders(
            read_parquet_stream(spark, source),
            entity,
            DEMO.run_date,
            str(tmp_path / "home"),
        )
        return rows(job.catch_up(), "test_id", "days_open")

    assert ingest_and_get_overdue("T1", "Ordered", day=8) == []
    assert ingest_and_get_overdue(None, "Ordered", day=9) == [("T1", 8)]
    assert ingest_and_get_overdue("T1", "Completed", day=10) == []
