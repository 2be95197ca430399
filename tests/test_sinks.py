"""Check that written data round-trips and that failed writes are never treated as committed."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, date_add, lit, raise_error, rand

from clinlake import cli
from clinlake.session import run_concurrently, override_conf
from clinlake.sinks import scratch, snapshots
from clinlake.sinks.catalog import register_table
from clinlake.sinks.compaction import compact
from clinlake.sinks.lake import GOLD, QUARANTINE
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sinks.tables import UncommittedTableError, read_table, write_json_lines
from tests.comparing import assert_same_rows, list_data_files, rows

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def inject_failure(df):
    return df.filter(assert_true(rand() < 0, INJECTED_FAILURE_MESSAGE).isNull())


def test_edge_case_partition_values_round_trip(spark, lake):
    statuses = [
        "Done",
        "done",
        "007",
        "",
        " ",
        None,
        "a/b=c%",
        "é" * 200,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = spark.createDataFrame(
        [(status, 1) for status in statuses], "status string, id int"
    )
    assert_same_rows(lake.publish(df, GOLD, "t", partition_by=["status"]), df)
    for file in list_data_files(lake.base_path):
        assert file.parent.name.startswith("status=")
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_overwrite_drops_existing_partitions_and_append_preserves_them(spark, lake):
    df = spark.range(4).selectExpr("id", "id AS part")
    with override_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        lake.write(df, GOLD, "t", partition_by=["part"])
        assert (
            lake.publish(df, GOLD, "t", partition_by=["part"], append=True).count() == 8
        )
        overwritten_df = lake.publish(df.limit(0), GOLD, "t", partition_by=["part"])
    assert overwritten_df.isEmpty() and overwritten_df.dtypes == df.dtypes


def test_max_files_limits_file_count_and_splits_skewed_partitions(spark, lake):
    df = spark.range(9_000, numPartitions=12).selectExpr("id", "id % 10 = 0 AS rare")
    lake.write(df, GOLD, "flat", max_files=3)
    lake.write(df, GOLD, "split", partition_by=["rare"], max_files=4)
    assert len(list_data_files(lake.path(GOLD, "flat"))) == 3
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(lake.path(GOLD, "split"))
    ]
    assert len(row_counts) <= 5 and sum(row_counts) == 9_000 and max(row_counts) < 3_500


def test_long_partition_values_round_trip_through_parquet_and_sql(spark, lake):
    safe = ["x" * 65, "x" * 248, "/" * 82]
    unsafe = ["x" * 249, "/" * 83, "", "a\0b"]
    df = spark.createDataFrame(
        [(status, 1) for status in [*safe, *unsafe, None]], "status string, id int"
    )
    path = lake.write(df, GOLD, "t", partition_by=["status"])
    assert rows(spark.read.parquet(path).dropna(subset=["status"]), "status") == [
        (status,) for status in sorted(safe)
    ]
    register_table(spark, "long_statuses", path, ["status"])
    assert_same_rows(spark.sql("SELECT * FROM long_statuses"), df)
    list_data_files(f"{path}/status={safe[1]}")[0].write_text(
        "made unreadable for the test"
    )
    assert rows(
        spark.sql("SELECT id FROM long_statuses WHERE status IN (?, '')", [safe[0]])
    ) == [(1,), (1,)]


@pytest.mark.parametrize("append", [False, True])
def test_failed_write_is_uncommitted_and_preserves_existing_data(spark, lake, append):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        lake.write(inject_failure(spark.range(5)), GOLD, "t", append=append)
    with pytest.raises(UncommittedTableError):
        lake.read(GOLD, "t")
    lake.write(spark.range(5), GOLD, "t", run_id="first", append=append)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        lake.write(
            inject_failure(spark.range(9)), GOLD, "t", run_id="second", append=append
        )
    assert lake.has(GOLD, "t", "first") and not lake.has(GOLD, "t", "second")
    assert lake.read(GOLD, "t").count() == 5


def test_read_runs_skips_uncommitted_runs_and_merges_schemas(spark, lake):
    lake.add_run(
        spark.range(3).withColumn("line_hash", lit("x")), QUARANTINE, "t", "007"
    )
    lake.add_run(spark.range(1), QUARANTINE, "t", "later")
    spark.range(5).write.parquet(f"{lake.path(QUARANTINE, 't')}/run_id=stopped")
    assert rows(lake.read_runs(QUARANTINE, "t"), "run_id", "line_hash") == [
        *[("007", "x")] * 3,
        ("later", None),
    ]


def test_quarantine_overwrites_only_records_from_same_run(spark, lake, run):
    lake.quarantine(spark.range(0), "t", run)
    assert not Path(lake.base_path).exists()
    for rejected_count, run_id in [
        (3, "first"),
        (2, "second"),
        (4, "first"),
        (1, "third"),
        (0, "third"),
    ]:
        lake.quarantine(spark.range(rejected_count), "t", replace(run, id=run_id))
    counts_by_run = Counter(
        rows(lake.read_runs(QUARANTINE, "t"), "run_id", "quarantine_ts")
    )
    assert counts_by_run == {
        ("first", run.started_at): 4,
        ("second", run.started_at): 2,
    }


@pytest.fixture
def numbers(spark):
    return spark.range(9).selectExpr("id", "nullif(id % 3, 2) AS part")


@pytest.fixture
def table(spark, tmp_path, numbers):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path / "table"), numbers.schema, "part"
    )
    snapshot_table.replace(numbers, step=1)
    return snapshot_table


def test_replaces_only_specified_partitions(table, numbers):
    previous_df = table.read()
    unchanged_folders = table.manifest()["partitions"]["1"]
    table.replace(
        numbers.filter("id = 0"), table.partitions_of(numbers.filter("id IN (0, 2)"))
    )
    assert rows(table.read(), "id") == [(0,), (1,), (4,), (7,)]
    assert table.manifest()["partitions"].keys() == {"0", "1"}
    assert table.manifest()["partitions"]["1"] == unchanged_folders
    assert len(table.superseded_folders()) == 2
    assert_same_rows(previous_df, numbers)


def test_failed_update_preserves_previous_version(table, numbers):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(inject_failure(numbers), step=2)
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(numbers, ["0"], step=3)
    Path(table.path, "_versions", f"{2:012}.json").write_text('{"version": 2, "parti')
    assert_same_rows(table.read(), numbers)
    assert table.note("step") == 1
    table.replace(numbers.limit(1), step=4)
    assert (table.read().count(), table.note("step")) == (1, 4)


def test_appends_are_compacted_to_stay_within_folder_limit(table, numbers, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_PARTITION", 2)
    for _ in range(4):
        table.append(numbers.filter("part = 0"))
    assert table.read().count() == 9 + 4 * 3
    assert max(map(len, table.manifest()["partitions"].values())) <= 2


def test_appends_do_not_rewrite_large_folders(spark, table, numbers, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(snapshots, "TARGET_FILE_BYTES", 50_000)
    table.replace(spark.range(50_000).selectExpr("id", "0L AS part"))
    [large_folder] = table.manifest()["partitions"]["0"]
    for _ in range(4):
        table.append(numbers.filter("part = 0"))
    assert table.read().count() == 50_000 + 4 * 3
    assert (
        large_folder in (folders := table.manifest()["partitions"]["0"])
        and len(folders) <= 3
    )


def test_cli_lists_superseded_folders(spark, lake, tmp_path, table, numbers, capsys):
    table.replace(numbers)
    for _ in range(3):
        current_df = lake.publish(numbers, GOLD, "t")
    cli.main(["superseded", str(tmp_path)])
    superseded = {
        file
        for folder in capsys.readouterr().out.splitlines()
        for file in list_data_files(folder)
    }
    referenced = {
        Path(file.removeprefix("file://"))
        for df in (current_df, table.read())
        for file in df.inputFiles()
    }
    assert superseded == set(list_data_files(tmp_path)) - referenced


def test_compaction_merges_small_files_and_splits_large_ones(either_session, tmp_path):
    src = str(tmp_path / "old")
    dst = str(tmp_path / "new")
    target_bytes = 200_000
    df = either_session.range(12_000).selectExpr(
        "nullif(id % 9, 0) AS n", "sha2(string(id), 256) AS text"
    )
    df.withColumn("part", lit(1)).repartition(40).write.partitionBy("part").parquet(src)
    df.withColumn("part", lit(2)).coalesce(1).write.partitionBy("part").parquet(
        src, mode="append"
    )
    compact(either_session.read.parquet(src), dst, ["part"], target_bytes)
    assert_same_rows(read_table(either_session, dst), either_session.read.parquet(src))
    for part in ("part=1", "part=2"):
        before, after = (
            [file.stat().st_size for file in list_data_files(f"{root}/{part}")]
            for root in (src, dst)
        )
        assert 1 < len(after) <= 1 + sum(before) // target_bytes
        assert max(after) <= 2 * target_bytes


def test_compaction_writes_without_sorting(spark, tmp_path):
    src = str(tmp_path / "old")
    dst = str(tmp_path / "new")
    spark.range(100).selectExpr("id", "id % 2 AS part").write.partitionBy(
        "part"
    ).parquet(src)
    compact(spark.read.parquet(src), dst, ["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert dst in plan and "WriteFiles" in plan and "Sort" not in plan


def test_registered_table_supports_partition_pruning(spark, lake):
    days_df = spark.range(5).select(
        "id", date_add(lit(dt.date(2025, 3, 1)), col("id").cast("int")).alias("day")
    )
    for name in ("served", "other"):
        lake.write(days_df, GOLD, name, partition_by=["day"])
    register_table(spark, "served_days", lake.path(GOLD, "served"), ["day"])
    list_data_files(lake.path(GOLD, "served"))[0].write_text(
        "made unreadable for the test"
    )
    assert rows(spark.sql("SELECT id FROM served_days WHERE day >= '2025-03-04'")) == [
        (3,),
        (4,),
    ]
    with pytest.raises(ValueError, match="already stands for"):
        register_table(spark, "served_days", lake.path(GOLD, "other"), ["day"])


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    files = scratch.materialize(spark.range(3), "probe").inputFiles()
    assert files and all(
        scratch.shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_writes_restore_session_conf(spark, lake):
    original_conf = spark.conf.getAll
    df = spark.range(4).selectExpr("id", "id AS part")
    run_concurrently(
        spark,
        lambda name: lake.publish(df, GOLD, name, partition_by=["part"]),
        "abcdef",
    )
    assert spark.conf.getAll == original_conf


def test_opens_snapshot_table_from_path(spark, table, numbers, tmp_path):
    assert_same_rows(SnapshotTable.open(spark, table.path).read(), numbers)
    with pytest.raises(UncommittedTableError):
        SnapshotTable.open(spark, str(tmp_path / "nothing"))


def test_cli_compaction_preserves_partition_values(spark, tmp_path):
    df = spark.range(50, numPartitions=5).selectExpr(
        "id", "if(id % 2 = 0, '007', NULL) AS site"
    )
    df.write.partitionBy("site").parquet(f"{tmp_path}/old")
    cli.main(
        ["compact", f"{tmp_path}/old", f"{tmp_path}/new", "--partition-by", "site"]
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/new"), df)
    assert (
        len(list_data_files(tmp_path / "old")),
        len(list_data_files(tmp_path / "new")),
    ) == (10, 2)


def test_previous_json_export_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "export")
    write_json_lines(spark.range(1), path)
    with pytest.raises(Exception, match="stopped"):
        write_json_lines(
            spark.range(1).select(raise_error("stopped").cast("long").alias("id")), path
        )
    assert rows(spark.read.text(path)) == [('{"id":0}',)]

    assert rows(write_json_lines(spark.range(1, 2), path)) == [('{"id":1}',)]
    assert (
        "".join(file.read_text() for file in list_data_files(tmp_path / "_superseded"))
        == '{"id":0}\n'
    )
