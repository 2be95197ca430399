"""End-to-end tests for the batch job: output tables, reruns, recovery, arrival notifications and the CLI."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake import cli
from clinlake.contracts import FACT, OBSERVATIONS, SUMMARY
from clinlake.marts import orders
from clinlake.plans import arrivals, bronze, declared, medallion
from clinlake.plans.medallion import MedallionJob
from clinlake.plans.merges import upsert
from clinlake.plans.run_log import RunLog
from clinlake.plans.silver import build_silver
from clinlake.queries import DEMO, Dataset, batch, ready_made
from clinlake.sinks import files as control_files
from clinlake.sinks.lake import AUDIT, BRONZE, GOLD, QUARANTINE, SILVER, Lake
from clinlake.sources.landing import Folder
from tests.comparing import list_data_files, rows

# All people, identifiers and malformed lines are synthetic test data.
FILES = {
    "employee_master/staff.csv": [
        "emp_id,statecode,created_date,ssn,email,phone_number",
        "E1,OR,2024-05-01 08:00:00,900-11-2222,ida@staff.example,555-010-0001",
        "E2,VT,2052-05-01 08:00:00,900-33-4444,bo@staff.example,555-010-0002",
        "E3,900-55-6666",
    ],
    "test_master/orders.csv": [
        "test_id,emp_id,order_date,status,amount",
        "T1,E1,2025-06-01 23:59:00,Completed,20.5",
        "T1,E1,2025-06-01 23:59:00,Completed,20.5",
        "T2,E2,2025-06-22 23:59:59,In Progress,",
        "T3,E1,2025-06-23 00:00:00,Ordered,",
        "T4,E1,2025-06-01 10:00:00,Completed,free",
    ],
    "lab_results/results.csv": [
        "result_id,test_id,emp_id,result_date,result_status,result_value",
        "R1,T1,E1,2025-06-02 00:01:00,Normal,4.5",
        "R2,T1,E1,2025-06-05 12:00:00,ABNORMAL,DETECTED",
    ],
}
EXPECTED_ROW_COUNTS = [
    ("gold", "fact_test_order", 4),
    ("gold", "fhir_observations", 2),
    ("gold", "health_summary_output", 3),
    ("quarantine", "employee_master", 2),
    ("quarantine", "lab_results", 0),
    ("quarantine", "test_master", 2),
    ("silver", "employee_master", 1),
    ("silver", "lab_results", 2),
    ("silver", "test_master", 3),
]


def write_landing_files(root: Path, files=FILES) -> str:
    for key, lines in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text("\n".join(lines))
    return str(root)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lake:
    base = write_landing_files(tmp_path_factory.mktemp("base"))
    salt_file = tmp_path_factory.mktemp("secret") / "salt"
    salt_file.write_text("made-up-salt\n")
    cli.main(
        [
            "batch",
            base,
            "--salt-file",
            str(salt_file),
            "--run-date",
            "2025-06-30",
            "--run-id",
            "nightly",
        ]
    )
    return Lake(spark, base)


@pytest.fixture
def zone(spark, tmp_path):
    return Folder(spark, write_landing_files(tmp_path / "landing"))


@pytest.fixture
def job(lake, contracts, run):
    return MedallionJob(lake, contracts, run)


@pytest.fixture
def broken_summary(monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(orders, "daily_summary", fail)
    return monkeypatch


def test_row_counts_reconcile_across_layers(built):
    assert rows(medallion.get_row_counts(built)) == EXPECTED_ROW_COUNTS
    reasons = rows(
        built.read_runs(QUARANTINE, "test_master"),
        "test_id",
        "quarantine_reason",
        "run_id",
    )
    assert reasons == [
        (None, "CORRUPT_RECORD", "nightly"),
        ("T1", "DUPLICATE_KEY", "nightly"),
    ]
    assert not Path(built.path(QUARANTINE, "lab_results")).exists()


def test_turnaround_flags_and_priority(built):
    columns = [
        "test_id",
        "result_id",
        "statecode",
        "tat_days",
        "is_abnormal",
        "is_overdue",
        "followup_priority",
    ]
    assert rows(built.read(GOLD, FACT), *columns) == [
        ("T1", "R1", "OR", 1.0, 0, 0, "Low"),
        ("T1", "R2", "OR", 4.0, 1, 0, "High"),
        ("T2", None, None, None, 0, 1, "Medium"),
        ("T3", None, "OR", None, 0, 0, "Low"),
    ]


def test_order_fact_accepts_string_dates_and_minimal_schema(spark):
    def create_single_row_df(**values):
        return spark.createDataFrame([values])

    tests = create_single_row_df(
        test_id="T1", emp_id="E1", order_date="2025-02-27 09:00:00", status="Ordered"
    )
    results = create_single_row_df(
        test_id="T1", result_date="2025-03-01 08:00:00", result_status="Abnormal"
    )
    fact = orders.order_fact(
        tests, results, create_single_row_df(emp_id="E1", statecode="OR"), DEMO.run_date
    )
    assert rows(fact, "tat_days", "is_overdue", "followup_priority") == [
        (2.0, 1, "High")
    ]


def test_summary_counts_completed_test_once_per_result(built):
    assert rows(built.read(GOLD, SUMMARY))[0] == (
        dt.date(2025, 6, 1),
        "OR",
        1,
        2,
        2.5,
        1,
        2.0,
        dt.date(2025, 6, 30),
    )


def test_observations_are_nested(built):
    columns = [
        "id",
        "code.coding.code",
        "subject.reference",
        "valueQuantity.value",
        "valueQuantity.unit",
    ]
    expected = [
        ("R1", "UNK", "Patient/E1", 4.5, "unit"),
        ("R2", "UNK", "Patient/E1", None, "unit"),
    ]
    assert rows(built.read(GOLD, OBSERVATIONS), *columns) == expected


def test_tables_are_partitioned(built):
    partition_columns = {
        (SILVER, "test_master"): "status",
        (GOLD, FACT): "order_dt",
        (GOLD, SUMMARY): "report_date",
    }
    for (layer, name), column in partition_columns.items():
        assert {
            file.parent.name.split("=")[0]
            for file in list_data_files(built.path(layer, name))
        } == {column}


def test_identifiers_are_not_stored_in_plaintext(built):
    stored = str(
        [
            pq.read_table(file, partitioning=None).to_pylist()
            for file in list_data_files(built.base_path)
        ]
    )
    assert "***-2222" in stored and "***-4444" in stored
    for secret in ("900-", "@staff", "555-010", "made-up-salt"):
        assert secret not in stored


def test_resume_skips_completed_steps_and_rerun_is_idempotent(
    job, zone, lake, broken_summary
):
    log = RunLog(lake, job.run.id)
    with pytest.raises(RuntimeError):
        job.execute_on_files(zone)
    assert log.entry(f"gold.{SUMMARY}")["error"] == "RuntimeError: stopped on purpose"
    committed_files = set(list_data_files(lake.base_path))

    broken_summary.undo()
    job.execute_on_files(zone, resume=True)
    assert committed_files < set(list_data_files(lake.base_path))
    assert log.entry(f"gold.{SUMMARY}")["status"] == "SUCCESS"

    Path(lake.path(SILVER, "test_master"), "_TABLE.json").write_text("{")
    job.execute_on_files(zone, resume=True)
    assert committed_files.isdisjoint(list_data_files(lake.path(GOLD, FACT)))
    assert rows(medallion.get_row_counts(lake)) == EXPECTED_ROW_COUNTS


@pytest.mark.parametrize("change", [{"date": dt.date(2025, 7, 1)}, {"salt": "another"}])
def test_resume_rejects_changed_settings(job, zone, change):
    job.execute({}, layers=[])
    with pytest.raises(ValueError, match="cannot be resumed"):
        replace(job, run=replace(job.run, **change)).execute_on_files(zone, resume=True)


def test_cli_resume_uses_original_run_date(spark, tmp_path, broken_summary):
    (salt_file := tmp_path / "salt").write_text("made-up-salt")
    command = [
        "batch",
        write_landing_files(tmp_path),
        "--salt-file",
        str(salt_file),
        "--run-id",
        "nightly",
    ]
    with pytest.raises(RuntimeError):
        cli.main([*command, "--run-date", "2025-06-30"])
    broken_summary.undo()
    cli.main([*command, "--resume"])
    assert set(
        rows(Lake(spark, str(tmp_path)).read(GOLD, SUMMARY), "processed_date")
    ) == {(DEMO.run_date,)}


def test_contract_pipeline_applies_declared_rules_paths_and_formats(spark, tmp_path):
    default_yaml = (Path(cli.__file__).parent / "contracts.yaml").read_text()
    custom_yaml = default_yaml.replace(
        "gold/fact_test_order, partition_by: [order_dt]",
        "marts/fact, partition_by: [is_overdue]",
    )
    (contract_file := tmp_path / "contracts.yaml").write_text(
        custom_yaml.replace("silver/test_master", f"{tmp_path}/tests")
    )
    staff = [
        "emp_id,active,created_date,ssn",
        "E1,Active,2024-05-01 08:00:00,900-11-2222",
    ]
    orphan = '{"test_id": "T9", "emp_id": "E999", "order_date": "2025-06-01 08:00:00", "status": "Ordered"}'
    base = write_landing_files(
        tmp_path / "base",
        FILES | {"employee_master/staff.csv": staff, "test_master/more.json": [orphan]},
    )

    for _ in range(2):
        outcomes = declared.run_contract_pipeline(
            spark, contract_file, base, DEMO.run_date, "made-up-salt"
        )
    assert rows(outcomes.drop("entity")) == [
        ("employee_master/staff.csv", "VALID", 1, 3),
        ("lab_results/results.csv", "VALID", 2, 2),
        ("test_master/more.json", "ORPHAN_KEY_emp_id", 1, 0),
        ("test_master/orders.csv", "CORRUPT_RECORD", 1, 0),
        ("test_master/orders.csv", "DUPLICATE_KEY", 1, 0),
        ("test_master/orders.csv", "ORPHAN_KEY_emp_id", 1, 0),
        ("test_master/orders.csv", "VALID", 2, 3),
    ]
    assert rows(spark.read.parquet(f"{base}/marts/fact/is_overdue=0"), "test_id") == [
        ("T1",),
        ("T1",),
        ("T3",),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/tests"), "test_id") == [
        ("T1",),
        ("T3",),
    ]


def test_materialized_intermediate_records_are_masked(job, zone):
    materialized = job.execute_on_files(zone)["employee_master"].rows
    assert materialized.count() == 3 and materialized.inputFiles()
    assert "900-" not in str(materialized.collect())


def test_new_run_overwrites_silver_and_appends_to_quarantine(spark, awkward_dir, lake):
    settings = replace(DEMO, lake_path=lake.base_path, max_files=2)
    valid_counts = [
        batch.silver_labs(spark, awkward_dir, settings).count() for _ in range(2)
    ]
    rejected_counts = Counter(
        rows(lake.read_runs(QUARANTINE, "lab_results"), "run_id")
    ).values()
    total = Dataset(spark, awkward_dir, settings).table("lab_results").count()
    assert [sum(pair) for pair in zip(valid_counts, rejected_counts)] == [total, total]
    assert len(list_data_files(lake.path(SILVER, "lab_results"))) == 2


def create_notifications_df(spark, *keys):
    schema = "event_id long, bucket_name string, object_key string"
    return spark.createDataFrame(
        [(event_id, None, key) for event_id, key in enumerate(keys)], schema
    )


def test_loads_only_accepted_files_exactly_once(spark, job, zone, lake):
    notifications = create_notifications_df(
        spark,
        "test_master/orders.csv",
        "test_master/orders.csv",
        "lab_results/missing.csv",
    )
    outcomes = rows(
        arrivals.process_arrivals(notifications, zone, job).drop("object_key", "error")
    )
    assert outcomes == [
        (0, "SUCCESS", 5, 1),
        (1, "SUCCESS", 5, 1),
        (2, "REJECTED", None, None),
    ]
    assert rows(
        lake.read_runs(AUDIT, arrivals.ALERTS_TABLE), "event_id", "status_code"
    ) == [(2, 404)]
    assert lake.read_runs(QUARANTINE, "test_master").count() == 2
    assert lake.read(SILVER, "lab_results").isEmpty()


def test_new_arrival_preserves_previously_loaded_rows(spark, job, zone, lake, tmp_path):
    arrivals.process_arrivals(
        create_notifications_df(spark, "test_master/orders.csv"), zone, job
    )
    write_landing_files(
        tmp_path / "landing",
        {"test_master/more.csv": ["test_id,order_date", "T5,2025-06-02 08:00:00"]},
    )
    second_job = replace(job, run=replace(job.run, id="second"))
    outcomes = arrivals.process_arrivals(
        create_notifications_df(spark, "test_master/more.csv"), zone, second_job
    )
    assert rows(outcomes, "records_read") == [(1,)]
    assert rows(lake.read(GOLD, FACT), "test_id") == [
        ("T1",),
        ("T2",),
        ("T3",),
        ("T5",),
    ]


def test_writes_only_audit_tables_when_all_files_are_rejected(spark, job, zone, lake):
    assert rows(
        arrivals.process_arrivals(
            create_notifications_df(spark, "notes.txt"), zone, job
        ),
        "outcome",
    ) == [("REJECTED",)]
    assert [folder.name for folder in Path(lake.base_path).iterdir()] == [AUDIT]


def test_failed_run_is_audited_with_error(spark, job, zone, lake, broken_summary):
    with pytest.raises(RuntimeError):
        arrivals.process_arrivals(
            create_notifications_df(spark, "test_master/orders.csv", ""), zone, job
        )
    outcomes = rows(lake.read_runs(AUDIT, arrivals.OUTCOMES_TABLE), "outcome", "error")
    assert outcomes == [
        ("FAILED", "RuntimeError: stopped on purpose"),
        ("REJECTED", None),
    ]


def test_bronze_load_is_idempotent(either_session, tmp_path, contracts, run):
    zone = Folder(either_session, write_landing_files(tmp_path / "landing"))
    lake = Lake(either_session, str(tmp_path / "lake"))
    bronze.load_new_files(zone, contracts["test_master"], lake, run)
    write_landing_files(
        tmp_path / "landing",
        {"test_master/more.json": ['{"test_id": "T5", "quantity": 2}']},
    )
    for run_id in ("second", "third"):
        bronze.load_new_files(
            zone, contracts["test_master"], lake, replace(run, id=run_id)
        )
    bronze_df = lake.read(BRONZE, "test_master")
    row_counts = Counter(rows(bronze_df, "batch_id", "source_file"))
    assert row_counts == {
        ("first", "test_master/orders.csv"): 5,
        ("second", "test_master/more.json"): 1,
    }
    assert rows(bronze_df.select("corrupt_record").dropna()) == [
        (FILES["test_master/orders.csv"][-1],)
    ]


@pytest.mark.parametrize("step", ["move", "write_json"])
def test_bronze_load_recovers_from_partial_commit(
    zone, lake, tmp_path, contracts, run, monkeypatch, step
):
    entity = contracts["test_master"]
    original_step = getattr(control_files, step)

    def inject_failure(*args):
        if step == "move":
            original_step(*args)
        raise RuntimeError("stopped on purpose")

    bronze.load_new_files(zone, entity, lake, run)
    for day in range(3):
        write_landing_files(
            tmp_path / "landing", {f"test_master/{day}.csv": ["test_id", "T7", "T8"]}
        )
        os.utime(
            tmp_path / f"landing/test_master/{day}.csv", (0, 86_400 * (20_000 + day))
        )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(control_files, step, inject_failure)
        bronze.load_new_files(zone, entity, lake, run)
    assert lake.has(BRONZE, entity.name) == (step != "move")
    bronze.load_new_files(zone, entity, lake, run)
    assert lake.spark.read.parquet(lake.path(BRONZE, entity.name)).count() == 5 + 3 * 2


@pytest.mark.parametrize("to_silver", [build_silver, upsert])
def test_bronze_records_are_promoted_to_silver(zone, lake, contracts, run, to_silver):
    entity = contracts["employee_master"]
    bronze.load_new_files(zone, entity, lake, run)
    silver = to_silver(lake.read(BRONZE, entity.name), entity, lake, run)
    rejects = lake.read_runs(QUARANTINE, entity.name)
    assert rows(silver, "emp_id", "masked_ssn") == [("E1", "***-2222")]
    assert rows(rejects, "quarantine_reason") == [
        ("CORRUPT_RECORD",),
        ("TEMPORAL_VIOLATION",),
    ]
    assert {"ssn", "corrupt_record"}.isdisjoint(silver.columns + rejects.columns)


def test_header_mismatch_does_not_block_other_files(
    zone, tmp_path, lake, contracts, run
):
    write_landing_files(
        tmp_path / "landing", {"test_master/renamed.csv": ["order_no,emp_id", "T9,E1"]}
    )
    validation = bronze.validate_csv_headers(
        zone, [contracts["test_master"]], lake, run
    )
    assert rows(validation.clean_records(contracts["test_master"]), "test_id") == [
        ("T1",),
        ("T1",),
        ("T2",),
        ("T3",),
    ]
    assert rows(
        lake.read_runs(QUARANTINE, bronze.UNALIGNED_FILES_TABLE), "extra_columns"
    ) == [("order_no",)]
    assert rows(lake.read_runs(QUARANTINE, bronze.CORRUPT_LINES_TABLE), "defect") == [
        ("BAD_VALUE",)
    ]


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        ready_made()
    )
    (salt_file := tmp_path / "salt").write_text(DEMO.salt)
    cli.main(
        [
            "query",
            "phi_link_token",
            sample_dir,
            "--salt-file",
            str(salt_file),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(
        ready_made()["phi_link_token"](spark, sample_dir)
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "phi_link_token", sample_dir])
