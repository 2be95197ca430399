"""Test reports on small inputs against hand-computed results. All people and identifiers are synthetic."""

import datetime as dt
import hashlib
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from clinlake.queries import ready_made
from tests.comparing import sort_rows, get_query_plan, rows

LOAD_TIMESTAMP = dt.datetime(2025, 6, 30, 12)


def at(month, day, hour=0, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


def make_date(month, day):
    return dt.date(2025, month, day)


def salted_sha256(text):
    return hashlib.sha256(f"{text}::demo-salt".encode()).hexdigest()


@pytest.fixture
def given(tmp_path, contracts):
    """Return a function that writes a Parquet table from column names and records.

    For entity tables, omitted dates default to valid values and other omitted columns to null.
    """

    def write_table(table, columns, *records):
        records = [
            dict(zip(columns.split(), record, strict=True)) for record in records
        ]
        schema = None
        if entity := contracts.entities.get(table):
            defaults = (
                dict.fromkeys(entity.dates, at(1, 1))
                if table != "claims"
                else {"service_start": make_date(1, 1)}
            )
            records = [
                {**defaults, "batch_id": 1, "ingest_ts": LOAD_TIMESTAMP, **record}
                for record in records
            ]
            audit_fields = [
                pa.field("batch_id", pa.int64()),
                pa.field("ingest_ts", pa.timestamp("us")),
            ]
            schema = pa.schema([*to_arrow_schema(entity.schema), *audit_fields])
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
        )

    for name in contracts.entities:
        write_table(name, "")
    return write_table


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, *columns, **options: rows(
        ready_made()[name](spark, str(tmp_path), **options), *columns
    )


@pytest.fixture
def clinic(given):
    """Write three employees (one with a null state), plus orders and results on both sides of each threshold."""
    given(
        "employee_master",
        "emp_id supervisor statecode city",
        ("E1", "S1", "OR", "Bend"),
        ("E2", "S1", "OR", "Salem"),
        ("E3", None, None, None),
    )
    given(
        "test_master",
        "test_id emp_id provider_name order_date status",
        ("T1", "E1", "North", at(5, 1, 23, 59), "Completed"),
        ("T2", "E2", "North", at(5, 1), "Completed"),
        ("T3", "E1", "North", at(6, 22, 23, 59), "Ordered"),
        ("T4", "E9", "South", at(6, 23), "In Progress"),
        ("T5", "E3", "South", at(6, 28), "Cancelled"),
    )
    given(
        "lab_results",
        "result_id test_id emp_id result_date result_status",
        ("R1", "T1", "E1", at(5, 2, 0, 1), "ABNORMAL"),
        ("R2", "T1", "E1", at(5, 31), "Normal"),
        ("R3", "T2", "E1", at(6, 1), "Abnormal"),
        ("R4", "T4", "E9", at(6, 22), "Abnormal"),
        ("R5", "T3", "E1", at(7, 1), "Abnormal"),
    )


def test_flags_turnaround_outside_0_to_30_days(clinic, result_of):
    assert result_of("dq_turnaround_bound", "result_id", "tat_days") == [
        ("R3", 31),
        ("R4", -1),
    ]


def test_flags_patient_mismatch_between_order_and_result(clinic, result_of):
    assert result_of("dq_patient_mismatch") == [
        ("T2", "R3", "E1", "E2", "PATIENT_MISMATCH")
    ]


def test_latest_result_determines_turnaround_and_priority(clinic, result_of):
    assert result_of(
        "fact_latest_result",
        "test_id",
        "result_count",
        "result_id",
        "tat_days",
        "followup_priority",
    ) == [
        ("T1", 2, "R2", 30, "Low"),
        ("T2", 1, "R3", 31, "High"),
        ("T3", 0, None, None, "Medium"),
        ("T4", 1, "R4", -1, "High"),
        ("T5", 0, None, None, "Low"),
    ]


def test_daily_summary_counts_order_with_multiple_results_once(clinic, result_of):
    assert result_of("daily_summary_by_order")[0] == (
        make_date(5, 1),
        "OR",
        2,
        2,
        30.5,
        1,
        1.0,
        make_date(6, 30),
    )


def test_worklist_ranks_any_abnormal_result_above_overdue_orders(clinic, result_of):
    assert result_of(
        "followup_worklist",
        "supervisor",
        "list_position",
        "test_id",
        "list_size",
        length=2,
    ) == [
        (None, 1, "T4", 1),
        ("S1", 1, "T2", 3),
        ("S1", 2, "T1", 3),
    ]


def test_worklist_scans_each_table_once(spark, sample_dir):
    assert (
        get_query_plan(ready_made()["followup_worklist"](spark, sample_dir)).count(
            ") Scan parquet"
        )
        == 3
    )


def test_rollup_distinguishes_null_keys_from_subtotals(clinic, result_of):
    assert result_of("kpi_rollup") == [
        (0, make_date(5, 1), "OR", "Bend", 1, 1, 1, 1, 1.0),
        (0, make_date(5, 1), "OR", "Salem", 1, 1, 1, 1, 1.0),
        (0, make_date(6, 1), None, None, 2, 2, 0, 1, 0.0),
        (0, make_date(6, 1), "OR", "Bend", 1, 1, 0, 0, 0.0),
        (1, make_date(5, 1), "OR", None, 2, 2, 2, 2, 1.0),
        (1, make_date(6, 1), None, None, 2, 2, 0, 1, 0.0),
        (1, make_date(6, 1), "OR", None, 1, 1, 0, 0, 0.0),
        (2, make_date(5, 1), None, None, 2, 2, 2, 2, 1.0),
        (2, make_date(6, 1), None, None, 3, 3, 0, 1, 0.0),
        (3, None, None, None, 5, 4, 2, 3, 0.4),
    ]


def test_backlog_order_closes_on_result_date_and_is_overdue_from_day_8(
    clinic, result_of
):
    counts = {make_date(5, 1): (2, 0)} | {
        make_date(5, day): (1, int(day >= 9)) for day in range(2, 32)
    }
    counts |= {make_date(6, day): (1, int(day == 30)) for day in range(22, 31)}
    assert result_of("open_order_backlog") == [
        ("North", day, *day_counts) for day, day_counts in counts.items()
    ]


def test_provider_turnaround_uses_discrete_percentiles_of_first_results(
    clinic, result_of
):
    assert result_of("provider_turnaround") == [
        ("North", make_date(5, 1), 2, 2, 1, 31, 0.5),
        ("North", make_date(6, 1), 1, 0, None, None, None),
        ("South", make_date(6, 1), 2, 0, None, None, None),
    ]


def test_health_profile_counts_avoid_join_fan_out(clinic, given, result_of):
    given("survey_master", "survey_id emp_id", ("S1", "E1"), ("S2", "E1"))
    given(
        "incident_master",
        "incident_id emp_id witness_emp_id incident_date",
        ("I1", "E2", "E3", at(6, 5)),
    )
    assert result_of("employee_health_profile") == [
        ("E1", 2, 1, 3, 2, 2, 0, 0, at(6, 22, 23, 59)),
        ("E2", 1, 0, 0, 0, 0, 1, 0, at(6, 5)),
        ("E3", 1, 0, 0, 0, 0, 0, 1, at(6, 28)),
    ]


def test_survey_average_excludes_invalid_completion_times(clinic, given, result_of):
    given(
        "survey_master",
        "survey_id emp_id order_date completion_date status",
        ("S1", "E1", at(3, 1, 23), at(3, 4), "Completed"),
        ("S2", "E2", at(3, 9, 12), at(3, 9, 11), "Completed"),
        ("S3", "E2", at(3, 9), at(7, 1), "Completed"),
        ("S4", "E1", at(3, 9), at(3, 20), "completed"),
        ("S5", "E9", at(3, 9), at(3, 10), "Completed"),
    )
    assert result_of("survey_completion") == [
        (None, make_date(3, 1), "OR", 4, 3, 0.75, 3.0)
    ]


def test_incident_rates(clinic, given, result_of):
    incidents = [
        ("I1", "E1", " HIGH "),
        ("I2", "E1", "Low"),
        ("I3", "E1", None),
        ("I4", "E9", "Critical"),
    ]
    given("incident_master", "incident_id emp_id severity_level", *incidents)
    assert result_of("incident_rates") == [
        (None, None, 1, 0, 0, 0, 0.0),
        ("OR", None, 2, 3, 1, 1, 1500.0),
    ]


def test_employee_dimension_normalises_and_masks_fields(given, result_of):
    given(
        "employee_master",
        "emp_id emp_name ssn email active city statecode",
        (
            "E1",
            " ana  O'NEIL ",
            "900 11 2222",
            " A@Staff.Example",
            " ACTIVE",
            " Bend ",
            " or",
        ),
        ("E2", None, "900-11-222", "a@b@mail.example", None, None, "Ore"),
    )
    ssn_hash = salted_sha256("900112222")
    assert result_of("dim_employee") == [
        (
            "E1",
            "Ana O'neil",
            "***-**-2222",
            ssn_hash,
            None,
            "Active",
            "Bend",
            "OR",
            "***@staff.example",
            "Corporate",
        ),
        ("E2", None, None, None, None, "Inactive", None, None, None, None),
    ]


def test_rejection_rate_at_threshold_is_not_a_breach(given, result_of):
    given("employee_master", "emp_id active", ("E1", "Active"))
    orders = [("T", "E1", "Ordered")] * 18 + [
        ("T", "E9", "ordered"),
        ("T", None, "Ordered"),
    ]
    given("test_master", "test_id emp_id status", *orders)
    assert result_of(
        "dq_report", "reason", "rejected_rows", "total_rows", "is_breached"
    ) == [
        ("INVALID_DOMAIN_status", 1, 20, False),
        ("MISSING_emp_id", 1, 20, False),
        ("ORPHAN_KEY_emp_id", 2, 20, True),
    ]


def test_column_profile(given, result_of):
    given("employee_master", "city", (None,), ("",), ("  ",), (" Örn",), ("Bend",))
    profile = {row[1]: row[2:] for row in result_of("dq_column_profile")}
    assert (profile["city"], profile["created_date"]) == (
        (5, 1, 2, 2, 4),
        (5, 0, None, None, None),
    )


def test_arrival_lag_excludes_placeholder_dates(given, result_of):
    dates = [at(6, 30)] * 16 + [
        at(7, 1),
        at(6, 23),
        at(6, 22),
        at(5, 31),
        dt.datetime(1970, 1, 1),
        None,
    ]
    given("test_master", "order_date", *[(date,) for date in dates])
    assert result_of("dq_arrival_lag") == [
        ("test_master", make_date(6, 30), 22, 2, 1, 1, 8, 30)
    ]


def test_reports_landing_files_without_events(given, result_of):
    files = [
        ("a.csv", 32, None),
        ("b.csv", 32, None),
        ("c.csv", 31, None),
        ("d.csv", 99, "403"),
        ("e.tmp", 99, None),
    ]
    given(
        "landing_files",
        "object_key size_bytes storage_error last_modified",
        *[(*file, LOAD_TIMESTAMP) for file in files],
    )
    given(
        "landing_events",
        "event_id bucket_name object_key",
        (1, "", "a.csv"),
        (2, "other", "b.csv"),
    )
    assert result_of("landing_unannounced_files") == [("b.csv", 32, LOAD_TIMESTAMP)]


def test_converts_lab_values_to_standard_units(given, result_of):
    values = [
        (" 12 ", " MG/L"),
        ("1e3", "\N{MICRO SIGN}mol/L"),
        ("<0.5", "g/L"),
        ("7", "furlongs"),
    ]
    given(
        "lab_results",
        "result_id result_value units",
        *[(f"R{n}", *value) for n, value in enumerate(values)],
    )
    assert result_of(
        "lab_unit_standardize", "result_id", "standard_value", "standard_unit"
    ) == [
        ("R0", pytest.approx(1.2), "mg/dL"),
        ("R1", 1.0, "mmol/L"),
        ("R2", None, "g/dL"),
        ("R3", None, None),
    ]


def test_delta_check_flags_sudden_changes_and_shared_accounts(given, result_of):
    given(
        "lab_results",
        "result_id emp_id loinc_code result_date result_value units",
        ("R1", "E1", "1-1", at(3, 1), "2", "mg/dL"),
        ("R2", "E1", "1-1", at(3, 2), "100", "mg/L"),
        ("R3", "E1", "1-1", at(4, 1), "1", "mg/dL"),
        ("R4", "E1", "1-1", at(5, 2), "90", "mg/dL"),
        ("R5", "E00000000", "1-1", at(3, 1), "1", "mg/dL"),
        ("R6", "E00000000", "1-1", at(3, 1, 1), "6", "mg/dL"),
    )
    flagged = result_of(
        "lab_delta_check",
        "result_id",
        "previous_result_id",
        "previous_value",
        "is_shared_account",
    )
    assert flagged == [("R3", "R2", 10, False), ("R6", "R5", 1, True)]


def test_rolling_abnormal_rate_uses_seven_calendar_day_window(given, result_of):
    results = [
        ("R1", at(3, 1), "Abnormal"),
        ("R2", at(3, 7), "normal"),
        ("R3", at(3, 8), "Normal"),
    ]
    given(
        "lab_results",
        "result_id result_date result_status",
        *results,
        ("R4", at(3, 8), "Pending"),
    )
    assert result_of(
        "rolling_abnormal_rate", "result_day", "results_7d", "abnormal_rate_7d"
    ) == [
        (make_date(3, 1), 1, 1.0),
        (make_date(3, 7), 2, 0.5),
        (make_date(3, 8), 2, 0.0),
    ]


def test_suppresses_zip3_with_fewer_than_ten_people(given, result_of):
    given(
        "employee_master",
        "emp_id zipcode",
        *[(f"E{n}", "97701-1" if n < 10 else "05401") for n in range(19)],
    )
    given("lab_results", "result_id emp_id", ("R1", "E0"), ("R2", "E10"), ("R3", "E99"))
    extract = result_of(
        "deidentified_lab_extract", "subject_token", "result_year", "zip3"
    )
    assert extract == sort_rows(
        [(salted_sha256("E0"), 2025, "977"), (salted_sha256("E10"), 2025, "000")]
    )


@pytest.fixture
def lookups(given):
    given(
        "providers",
        "provider_id provider_name network_name",
        (1, "North", "Net"),
        (2, "South", None),
    )
    codes = [
        ("A01.1", "dotted", "A", True),
        ("A011", "plain", "A", False),
        ("B2", "other", "B", False),
    ]
    given("diagnosis_codes", "diagnosis_code description chapter is_chronic", *codes)


def test_claims_cost(lookups, given, result_of):
    given("employee_master", "emp_id", ("E1",))
    given(
        "claims",
        "claim_id emp_id provider_id service_start billed_amount paid_amount",
        ("C1", "E1", 1, make_date(3, 1), Decimal("0.10"), None),
        ("C2", "E1", 1, make_date(3, 31), Decimal("0.20"), Decimal("-1.00")),
        ("C3", "E9", 1, make_date(3, 5), None, None),
        ("C4", None, 7, make_date(4, 1), None, None),
    )
    assert result_of("claims_cost") == [
        (1, make_date(3, 1), "Net", 3, 1, 1, Decimal("0.30"), -1),
        (7, make_date(4, 1), None, 1, 0, 1, 0, 0),
    ]


def test_diagnoses_match_on_normalised_code_and_rank_by_cost(lookups, given, result_of):
    claims = [
        ("C1", 1, "a 011", 5),
        ("C2", 1, "B2", 2),
        ("C3", 1, "b.2", 3),
        ("C4", 7, "B2", None),
        ("C5", 1, ".", 9),
    ]
    given("claims", "claim_id provider_id diagnosis_code paid_amount", *claims)
    matched = [
        code for _, code in result_of("diagnosis_lookup", "claim_id", "matched_code")
    ]
    assert matched == ["A01.1", "B2", "B2", "B2", None]
    assert result_of("diagnosis_cost_ranking") == [
        (None, 1, "B2", "other", 1, 0),
        ("Net", 1, "A01.1", "dotted", 1, 5),
        ("Net", 2, "B2", "other", 2, 5),
    ]


def test_readmissions_and_episodes(given, result_of):
    stays = [
        ("C1", 1, make_date(1, 1), make_date(1, 5)),
        ("C2", 2, make_date(1, 1), make_date(1, 5)),
        ("C3", 2, make_date(2, 4), make_date(2, 10)),
        ("C4", 2, make_date(2, 9), make_date(2, 11)),
        ("C5", 1, make_date(2, 12), make_date(2, 12)),
        ("C6", 1, make_date(3, 15), make_date(3, 16)),
        ("C7", 1, make_date(3, 20), make_date(3, 19)),
    ]
    columns = (
        "claim_id provider_id service_start service_end emp_id claim_type paid_amount"
    )
    given("claims", columns, *[(*stay, "E1", "Inpatient", 1) for stay in stays])
    assert result_of("readmissions") == [(1, 3, 1, 1, 1 / 3), (2, 2, 1, 1, 0.5)]
    assert result_of("care_episodes") == [
        ("E1", make_date(1, 1), make_date(1, 5), 4, 2, 2),
        ("E1", make_date(2, 4), make_date(2, 12), 8, 3, 3),
        ("E1", make_date(3, 15), make_date(3, 16), 1, 1, 1),
    ]


def test_flags_duplicate_billing_and_price_outliers(given, result_of):
    charges = [
        (1, "9.00"),
        (1, "10.00"),
        (4, "10.00"),
        (8, "30.00"),
        (20, "30.01"),
        (25, "-5.00"),
    ]
    claims = [
        (f"C{n}", make_date(3, day), Decimal(amount), "E1", 1, "P1", 1)
        for n, (day, amount) in enumerate(charges)
    ]
    given(
        "claims",
        "claim_id service_start billed_amount emp_id provider_id procedure_code quantity",
        *claims * 2,
    )
    duplicates = result_of(
        "claims_duplicate_billing", "claim_id", "previous_claim_id", "gap_days"
    )
    assert duplicates == [("C1", "C0", 0), ("C2", "C1", 3)]
    assert result_of(
        "claims_price_outliers", "claim_id", "median_amount", "peer_count"
    ) == [("C4", 10, 5)]


def load_hl7_messages(given, *payloads):
    given(
        "hl7_messages",
        "message_id received_ts payload",
        *[(n, LOAD_TIMESTAMP, payload) for n, payload in enumerate(payloads)],
    )


def build_adt_message(event, control_id, timestamp, visit="V1", ward=""):
    header = f"MSH|^~\\&||North\\T\\Co|||{timestamp}||ADT^{event}|{control_id}"
    return f"{header}\rPID|1||E1^^^HR~X9\nPV1|1|I|{ward}{'|' * 16}{visit}{'|' * 25}20250301|20250230"


def test_adt_events_aggregate_into_one_encounter(given, result_of):
    load_hl7_messages(
        given,
        build_adt_message("A03", "M3", "202503020700-0130"),
        build_adt_message("A01", "M1", "202503010800", ward="ER^1"),
        build_adt_message("A02", "M2", "202503011200", ward="ICU"),
        build_adt_message("A02", "M2", "202503011300", ward="W9"),
        build_adt_message("A01", "M4", "20250305", visit="V2"),
        build_adt_message("A11", "M5", "20250304", visit="V2"),
    )
    discharge_ts = at(3, 2, 8, 30)
    assert result_of("hl7_adt")[0] == (
        0,
        "M3",
        "North&Co",
        "A03",
        discharge_ts,
        "E1",
        "I",
        None,
        "V1",
        at(3, 1),
        None,
    )
    assert result_of("adt_encounters") == [
        ("V1", "E1", "North&Co", at(3, 1, 8), discharge_ts, 24.5, 1, "ICU")
    ]


def test_hl7_results_are_reconciled_with_silver(given, result_of):
    observations = [f"OBX|1||||Seen|||N|||F{'|' * 10}R{n}" for n in range(5)]
    load_hl7_messages(
        given, "\r".join(["MSH|^~\\&|||||||ORU", "PID|1||E1", *observations])
    )
    lab_records = [
        ("R0", " e1", "NORMAL", "seen "),
        ("R1", "E2", None, "x"),
        ("R2", "E1", None, "x"),
    ]
    given(
        "lab_results",
        "result_id emp_id result_status result_value",
        *lab_records,
        ("R3", "E1", "Normal", None),
    )
    verdicts = [
        verdict
        for _, verdict in result_of("hl7_lab_reconciliation", "result_id", "verdict")
    ]
    assert verdicts == [
        "MATCH",
        "PATIENT_DIFFERS",
        "STATUS_DIFFERS",
        "VALUE_DIFFERS",
        "MISSING",
    ]
