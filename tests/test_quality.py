"""Test data quality validation, deduplication and masking. All identifiers are synthetic."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from clinlake.contracts import ContractError, Domain, LifecycleRule, ForeignKey
from clinlake.operators.dedup import get_latest_records, deduplicate_by_key
from clinlake.operators.privacy import mask_and_hash
from clinlake.operators.quality import (
    REASON_COLUMN,
    REASONS_COLUMN,
    Validator,
    reject_duplicates,
)
from clinlake.queries import DEMO, Dataset, ready_made
from clinlake.queries.privacy import redact_tables
from clinlake.sinks import scratch
from tests.comparing import assert_same_rows, list_data_files, get_query_plan, rows

TODAY = dt.date(2025, 6, 30)


def test_dates_are_valid_through_end_of_run_date(either_session):
    dates = ["2025-06-30 23:59:59", "2025-07-01 00:00:00", "junk", None]
    df = either_session.createDataFrame(
        [(date, "2025-01-01") for date in dates], "first string, second string"
    )
    validation = Validator(df).dates(["second", "first"], TODAY).check()
    assert rows(validation.valid, "first") == [("2025-06-30 23:59:59",)]
    assert rows(validation.rejected, REASON_COLUMN) == [("TEMPORAL_VIOLATION",)] * 3
    assert Validator(df).dates([], TODAY).check().rejected.isEmpty()


def test_foreign_key_check_rejects_orphan_and_null_keys_without_fan_out(either_session):
    parents = {
        "people": either_session.createDataFrame(
            ["E1", "E1", "E2", None], "string"
        ).toDF("id")
    }
    children = either_session.createDataFrame(
        ["E1"] * 30 + ["E404", "e1", None], "string"
    ).toDF("emp_id")
    validation = (
        Validator(children)
        .links([ForeignKey("emp_id", "people", "id")], parents)
        .check()
    )
    assert rows(validation.valid) == [("E1",)] * 30
    assert rows(validation.rejected) == [
        (key, "ORPHAN_KEY_emp_id") for key in (None, "E404", "e1")
    ]
    optional_validation = (
        Validator(children)
        .links([ForeignKey("emp_id", "people", "id", optional=True)], parents)
        .check()
    )
    assert rows(optional_validation.rejected, "emp_id") == [("E404",), ("e1",)]


def test_lifecycle_check_returns_one_row_per_order(spark):
    statuses = {
        "two": "Completed",
        "none": "COMPLETED",
        "undated": "completed",
        "late": "Cancelled",
        "open": None,
    }
    tests = spark.createDataFrame(
        list(statuses.items()), "test_id string, status string"
    )
    result_records = [
        ("two", TODAY),
        ("two", TODAY),
        ("two", None),
        ("undated", None),
        ("late", TODAY),
    ]
    results = spark.createDataFrame(result_records, "test_id string, result_date date")
    validation = Validator(tests).lifecycle(LifecycleRule("results"), results).check()
    assert rows(validation.valid) == [("open", None), ("two", "Completed")]
    expected = [(key, "LIFECYCLE_ERROR") for key in ("late", "none", "undated")]
    assert rows(validation.rejected, "test_id", REASON_COLUMN) == expected


def test_all_failures_are_listed_in_rule_order(spark):
    df = spark.createDataFrame(
        [(None, "odd", -1), ("a", None, None)], "id string, status string, amount int"
    )
    validator = (
        Validator(df)
        .mandatory(["id"])
        .domains([Domain("status", ["even"])])
        .rule("NEGATIVE", col("amount") < 0)
    )
    assert rows(
        validator.check(list_all=True).rows, "id", REASON_COLUMN, REASONS_COLUMN
    ) == [
        (None, "MISSING_id", ["MISSING_id", "INVALID_DOMAIN_status", "NEGATIVE"]),
        ("a", None, []),
    ]


def test_missing_mandatory_column_fails_fast(spark):
    with pytest.raises(ContractError, match="emp_id"):
        Validator(spark.range(1)).mandatory(["emp_id"])


def test_every_row_is_either_valid_or_rejected(strained, awkward_dir, contracts):
    dataset = Dataset(strained, awkward_dir, DEMO)
    entity = contracts["test_master"]
    tests = dataset.table(entity.name)
    validator = Validator(tests).declared(
        entity, TODAY, {"employee_master": dataset.table("employee_master")}
    )
    validation = reject_duplicates(validator.check(), entity.keys, ["ingest_ts"])
    assert_same_rows(
        validation.valid.union(validation.rejected.drop(REASON_COLUMN)), tests
    )


def test_invalid_version_does_not_supersede_valid_version(spark):
    versions = [("a", 1, TODAY), ("a", 1, TODAY), ("a", 2, dt.date(2052, 1, 1))]
    validator = Validator(
        spark.createDataFrame(versions, "id string, load int, day date")
    ).dates(["day"], TODAY)
    actual = rows(
        reject_duplicates(validator.check(), ["id"], ["load"]).rows,
        "load",
        REASON_COLUMN,
    )
    assert actual == [(1, None), (1, "DUPLICATE_KEY"), (2, "TEMPORAL_VIOLATION")]


def test_deduplication_is_partition_independent_and_idempotent(spark, awkward_dir):
    results = Dataset(spark, awkward_dir, DEMO).table("lab_results")
    keys = ["test_id", "loinc_code"]
    deduplicated = deduplicate_by_key(results, keys)
    assert_same_rows(deduplicate_by_key(results.repartition(5), keys), deduplicated)
    assert_same_rows(deduplicate_by_key(deduplicated, keys), deduplicated)


def test_get_latest_records_pushes_down_filters_and_limits_rows_before_shuffle(
    spark, sample_dir, contracts
):
    results = Dataset(spark, sample_dir, DEMO).table("lab_results")
    plan = get_query_plan(
        get_latest_records(
            results, contracts["lab_results"], TODAY, ["result_id", "result_status"]
        )
    )
    assert "LessThan(result_date,2025-07-01" in plan
    assert "comments" not in plan
    assert "row_number(), 1, Partial" in plan


def test_mask_and_hash_drops_plaintext_columns(spark):
    people = spark.createDataFrame([("E1", "900-11-2222")], "emp_id string, ssn string")
    masked_row = (
        mask_and_hash(people, ["ssn", "email"], "emp_id", "pepper").first().asDict()
    )
    assert list(masked_row) == ["emp_id", "masked_ssn", "ssn_hash"]
    assert masked_row["masked_ssn"] == "***-2222" and len(masked_row["ssn_hash"]) == 64


def test_redaction_changes_only_free_text_columns(spark, awkward_dir, contracts):
    dataset = Dataset(spark, awkward_dir, DEMO)
    for name, redacted in redact_tables(dataset).items():
        without_free_text = dataset.table(name).drop(contracts[name].free_text)
        assert_same_rows(redacted.select(without_free_text.columns), without_free_text)
        assert redacted.filter(
            col(contracts[name].free_text).contains("c@mail")
        ).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["silver_employees", "scd2_history", "orders_point_in_time", "phi_leak_audit"],
)
def test_intermediate_tables_contain_no_plaintext_identifiers(
    strained, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    ready_made()[name](strained, awkward_dir).collect()
    file_contents = [
        pq.read_table(file, partitioning=None).to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert any(file_contents)
    assert not re.search(r"900-\d\d-|900112222|\w@mail|555-01", str(file_contents))


def test_reject_duplicates_keeps_one_row_per_heavily_duplicated_key(strained):
    versions = strained.range(5_000, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) AS id", "int(id > 99) AS load"
    )
    validation = reject_duplicates(Validator(versions).check(), ["id"], ["load"])
    assert rows(validation.valid) == [(None, 1), (1, 1), (2, 1)]
    assert_same_rows(validation.rows.drop(REASON_COLUMN), versions)
