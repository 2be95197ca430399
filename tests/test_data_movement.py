"""Test that the batch job shuffles full rows only when necessary, without affecting table contents."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit

from clinlake.contracts import FACT
from clinlake.marts import orders
from clinlake.operators import sieve
from clinlake.operators.quality import REASON_COLUMN
from clinlake.plans.medallion import EMPLOYEES, RESULTS, TESTS, MedallionJob
from clinlake.plans.silver import build_silver
from clinlake.sinks import scratch, tables
from clinlake.sinks.lake import GOLD, QUARANTINE, Lake
from tests.comparing import assert_same_rows, list_data_files, get_query_plan, rows


def records(spark, entity, count):
    """Generate synthetic records with constant timestamps and the row index in every other column."""
    values = {"timestamp_ntz": lit("2025-01-01")}
    columns = [
        values.get(f.dataType.typeName(), col("id")).cast(f.dataType).alias(f.name)
        for f in entity.schema
    ]
    return spark.range(count).select(
        *columns, lit("2025-01-02").cast("timestamp_ntz").alias("ingest_ts")
    )


def results_with_rejects(spark, entity):
    """Generate 500 valid results plus a duplicate, a correction, a future-dated update and a row with a null key."""
    valid_df = records(spark, entity, 500)

    def copy_record(key, **overrides):
        override_columns = {
            name: lit(value).cast(valid_df.schema[name].dataType)
            for name, value in overrides.items()
        }
        return valid_df.filter(col("result_id") == key).withColumns(override_columns)

    return (
        valid_df.union(copy_record("1"))
        .union(copy_record("2", ingest_ts="2025-01-03", units="-"))
        .union(copy_record("3", ingest_ts="2025-01-03", result_date="2052-01-01"))
        .union(copy_record("4", result_id=None))
    )


def test_only_duplicate_candidates_and_invalid_rows_are_materialized(
    spark, contracts, lake, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    build_silver(
        results_with_rejects(spark, contracts[RESULTS]), contracts[RESULTS], lake, run
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("clinlake/judged-*/part-*")
        )
        == 6
    )


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_bloom_filter_false_positives_do_not_affect_results(
    spark, contracts, lake, run, monkeypatch, sieve_is_full
):
    if sieve_is_full:
        monkeypatch.setattr(
            sieve, "_slot_and_bits", lambda key_hash: (key_hash.bitwiseAND(0), lit(1))
        )
    silver = build_silver(
        results_with_rejects(spark, contracts[RESULTS]), contracts[RESULTS], lake, run
    )
    assert rows(silver, "result_id", "units") == sorted(
        (str(n), "-" if n == 2 else str(n)) for n in range(500)
    )
    assert rows(lake.read_runs(QUARANTINE, RESULTS), "units", REASON_COLUMN) == [
        ("1", "DUPLICATE_KEY"),
        ("2", "DUPLICATE_KEY"),
        ("3", "TEMPORAL_VIOLATION"),
        ("4", "MISSING_result_id"),
    ]


def test_job_shuffles_orders_once_and_never_facts_or_rejects(
    strained, contracts, run, tmp_path, monkeypatch
):
    shuffles = {}
    original_write = tables.write_parquet

    def record_shuffles_and_write(df, path, partition_by):
        shuffles[path] = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
        )
        original_write(df, path, partition_by)

    monkeypatch.setattr(tables, "write_parquet", record_shuffles_and_write)
    lake = Lake(strained, str(tmp_path))
    bronze = {
        name: records(strained, contracts[name], 9) for name in (EMPLOYEES, TESTS)
    }
    MedallionJob(lake, contracts, run).execute(
        bronze | {RESULTS: results_with_rejects(strained, contracts[RESULTS])}
    )
    [order_shuffle_columns] = [
        columns
        for columns in shuffles[lake.path(GOLD, FACT)]
        if "provider_name" in columns
    ]
    assert "result_id" not in order_shuffle_columns
    assert shuffles[f"{lake.path(QUARANTINE, RESULTS)}/run_id={run.id}"] == []


def test_day_partitioning_preserves_fact_rows_with_null_duplicate_and_skewed_keys(
    either_session, run
):
    tests = either_session.range(400).selectExpr(
        "nullif(id % 300, 5) test_id",
        "if(id % 2 = 0, 1, nullif(id % 50, 3)) emp_id",
        "'Ordered' status",
        "date_add('2025-01-01', int(nullif(id % 200 % 20, 9))) order_date",
    )
    tests = tests.union(
        tests.filter("test_id < 20").withColumn("order_date", date_add("order_date", 1))
    )
    results = either_session.range(900).selectExpr(
        "id % 800 result_id",
        "int(if(id % 3 = 0, 7, nullif(id % 330, 8))) test_id",
        "'2025-02-02' result_date",
        "'Normal' result_status",
    )
    employees = either_session.range(60).selectExpr(
        "nullif(id % 40, 11) emp_id", "string(id > 50) statecode"
    )
    partitioner = orders.DayPartitioner.of(tests, results, file_bytes=3_200)
    partitioned_fact = orders.order_fact(
        tests, results, employees, run.date, layout=partitioner
    )
    assert_same_rows(
        partitioned_fact, orders.order_fact(tests, results, employees, run.date)
    )


def test_only_skewed_day_partition_is_split_into_multiple_files(spark, lake, run):
    tests = spark.range(600).selectExpr(
        "id test_id",
        "id emp_id",
        "'Completed' status",
        "date_add('2025-01-01', int(id % 10)) order_date",
    )
    results = spark.range(3_000).selectExpr(
        "id result_id",
        "id % 60 * 10 test_id",
        "'2025-02-02' result_date",
        "'Normal' result_status",
    )
    employees = spark.range(600).selectExpr("id emp_id", "'NY' statecode")
    fact = orders.order_fact(
        tests,
        results,
        employees,
        run.date,
        layout=orders.DayPartitioner.of(tests, results, 6_400),
    )
    files = list_data_files(
        lake.write(fact, GOLD, FACT, partition_by=["order_dt"], gathered=True)
    )
    files_per_day = Counter(file.parent.name for file in files)
    assert files_per_day.pop("order_dt=2025-01-01") > 4
    assert list(files_per_day.values()) == [1] * 9
    assert max(pq.read_metadata(file).num_rows for file in files) < 1_000
