"""Streaming views of lab results. Duplicate rows have no effect, however late they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from clinlake.contracts import Entity
from clinlake.functions import clinical
from clinlake.functions.dates import calendar_date, month
from clinlake.operators.dedup import has_valid_key_and_dates
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sources import hl7
from clinlake.streaming.jobs import (
    StreamJob,
    build_append_job,
    build_foreach_batch_job,
    deduplicate_stream,
)
from clinlake.streaming.ledger import BATCH, EventStore, is_new_batch

MONTH = "month"
FINDING_COLUMNS = ["result_id", "test_id", "emp_id", "loinc_code", "result_value"]


def aggregate_daily_counts(
    results_df: DataFrame, entity: Entity, last_day: dt.date, job_dir: str
) -> StreamJob:
    """Maintain exact distinct counts of results and abnormal results per result day and test.

    Each row is exploded into one fact for the total count and, if abnormal, another for the abnormal count. Each
    fact is counted when it is first seen, and only the month partitions whose counts changed are rewritten.
    """
    spark = results_df.sparkSession
    group_columns = ["result_day", "test_name"]
    is_abnormal = col("abnormal")
    abnormal_flags = when(clinical.is_abnormal(), lit([False, True])).otherwise(
        lit([False])
    )

    def extract_facts(df: DataFrame, run_date: dt.date) -> DataFrame:
        return df.filter(has_valid_key_and_dates(entity, run_date)).select(
            calendar_date("result_date").alias("result_day"),
            "test_name",
            "result_id",
            explode(abnormal_flags).alias("abnormal"),
        )

    def count_facts(facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy(*group_columns, month("result_day").alias(MONTH)).agg(
            count_if(~is_abnormal).alias("results"),
            count_if(is_abnormal).alias("abnormal_results"),
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*group_columns, MONTH).agg(
            *[F.sum(name).alias(name) for name in ("results", "abnormal_results")]
        )

    event_store = EventStore(
        extract_facts(results_df, last_day),
        f"{job_dir}/ledger",
        "result_id",
        "result_day",
    )
    table = SnapshotTable(
        spark,
        f"{job_dir}/table",
        count_facts(extract_facts(results_df, last_day)).schema,
        MONTH,
    )

    def process_batch(batch_df: DataFrame, batch_id: int, run_date: dt.date) -> None:
        with event_store.entering(
            extract_facts(batch_df, run_date), batch_id
        ) as deduped_df:
            if is_new_batch(table, batch_id):
                table.merge(
                    count_facts(deduped_df.filter(col(BATCH) == batch_id)),
                    sum_counts,
                    batch=batch_id,
                )

    required_columns = dict.fromkeys(
        [
            *entity.keys,
            *entity.dates,
            "result_id",
            "result_date",
            "test_name",
            "result_status",
        ]
    )
    return build_foreach_batch_job(
        results_df.select(*required_columns),
        job_dir,
        last_day,
        process_batch,
        lambda: table.read().drop(MONTH),
    )


def emit_abnormal_alerts(messages_df: DataFrame, job_dir: str) -> StreamJob:
    """Append one follow-up alert per distinct abnormal finding in an HL7 feed. A changed value is a new finding."""
    findings_df = hl7.lab_results(messages_df).filter(
        clinical.is_abnormal() & col("result_id").isNotNull()
    )
    return build_append_job(
        deduplicate_stream(findings_df.select(*FINDING_COLUMNS)).withColumn(
            "followup_priority", lit("High")
        ),
        job_dir,
    )
