"""Streaming views of test orders. Late rows are never dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from clinlake.contracts import OVERDUE_DAYS, Entity
from clinlake.functions import clinical
from clinlake.functions.dates import calendar_date
from clinlake.operators.dedup import (
    INGEST_TS_COLUMN,
    deduplicate_by_key,
    has_valid_key_and_dates,
)
from clinlake.operators.quality import REASON_COLUMN, Validator
from clinlake.operators.skew import lookup_join
from clinlake.session import cached
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.streaming.jobs import StreamJob, build_foreach_batch_job
from clinlake.streaming.ledger import DAY, ChangeLog, is_new_batch


def track_overdue_orders(
    tests_df: DataFrame,
    entity: Entity,
    last_day: dt.date,
    job_dir: str,
    overdue_days: int = OVERDUE_DAYS,
) -> StreamJob:
    """Track orders that are still open more than ``overdue_days`` after their order date.

    The as-of date is the latest ingest date seen, so an order can become overdue without receiving an update.

    Order history is partitioned by ingest date. Only a version ingested at the same time or later can supersede a
    new row, so an on-time batch reads one partition. Open orders have their own table, which drops them once closed.
    """
    state_columns = entity.columns[: entity.columns.index("status") + 1]
    states_df = tests_df.select(
        INGEST_TS_COLUMN, *state_columns, calendar_date(INGEST_TS_COLUMN).alias(DAY)
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, entity.keys, [INGEST_TS_COLUMN, *state_columns])

    history = SnapshotTable(
        tests_df.sparkSession, f"{job_dir}/orders", states_df.schema, DAY, regroup=True
    )
    open_orders = ChangeLog(
        states_df,
        f"{job_dir}/table",
        lambda df: get_latest_records(df).filter(clinical.is_open()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int, run_date: dt.date) -> None:
        min_day, max_day = batch_df.agg(
            F.min(DAY).cast("string"), F.max(DAY).cast("string")
        ).first()
        if max_day is None:
            return
        with cached(
            get_latest_records(
                batch_df.filter(has_valid_key_and_dates(entity, run_date))
            )
        ) as updates_df:
            recent_df = history.read(
                [day for day in history.manifest()["partitions"] if day >= min_day]
            )
            existing_df = lookup_join(
                recent_df, updates_df.select(*entity.keys), entity.keys, "left_semi"
            )
            as_of_date = max(max_day, open_orders.note("today", max_day))
            open_orders.add(
                get_latest_records(updates_df.unionByName(existing_df)),
                batch_id,
                today=as_of_date,
            )
            if is_new_batch(history, batch_id):
                history.append(updates_df, batch=batch_id)

    def read_overdue_orders() -> DataFrame:
        as_of_date = dt.date.fromisoformat(
            open_orders.note("today", last_day.isoformat())
        )
        return (
            open_orders.read()
            .filter(clinical.is_overdue(as_of_date, overdue_days))
            .select("test_id", "emp_id", "provider_name", "order_date", "status")
            .withColumn("days_open", clinical.days_open(as_of_date))
        )

    return build_foreach_batch_job(
        states_df, job_dir, last_day, process_batch, read_overdue_orders
    )


def track_quality_alerts(
    df: DataFrame,
    entity: Entity,
    job_dir: str,
    threshold: float = 0.05,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Track the sliding ingest-time windows whose reject rate exceeds ``threshold``.

    Each row is validated as of its own ingest date. A late row can raise or clear an alert. The state is two
    counters per window, so it grows with the time span covered rather than with the row count.
    """
    validation = (
        Validator(df)
        .dates(entity.dates, calendar_date(INGEST_TS_COLUMN))
        .mandatory(entity.mandatory)
        .domains(entity.domains)
        .check()
    )
    reject_rate = col("rejected_rows") / col("total_rows")
    alerts_df = (
        validation.rows.groupBy(
            window(INGEST_TS_COLUMN, window_duration, slide_duration)
        )
        .agg(
            count("*").alias("total_rows"), count(REASON_COLUMN).alias("rejected_rows")
        )
        .filter(reject_rate > threshold)
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "total_rows",
            "rejected_rows",
            reject_rate.alias("reject_rate"),
        )
    )
    table = SnapshotTable(df.sparkSession, f"{job_dir}/table", alerts_df.schema)
    writer = alerts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return StreamJob(df.sparkSession, job_dir, writer, table.read)
