"""Join a stream of results to a stream of orders, regardless of arrival order or lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from clinlake.contracts import MAX_TURNAROUND_DAYS
from clinlake.functions.clinical import turnaround_days
from clinlake.functions.dates import all_dates_on_or_before, month
from clinlake.operators.skew import many_to_many_join
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.streaming.jobs import StreamJob, build_foreach_batch_job
from clinlake.streaming.ledger import BATCH, EventStore, is_new_batch


def match_results(
    tests_df: DataFrame,
    results_df: DataFrame,
    last_day: dt.date,
    job_dir: str,
    max_days: int = MAX_TURNAROUND_DAYS,
) -> StreamJob:
    """Match orders to results dated up to ``max_days`` later, appending each pair once when both have arrived.

    The join runs within each micro-batch, so unlike a stream-stream join it can handle skew on a hot ``test_id``.
    """
    spark = tests_df.sparkSession
    orders_df = tests_df.select("test_id", "order_date").dropna()
    valid_results_df = results_df.select("test_id", "result_id", "result_date").dropna()
    # Union both streams into one; events with a null result_id are orders.
    events_df = orders_df.withColumnRenamed("order_date", "time").unionByName(
        valid_results_df.withColumnRenamed("result_date", "time"),
        allowMissingColumns=True,
    )

    def build_output(pairs_df: DataFrame) -> DataFrame:
        return _filter_by_turnaround(pairs_df, max_days).withColumn(
            "result_month", month("result_date")
        )

    event_store = EventStore(
        events_df, f"{job_dir}/ledger", "test_id", "time", reach_days=max_days
    )
    table = SnapshotTable(
        spark,
        f"{job_dir}/table",
        build_output(orders_df.join(valid_results_df, "test_id")).schema,
        "result_month",
    )

    def process_batch(batch_df: DataFrame, batch_id: int, run_date: dt.date) -> None:
        with event_store.entering(
            batch_df.filter(all_dates_on_or_before(["time"], run_date)), batch_id
        ) as deduped_df:
            if is_new_batch(table, batch_id):
                table.append(
                    build_output(_join_new_pairs(deduped_df, batch_id)), batch=batch_id
                )

    return build_foreach_batch_job(
        events_df,
        job_dir,
        last_day,
        process_batch,
        lambda: table.read().drop("result_month"),
    )


def _join_new_pairs(events_df: DataFrame, batch_id: int) -> DataFrame:
    is_order = col("result_id").isNull()
    event_time = col("time")
    orders_df = events_df.filter(is_order).select(
        "test_id", event_time.alias("order_date"), col(BATCH).alias("order_batch")
    )
    results_df = events_df.filter(~is_order).select(
        "test_id", "result_id", event_time.alias("result_date"), BATCH
    )
    return many_to_many_join(results_df, orders_df, ["test_id"]).filter(
        greatest(BATCH, "order_batch") == batch_id
    )


def _filter_by_turnaround(pairs_df: DataFrame, max_days: int) -> DataFrame:
    return pairs_df.filter(turnaround_days().between(0, max_days)).select(
        "test_id",
        "order_date",
        "result_id",
        "result_date",
        turnaround_days().cast("double").alias("tat_days"),
    )
