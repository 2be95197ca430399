"""Deduplication of record versions and exact duplicates by business key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc_nulls_last,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from clinlake.contracts import Entity
from clinlake.functions.dates import all_dates_on_or_before
from clinlake.operators.skew import HotKeys, find_hot_keys
from clinlake.session import shuffle_partitions

INGEST_TS_COLUMN = "ingest_ts"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies row number limits of up to 1,000 before the shuffle, so each task shuffles
    at most ``n`` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting descending by ``order_by`` and then the other columns, nulls last.

    The result does not depend on input order or partitioning. Null is treated as a regular key.
    """
    return top_n_per_key(
        df, keys, _dedup_sort_order(df, keys, order_by), 1, "_rank"
    ).drop("_rank")


def flag_survivors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return all rows, flagging the one per key that :func:`deduplicate_by_key` would keep.

    Only one row is flagged, even among exact duplicates. To avoid shuffling them, hot-key rows are
    compared with a broadcast of the surviving rows.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    is_survivor = (
        row_number().over(
            Window.partitionBy(*keys).orderBy(*_dedup_sort_order(df, keys, order_by))
        )
        == 1
    )
    if not hot:
        return df.withColumn(flag_col, is_survivor)

    hot_df, non_hot_df = hot.split(df, keys)
    row_struct = struct(*df.columns).alias("_row")
    # The broadcast has one row per hot key.
    survivors = broadcast(deduplicate_by_key(hot_df, keys, order_by).select(row_struct))
    candidates = hot_df.select("*", row_struct)
    superseded = candidates.join(survivors, "_row", "left_anti").drop("_row")
    survivor_copies = number_duplicates(
        candidates.join(survivors, "_row", "left_semi").drop("_row"), "_number"
    )
    return (
        non_hot_df.withColumn(flag_col, is_survivor)
        .union(superseded.withColumn(flag_col, lit(False)))
        .union(survivor_copies.select(*df.columns, col("_number") == 1))
    )


def number_duplicates(df: DataFrame, number_col: str) -> DataFrame:
    """Number each row's exact duplicates from 1 in ``number_col`` by counting them and exploding across tasks.

    Duplicates differ only in their order, which may change when a task is retried.
    """
    count = col("_copies")
    chunk_start = col("_first")
    chunk_size = ceil(sqrt(count))
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_first", explode(sequence(lit(1), count, chunk_size)))
        .repartition(shuffle_partitions(df.sparkSession), "_first", *df.columns)
        .select(
            *df.columns,
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, count))
            ).alias(number_col),
        )
    )


def _dedup_sort_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    columns = [
        column
        for column in dict.fromkeys([*order_by, *df.columns])
        if column not in keys
    ]
    return [desc_nulls_last(column) for column in columns or keys]


def has_valid_key_and_dates(entity: Entity, run_date: dt.date) -> Column:
    """Return whether all business key columns are non-null and all checked dates are on or before ``run_date``."""
    is_valid = all_dates_on_or_before(entity.dates, run_date)
    for key in entity.keys:
        is_valid &= col(key).isNotNull()
    return is_valid


def get_latest_records(
    bronze: DataFrame, entity: Entity, run_date: dt.date, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid version of each record, breaking ties by the declared columns in order, descending.

    Columns declared after the last requested one only break ties between rows that match on every
    requested column. They are pruned, so they are neither read nor shuffled; this includes long free text.
    """
    columns = list(columns or entity.columns)
    last_required_index = max(
        entity.columns.index(column) for column in (*entity.keys, *columns)
    )
    candidates = bronze.filter(has_valid_key_and_dates(entity, run_date)).select(
        INGEST_TS_COLUMN, *entity.columns[: last_required_index + 1]
    )
    return deduplicate_by_key(candidates, entity.keys).select(*columns)
