"""Skew-aware window functions over the preceding or following rows of each key.

A plain window sorts all rows of a key in one task. Here a hot key is split into range buckets along
its sort order. The window is evaluated per bucket, and the other buckets' contributions are joined in
from a summary table with one row per bucket. As-of joins, gap detection, running counts and exact
medians are all built on this.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from clinlake.operators.skew import HotKeys, find_hot_keys
from clinlake.sinks.scratch import materialize

_RANGE_BUCKET_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over either the preceding or the following rows, excluding the current row."""

    value: Column
    additive: bool
    ahead: bool

    def across(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.ahead else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.additive:
            return coalesce(F.sum(value).over(window), lit(0))
        return last(value, ignorenulls=True).over(window)

    def of_slice(self, order_by: Sequence[str]) -> Column:
        if self.additive:
            return F.sum(self.value)
        pick_nearest = min_by if self.ahead else max_by
        return pick_nearest(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def combine(self, within_bucket: Column, cross_bucket: Column) -> Column:
        return (
            within_bucket + coalesce(cross_bucket, lit(0))
            if self.additive
            else coalesce(within_bucket, cross_bucket)
        )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(value, additive=False, ahead=False)


def first_after(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value in the following rows."""
    return WindowMeasure(value, additive=False, ahead=True)


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows, or 0 if there are none."""
    return WindowMeasure(value, additive=True, ahead=False)


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the following rows, or 0 if there are none."""
    return WindowMeasure(value, additive=True, ahead=True)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one new column per measure. ``order_by`` must be unique within a key; null is treated as a regular key."""
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.withColumns(
            {name: m.across(m.value, keys, order_by) for name, m in measures.items()}
        )

    df = materialize(df, "timeline")
    bucketed = df.withColumn(
        _RANGE_BUCKET_COLUMN, _range_bucket_id(df, keys, order_by, hot)
    )
    key_struct = struct(*keys).alias("_key")
    summaries = (
        bucketed.filter(hot.contains(keys))
        .groupBy(key_struct, _RANGE_BUCKET_COLUMN)
        .agg(*[m.of_slice(order_by).alias(name) for name, m in measures.items()])
    )
    cross_bucket = struct(
        *[
            m.across(col(name), ["_key"], [_RANGE_BUCKET_COLUMN]).alias(name)
            for name, m in measures.items()
        ]
    )
    # The broadcast has one row per bucket, and the bucket count is bounded by `hot`, not by the data volume.
    return (
        bucketed.withColumns(
            {
                name: m.across(m.value, [*keys, _RANGE_BUCKET_COLUMN], order_by)
                for name, m in measures.items()
            }
        )
        .select("*", key_struct)
        .join(
            broadcast(
                summaries.select(
                    "_key", _RANGE_BUCKET_COLUMN, cross_bucket.alias("_carried")
                )
            ),
            ["_key", _RANGE_BUCKET_COLUMN],
            "left",
        )
        .withColumns(
            {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop("_key", _RANGE_BUCKET_COLUMN, "_carried")
    )


def _range_bucket_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotKeys
) -> Column:
    """Return a bucket ID that is non-decreasing in each key's sort order, and 0 for non-hot keys.

    The ID is found by binary search over boundaries sampled from the hot rows, one per salt bucket.
    This keeps buckets similar in size even when rows are clustered in time.
    """
    sort_key = struct(xxhash64(*keys).alias("_hash"), *order_by)
    sample_hash = xxhash64(*order_by)
    boundaries_df = (
        df.filter(hot.contains(keys))
        .groupBy(xxhash64(*keys), pmod(sample_hash, hot.pieces(keys)))
        .agg(min_by(sort_key, sample_hash).alias("cut"))
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    boundaries_json, num_boundaries = boundaries_df.select(
        to_json("cuts"), size("cuts")
    ).first()
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)

    def advance_search(rank: Column, step: Column) -> Column:
        return when(
            get(boundaries, rank + step - 1) <= sort_key, rank + step
        ).otherwise(rank)

    search_steps = lit(
        [2**power for power in range(num_boundaries.bit_length(), -1, -1)]
    )
    return when(
        hot.contains(keys), aggregate(search_steps, lit(0), advance_search)
    ).otherwise(0)
