"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinlake.operators.ordered import with_window_measures, sum_after, sum_before
from clinlake.operators.skew import HotKeys


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return each group's ``value_count`` and exact ``median``, taking the lower middle value for even counts.

    Uses a histogram, so a group's values are never collected in memory. Nulls are ignored.
    """
    count = col("count")
    count_below = col("below")
    count_above = col("above")
    histogram = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    return (
        with_window_measures(
            histogram,
            keys,
            [value_col],
            hot,
            below=sum_before(count),
            above=sum_after(count),
        )
        .filter(
            (count_below + count >= count_above) & (count_below < count + count_above)
        )
        .select(
            *keys,
            col(value_col).alias("median"),
            (count_below + count + count_above).alias("value_count"),
        )
    )
