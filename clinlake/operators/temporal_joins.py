"""As-of and time-range joins on a key.

Both avoid a per-key Cartesian product. The two sides are unioned into one timeline per key and scanned
in a single ordered pass, so the cost grows with the sum of their sizes rather than the product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from clinlake.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_after,
)
from clinlake.operators.skew import HotKeys


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    join_key: str,
    *,
    event_id: str,
    event_time: str,
    state_time: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    ``states_df`` must have at most one row per key and time. Null keys never match.
    """
    state_columns = [column for column in states_df.columns if column != join_key]
    state_rows_df = states_df.dropna(subset=[join_key, state_time]).select(
        join_key,
        col(state_time).alias("_time"),
        lit(False).alias("_is_event"),
        struct(*state_columns).alias("_state"),
    )
    event_rows_df = events_df.withColumns(
        {"_time": col(event_time), "_is_event": lit(True)}
    )
    timeline_df = event_rows_df.unionByName(state_rows_df, allowMissingColumns=True)
    filled_df = with_window_measures(
        timeline_df,
        [join_key],
        ["_time", "_is_event", event_id],
        hot,
        _known=last_before(col("_state")),
    )
    return filled_df.filter("_is_event").select(*events_df.columns, "_known.*")


def aggregate_following_events(
    anchors_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    window_duration: dt.timedelta,
    *,
    anchor_id: str,
    anchor_time: str,
    event_id: str,
    event_time: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Aggregate the events for each anchor's key within ``window_duration`` after the anchor time, bounds inclusive.

    Adds ``event_count`` and the earliest event's ``first_<event_id>`` and ``first_<event_time>``. The
    count is the number of events after the window start minus the number after the window end.
    """
    start_marker, event_marker, end_marker = 0, 1, 2
    window_end = col(anchor_time) + lit(window_duration)
    marker = col("_edge")
    boundaries_df = anchors_df.withColumn(
        "_edge", explode(lit([start_marker, end_marker]))
    ).withColumn(
        "_time", when(marker == start_marker, col(anchor_time)).otherwise(window_end)
    )
    event_rows_df = events_df.dropna(subset=[join_key, event_time]).select(
        join_key,
        lit(event_marker).alias("_edge"),
        col(event_time).alias("_time"),
        col(event_id).alias("_event"),
    )
    timeline_df = with_window_measures(
        boundaries_df.unionByName(event_rows_df, allowMissingColumns=True),
        [join_key],
        ["_time", "_edge", "_event", anchor_id],
        hot,
        _later=sum_after((marker == event_marker).cast("int")),
        _next=first_after(when(marker == event_marker, struct("_event", "_time"))),
    )
    first_event = when(
        (marker == start_marker) & (col("_next._time") <= window_end), col("_next")
    )
    return (
        timeline_df.filter(marker != event_marker)
        .groupBy(*anchors_df.columns)
        .agg(
            F.sum(
                when(marker == start_marker, col("_later")).otherwise(-col("_later"))
            ).alias("event_count"),
            F.max(first_event["_event"]).alias(f"first_{event_id}"),
            F.max(first_event["_time"]).alias(f"first_{event_time}"),
        )
    )
