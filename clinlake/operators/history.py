"""SCD Type 2 history: one row per period in which a record's tracked columns were unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from clinlake.operators.dedup import deduplicate_by_key
from clinlake.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_before,
)
from clinlake.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys


def prepare_change_records(
    changes: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Drop rows with a null key or time, prune unneeded columns and rename ``time_col`` to ``valid_from``.

    Columns before the last tracked one are kept as tie-breakers for rows with the same timestamp.
    """
    required_cols = changes.columns[
        : max(map(changes.columns.index, [*keys, *tracked_cols])) + 1
    ]
    return (
        changes.dropna(subset=[*keys, time_col])
        .select(col(time_col).alias("valid_from"), *required_cols)
        .drop(time_col)
    )


def assign_versions(
    changes: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    hot: HotKeys | None = None,
    *,
    keep_untracked: bool = False,
) -> DataFrame:
    """Deduplicate the output of :func:`prepare_change_records` by key and time, and assign each row a version.

    Adds ``opens_version``, ``version_no``, the version's ``valid_to`` and the key's ``first_seen``. Unless
    ``keep_untracked`` is set, tie-breaker columns are dropped before anything is materialized, because
    they may contain protected data.
    """
    hot = find_hot_keys(changes, keys) if hot is None else hot
    columns = (
        changes.columns if keep_untracked else [*keys, "valid_from", *tracked_cols]
    )

    def deduplicate_and_version(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return _with_version_columns(
            deduplicate_by_key(df, [*keys, "valid_from"]).select(*columns),
            keys,
            tracked_cols,
            hot_keys,
        )

    hot_df, non_hot_df = hot.split(changes, keys)
    # For non-hot keys, all the windows share a single shuffle.
    non_hot_versioned = deduplicate_and_version(
        non_hot_df.repartition(*keys), NO_HOT_KEYS
    )
    return (
        non_hot_versioned.unionByName(deduplicate_and_version(hot_df, hot))
        if hot
        else non_hot_versioned
    )


def _with_version_columns(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str], hot: HotKeys
) -> DataFrame:
    valid_from = col("valid_from")
    opens_version = col("opens_version")
    state = struct(*tracked_cols)
    with_prev_state = with_window_measures(
        df, keys, ["valid_from"], hot, _was=last_before(state)
    )
    flagged = with_prev_state.withColumns(
        {
            "opens_version": ~state.eqNullSafe(col("_was")),
            "_start": when(col("_was").isNull(), valid_from),
        }
    )
    with_validity = with_window_measures(
        flagged.drop("_was"),
        keys,
        ["valid_from"],
        hot,
        version_no=sum_before(opens_version.cast("int")),
        first_seen=last_before(col("_start")),
        valid_to=first_after(when(opens_version, valid_from)),
    )
    version_no = (col("version_no") + opens_version.cast("int")).cast("int")
    return with_validity.withColumns(
        {"version_no": version_no, "first_seen": coalesce("first_seen", valid_from)}
    ).drop("_start")


def extract_versions(
    versioned: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version. Periods include ``valid_from`` and exclude ``valid_to``, with no gaps."""
    is_current = col("valid_to").isNull().alias("is_current")
    return versioned.filter("opens_version").select(
        *keys, "version_no", *tracked_cols, "valid_from", "valid_to", is_current
    )


def build_scd2_history(
    changes: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from change records. Re-sent rows add no version; reverting to earlier values does."""
    return extract_versions(
        assign_versions(
            prepare_change_records(changes, keys, time_col, tracked_cols),
            keys,
            tracked_cols,
        ),
        keys,
        tracked_cols,
    )
