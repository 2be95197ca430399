"""Skew-resistant joins and aggregations, for when one key holds a large share of the rows.

Adaptive query execution can only split a skewed join whose two sides come straight from a shuffle, and never
the nullable side of an outer join. Joins onto a freshly deduplicated table do not qualify, so hot keys are
detected up front and salted explicitly. The choice of hot keys affects the query plan, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clinlake.session import shuffle_partitions

SALT_COLUMN = "_salt"

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS_SETTING = "spark.clinlake.minHotRows"
MIN_HOT_ROWS = 20_000
SALT_BUCKETS_PER_PARTITION = 4
# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 200

MAX_BROADCAST_ROWS_SETTING = "spark.clinlake.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def approx_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``value, estimated_rows, total_rows`` for values found in about ``min_share`` of the rows or more.

    Uses a single pass with a fixed-size mergeable sketch; only sketches are shuffled. The estimation error is
    less than a quarter of ``min_share`` times ``total_rows``. Null counts as a value.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    # Each scan task produces a sketch. That is too many for one task to merge, so merge them in groups first.
    merge_group = spark_partition_id() % shuffle_partitions(df.sparkSession)
    sketch_df = (
        df.select(value.alias("value"), merge_group.alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant: a global aggregate would still be evaluated on an empty table, and would fail.
        .groupBy(lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_values = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates_df = sketch_df.select(
        inline(top_values).alias("value", "estimated_rows"), "total_rows"
    )
    return estimates_df.filter(col("estimated_rows") >= min_share * col("total_rows"))


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key.

    Keys are identified by their 64-bit hash, which handles null and composite keys and keeps identifiers
    out of query plans. Hash collisions are harmless: a key that collides with a hot key is just salted too.
    """

    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def contains(self, keys: Sequence[str | Column]) -> Column:
        return xxhash64(*keys).isin(list(self.pieces_by_hash))

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all other rows."""
        return df.filter(self.contains(keys)), df.filter(~self.contains(keys))

    def pieces(self, keys: Sequence[str | Column]) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        # Use one hash set per bucket count: a map literal would need a linear scan for every row.
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in self.pieces_by_hash.items():
            hashes_by_bucket_count[count].append(key_hash)
        bucket_counts = [
            when(xxhash64(*keys).isin(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ]
        return coalesce(*bucket_counts, lit(1))

    def salt(self, keys: Sequence[str], row_hash: Column) -> Column:
        """Return the row's salt bucket, derived from ``row_hash``."""
        return when(
            self.contains(keys), pmod(row_hash, self.pieces(keys)).cast("int")
        ).otherwise(0)

    def every_salt(self, keys: Sequence[str | Column]) -> Column:
        return sequence(lit(0), self.pieces(keys) - 1)


NO_HOT_KEYS = HotKeys()
# Returns a table's hot keys for the given key columns.
HotKeyFinder = Callable[[Sequence[str]], HotKeys]


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    min_share: float = 0,
    min_rows: float = math.inf,
    at_most: float = math.inf,
) -> HotKeys:
    """Find keys that would each fill at least half a shuffle partition and hold at least ``min_share`` of the rows.

    Counts the rows, then aggregates a sample of the key columns. The sample size and number of hot keys scale
    with the partition count, not the table size. If ``df`` is expensive to compute, pass its underlying stored
    table. ``min_rows`` lowers the session's hot key threshold. ``at_most`` is a known upper bound on rows per key;
    if it is below the threshold, no Spark jobs are run.
    """
    min_rows = min(min_rows, get_min_hot_rows(df.sparkSession))
    if at_most < min_rows or (total_rows := df.count()) < max(min_rows, 1):
        return NO_HOT_KEYS
    rows_per_partition = total_rows / shuffle_partitions(df.sparkSession)
    hot_threshold = max(rows_per_partition / 2, total_rows * min_share, min_rows)
    fraction = min(_SAMPLES_PER_HOT_KEY / hot_threshold, 1.0)
    sample_counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    # Round up to powers of two to limit the number of distinct bucket counts, however many keys are hot.
    log2_buckets = ceil(
        log2(
            SALT_BUCKETS_PER_PARTITION * col("count") / (fraction * rows_per_partition)
        )
    )
    hot_keys_df = sample_counts_df.filter(
        col("count") >= hot_threshold * fraction
    ).withColumn("count", log2_buckets)
    return HotKeys(
        {key_hash: 2**exponent for key_hash, exponent in hot_keys_df.collect()}
    )


def row_salt_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns`` with the partition ID, so exact duplicates from different partitions are spread out too.

    Unlike ``rand()`` or a row counter, the hash is independent of row order within a partition, so a retried
    task assigns every row the same salt as the first attempt.
    """
    return xxhash64(spark_partition_id(), *columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting each hot key of ``left`` across several tasks.

    Only rows of ``right`` with a hot key are replicated; without hot keys this is a regular join.
    ``hot`` defaults to the hot keys of ``left``. The salt is derived from ``spread_by``, which
    defaults to all columns; pass a subset to let Spark prune the others.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    hot = find_hot_keys(left, on) if hot is None else hot
    if not hot:
        return left.join(right, list(on), how)

    salted_df = left.withColumn(
        SALT_COLUMN, hot.salt(on, row_salt_hash(spread_by or left.columns))
    )
    salts = hot.every_salt([col(key).try_cast(left.schema[key].dataType) for key in on])
    if how != "right":
        return salted_df.join(
            right.withColumn(SALT_COLUMN, explode(salts)), [*on, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    # A row of `right` may only be emitted as unmatched if none of its key's salt buckets has a match.
    # The broadcast holds one row per hot key.
    left_hot_keys_df = (
        left.filter(hot.contains(on))
        .select(*on, lit(True).alias("_partnered"))
        .distinct()
    )
    replicated_df = right.join(
        broadcast(left_hot_keys_df), list(on), "left"
    ).withColumn(
        SALT_COLUMN, explode(when(col("_partnered"), salts).otherwise(lit([0])))
    )
    joined_df = salted_df.withColumn("_matched", lit(True)).join(
        replicated_df, [*on, SALT_COLUMN], "right"
    )
    return joined_df.filter(col("_matched") | col("_partnered").isNull()).drop(
        SALT_COLUMN, "_matched", "_partnered"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both have hot keys. Each pair of a key's salt buckets is joined in one task."""
    if not (hot_right := find_hot_keys(right, on)):
        return salted_join(left, right, on, "inner")
    hot_left = find_hot_keys(left, on)

    def add_salts(
        df: DataFrame,
        hot: HotKeys,
        salt_column: str,
        other_hot: HotKeys,
        other_salt_column: str,
    ) -> DataFrame:
        salted_df = df.withColumn(salt_column, hot.salt(on, row_salt_hash(df.columns)))
        return salted_df.withColumn(
            other_salt_column, explode(other_hot.every_salt(on))
        )

    salted_left_df = add_salts(left, hot_left, "_row", hot_right, "_column")
    salted_right_df = add_salts(right, hot_right, "_column", hot_left, "_row")
    return salted_left_df.join(salted_right_df, [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. This triggers a Spark job."""
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(octet_length(struct("*").cast("string")))
    ).first()
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )
    return row_count <= max_rows and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and falling back to a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(
        df,
        lookup_df.distinct() if how in ("left_semi", "left_anti") else lookup_df,
        on,
        how,
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], hot: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like a window over ``keys`` but safe for hot keys.

    Rows with hot keys are not shuffled. They are aggregated map-side, and one row per hot key is broadcast back.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_exprs)

    hot_df, non_hot_df = hot.split(df, keys)
    group_key = struct(*keys).alias("_key")
    hot_totals_df = hot_df.groupBy(group_key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    hot_with_totals_df = (
        hot_df.select("*", group_key)
        .join(broadcast(hot_totals_df), "_key")
        .drop("_key")
    )
    return non_hot_df.withColumns(window_exprs).unionByName(hot_with_totals_df)


def count_and_sum(
    df: DataFrame, keys: Sequence[str], metric: str, salt_buckets: int | None = None
) -> DataFrame:
    """Compute ``{metric}_count`` and ``{metric}_sum`` over the non-null values of each group.

    Map-side aggregation reduces a hot key to one row per task. ``salt_buckets`` adds an intermediate aggregation,
    which only helps when there are so many tasks that even those partial rows overload one reducer.
    """
    count_column = f"{metric}_count"
    sum_column = f"{metric}_sum"
    aggregates = [F.count(metric).alias(count_column), F.sum(metric).alias(sum_column)]
    if not salt_buckets:
        return df.groupBy(*keys).agg(*aggregates)
    partial_df = (
        df.withColumn(SALT_COLUMN, spark_partition_id() % salt_buckets)
        .groupBy(*keys, SALT_COLUMN)
        .agg(*aggregates)
    )
    return partial_df.groupBy(*keys).agg(
        F.sum(count_column).alias(count_column), F.sum(sum_column).alias(sum_column)
    )
