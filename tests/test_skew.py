"""Check that skew handling balances partitions without changing results."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from clinlake.marts.orders import order_fact
from clinlake.operators import skew
from clinlake.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from clinlake.operators.quantiles import lower_median
from clinlake.operators.temporal_joins import as_of_join, aggregate_following_events
from clinlake.session import override_conf
from tests.comparing import assert_same_rows, sort_rows, get_query_plan, rows


@pytest.fixture
def skewed(strained):
    """Return a skewed DataFrame where a third of the rows have key 0 and a fifth of the rest have a null key."""
    return strained.range(3_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 400 END AS key",
        "CASE WHEN id % 7 < 2 AND id NOT BETWEEN 1000 AND 2000 THEN pmod(hash(id), 90) END AS value",
    )


@pytest.fixture
def uncoalesced(strained):
    with override_conf(strained, {"spark.sql.adaptive.enabled": "false"}):
        yield


def max_partition_fraction(df):
    sizes = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(struct("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_keys_with_high_row_counts_are_hot(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert rows(df.filter(hot_keys.contains(["key"])).distinct()) == [(-1,)]
    assert not skew.find_hot_keys(df.limit(3_000), ["key"])
    assert not skew.find_hot_keys(df.limit(0), ["key"])


def test_hot_key_threshold_scales_with_rows_per_task(spark, monkeypatch):
    df = spark.range(30_000_000).selectExpr("if(id % 1200 = 0, -1, id) AS key")
    assert not skew.find_hot_keys(df, ["key"])
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 100_000)
    [salt_buckets] = skew.find_hot_keys(df, ["key"]).pieces_by_hash.values()
    assert salt_buckets >= 25_000 / 300


def test_order_fact_is_balanced_with_skewed_test_id(strained, uncoalesced):
    tests = strained.range(3_000).selectExpr(
        "id test_id", "id emp_id", "'Completed' status", "'2025-01-01' order_date"
    )
    results = strained.range(9_000).selectExpr(
        "id result_id",
        "if(id % 3 = 0, 7, id % 3000) test_id",
        "'2025-01-02' result_date",
        "'Normal' result_status",
    )
    employees = strained.range(3_000).selectExpr("id emp_id", "'NY' statecode")
    with override_conf(strained, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_fraction(
                order_fact(tests, results, employees, dt.date(2025, 6, 30))
            )
            < 0.1
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=20)
    value = expr("if(id % 50 = 0, -1, id)")
    [(frequent_value, estimate, total)] = rows(
        skew.approx_frequent_values(df, value, 0.01)
    )
    assert (frequent_value, total) == (-1, 200_000) and abs(estimate - 4_000) < 500
    assert rows(skew.approx_frequent_values(df.filter("id < 0"), value, 0.01)) == []


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    right_df = strained.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (-5, "d"), (None, "e")], "key int, label string"
    )
    assert_same_rows(
        skew.salted_join(skewed, right_df, ["key"], how),
        skewed.join(right_df, "key", how),
    )


@pytest.mark.parametrize("left_over", [0, 1])
def test_stale_hot_key_adds_no_rows_to_right_join(strained, skewed, left_over):
    right_df = strained.range(2).toDF("key")
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    df = skewed.filter((col("key") != 0) | (col("id") < left_over))
    assert_same_rows(
        skew.salted_join(df, right_df, ["key"], "right", hot=hot_keys),
        df.join(right_df, "key", "right"),
    )


def test_salted_join_is_balanced(strained, skewed, uncoalesced):
    right_df = strained.range(400).selectExpr("id AS key", "id AS label")
    assert max_partition_fraction(skewed.join(right_df, "key", "left")) > 0.33
    assert max_partition_fraction(skew.salted_join(skewed, right_df, ["key"])) < 0.25


def test_many_to_many_join_handles_skew_on_both_sides(strained, skewed, uncoalesced):
    other = strained.range(120).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 7 ELSE id END AS key", "id AS other"
    )
    joined_df = skew.many_to_many_join(skewed, other, ["key"])
    assert_same_rows(joined_df, skewed.join(other, "key"))
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_is_broadcast_only_within_size_threshold(spark, strained):
    def get_join_plan(session):
        return get_query_plan(
            skew.lookup_join(
                session.range(100),
                session.range(10).withColumn("label", lit(1)),
                ["id"],
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained)
    assert not skew.fits_broadcast(spark.range(40).select(repeat(lit("x"), 2**20)))


@pytest.mark.parametrize("salt_buckets", [None, 3])
def test_count_and_sum_matches_unsalted_aggregation(skewed, salt_buckets):
    expected = skewed.groupBy("key").agg(
        F.count("value").alias("value_count"), F.sum("value").alias("value_sum")
    )
    assert_same_rows(
        skew.count_and_sum(skewed, ["key"], "value", salt_buckets), expected
    )


def test_group_totals_match_window_aggregates(skewed, uncoalesced):
    aggregates = {"size": F.count("*"), "least": F.min("value")}
    result_df = skew.with_group_totals(skewed, ["key"], **aggregates)
    window = Window.partitionBy("key")
    assert_same_rows(
        result_df,
        skewed.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        ),
    )
    assert max_partition_fraction(result_df) < 0.25


def test_window_measures_match_native_window_functions(skewed):
    value = col("value")
    w = Window.partitionBy("key").orderBy("id")
    preceding = w.rowsBetween(Window.unboundedPreceding, -1)
    following = w.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.withColumns(
        {
            "a": last(value, True).over(preceding),
            "b": first(value, True).over(following),
            "c": coalesce(F.sum(value).over(preceding), lit(0)),
            "d": coalesce(F.sum(value).over(following), lit(0)),
        }
    )
    measures = {
        "a": last_before(value),
        "b": first_after(value),
        "c": sum_before(value),
        "d": sum_after(value),
    }
    assert_same_rows(
        with_window_measures(skewed, ["key"], ["id"], **measures), expected
    )


def test_window_measures_distribute_single_key_across_partitions(skewed, uncoalesced):
    result_df = with_window_measures(
        skewed.withColumn("key", lit(0)), ["key"], ["id"], before=sum_before(lit(1))
    )
    matching_df = result_df.filter(col("before") == col("id"))
    assert matching_df.count() == 3_000
    assert max_partition_fraction(matching_df) < 0.4


def test_lower_median(skewed):
    groups = defaultdict(list)
    for _, key, value in skewed.dropna(subset=["value"]).collect():
        groups[key].append(value)
    expected = sort_rows(
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    )
    assert rows(lower_median(skewed, ["key"], "value")) == expected


def generate_events(seed, count):
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 8)
    keys = ["hot", "hot", "hot", None, *"abcdef"]
    return [
        (n, rng.choice(keys), start + dt.timedelta(hours=rng.randrange(48)))
        for n in range(count)
    ]


def test_as_of_join(either_session):
    events = generate_events(1, 200)
    states = list(
        {
            (key, time): (n, key, time) for n, key, time in generate_events(2, 60)
        }.values()
    )
    joined_df = as_of_join(
        either_session.createDataFrame(
            events, "event int, key string, time timestamp_ntz"
        ),
        either_session.createDataFrame(
            states, "state int, key string, since timestamp_ntz"
        ),
        "key",
        event_id="event",
        event_time="time",
        state_time="since",
    )
    expected = []
    for event, key, time in events:
        candidates = [
            (since, state)
            for state, k, since in states
            if key and k == key and since <= time
        ]
        expected.append((event, *max(candidates, default=(None, None))))
    assert rows(joined_df, "event", "since", "state") == expected


def test_aggregate_following_events_uses_inclusive_bounds(either_session):
    anchors = generate_events(3, 80)
    events = generate_events(4, 200)
    interval = dt.timedelta(hours=5)
    aggregated_df = aggregate_following_events(
        either_session.createDataFrame(
            anchors, "anchor int, key string, start timestamp_ntz"
        ),
        either_session.createDataFrame(
            events, "event int, key string, time timestamp_ntz"
        ),
        "key",
        interval,
        anchor_id="anchor",
        anchor_time="start",
        event_id="event",
        event_time="time",
    )
    expected = []
    for anchor, key, start in anchors:
        matches = [
            (time, event)
            for event, k, time in events
            if key and k == key and start <= time <= start + interval
        ]
        expected.append((anchor, len(matches), *min(matches, default=(None, None))))
    assert (
        rows(aggregated_df, "anchor", "event_count", "first_time", "first_event")
        == expected
    )
