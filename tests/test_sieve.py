from clinlake.operators import sieve
from clinlake.operators.sieve import BloomFilter
from tests.comparing import sort_rows, rows


def test_bloom_filter_matches_duplicate_keys_including_null(spark):
    keys_df = spark.createDataFrame(
        [(1,), (2,), (2,), (None,), (None,), (3,)], "key long"
    )
    duplicates_df, unique_df = BloomFilter.of_repeated(keys_df, ["key"]).split(
        keys_df, ["key"]
    )
    assert (rows(duplicates_df), rows(unique_df)) == (
        sort_rows([(2,), (2,), (None,), (None,)]),
        [(1,), (3,)],
    )


def test_overloaded_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SLOTS", 16)
    bloom_filter = BloomFilter.of(spark.range(200), ["id"])
    matched_keys = {
        key for (key,) in rows(bloom_filter.split(spark.range(1_000), ["id"])[0])
    }
    assert (
        bloom_filter.slots.count() <= 16
        and set(range(200)) <= matched_keys
        and len(matched_keys) < 400
    )
