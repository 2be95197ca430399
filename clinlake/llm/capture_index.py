"""Build a global index of captures, sorted by URL and timestamp, using an external k-way merge.

Each task sorts the captures from its archives and writes them as a sorted run. Splitters sampled from the runs
range-partition the keys into shards of bounded size; a frequently captured URL can span shards. Each shard receives
one sorted slice of every run and merges them with a loser tree (Knuth, "The Art of Computer Programming", section
5.4.1), which avoids a second sort. In the result, all captures of a URL have consecutive ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from clinlake.llm.expressions import let
from clinlake.llm.warc import RECORD_SCHEMA
from clinlake.session import shuffle_partitions
from clinlake.sinks.scratch import materialize

CAPTURES_PER_SHARD = 250_000

_SAMPLES_PER_SHARD = 16
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?@]*@)?(?:www[0-9]*\.)?([^/?:]*)(?::(?:80|443)(?=[/?]|$))?([^?]*)\??(.*)"

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """The key under which spellings of one URL sort together, such as ``org,example,blog)/a?x=1&y=2``.

    Case, scheme, user, ``www``, default ports, the fragment and the order of parameters are ignored.
    """
    clean_url = regexp_replace(
        lower(substring_index(coalesce(url, lit("")), "#", 1)), r"[\x00-\x20]", "%20"
    )
    host, path, query = (
        regexp_extract(clean_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        lit(")"),
        let(path, lambda value: when(value == "", "/").otherwise(value)),
        let(
            sorted_query,
            lambda value: when(value == "", "").otherwise(concat(lit("?"), value)),
        ),
    )


def build_index(
    records_df: DataFrame, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index the records from ``read_archives``, dropping payloads and adding ``url_key`` and ``capture_rank``.

    The rank is zero-based and ordered by URL key, ``captured_at``, ``page_id``, archive path and offset, nulls first.
    Rows are stored in the same order. Duplicate rows get consecutive ranks.
    """
    keyed_df = (
        records_df.select(*RECORD_SCHEMA.names)
        .drop("payload")
        .withColumn("url_key", url_key(col("url")))
    )
    runs_df = materialize(
        keyed_df.withColumn("sort_key", _sort_key()).sortWithinPartitions("sort_key"),
        "capture-runs",
    )
    split_runs = partial(
        _split_runs, splitters=_sample_shard_boundaries(runs_df, shard_captures)
    )
    slice_schema = runs_df.select(
        lit(0).cast("long").alias("shard"), array(struct("*")).alias("captures")
    ).schema
    slices_df = runs_df.mapInArrow(split_runs, slice_schema.toNullable())

    index_schema = (
        runs_df.drop("sort_key")
        .schema.toNullable()
        .add("shard", "long")
        .add("capture_rank", "long")
    )
    merged_df = materialize(
        slices_df.groupBy("shard").applyInArrow(_merge_shard, index_schema),
        "capture-index",
    )
    # The single-partition window and the broadcast are cheap: both have only one row per shard.
    rank_offset = F.sum("count").over(
        Window.partitionBy(lit(0)).orderBy("shard")
    ) - col("count")
    offsets_df = (
        merged_df.groupBy("shard")
        .count()
        .select("shard", rank_offset.alias("first_rank"))
    )
    ranked_df = merged_df.join(broadcast(offsets_df), "shard")
    return ranked_df.withColumn(
        "capture_rank", col("capture_rank") + col("first_rank")
    ).drop("shard", "first_rank")


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical URL, oldest first. The sorted layout enables data skipping."""
    (key,) = index_df.sparkSession.range(1).select(url_key(lit(url))).first()
    return index_df.filter(col("url_key") == key).orderBy("capture_rank")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level for each item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]

    def next_entry(run_id: int) -> tuple:
        for item in iterators[run_id]:
            return False, item, run_id
        return True, None, run_id

    # Node n compares the winners of nodes 2n and 2n + 1 and stores the loser. The leaves, one per run, start at k.
    k = len(iterators)
    winners = [None] * k + [next_entry(run_id) for run_id in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_id = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        winner = next_entry(run_id)
        node = (k + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_id = winner


def _sort_key() -> Column:
    """Encode the composite sort key as a single string that sorts identically in Spark and Python."""

    def to_sortable_hex(column: str) -> Column:
        return lpad(F.hex(col(column).cast("long").bitwiseXOR(lit(-(2**63)))), 16, "0")

    parts = [
        "url_key",
        col("captured_at").cast("string"),
        to_sortable_hex("page_id"),
        "path",
        to_sortable_hex("offset"),
    ]
    return concat_ws(" ", *[coalesce(part, lit("")) for part in parts])


def _sample_shard_boundaries(runs_df: DataFrame, shard_captures: int) -> list[str]:
    """Sample boundary keys for evenly sized shards. Only a few keys per shard are collected to the driver."""
    num_captures = runs_df.count()
    num_shards = max(
        math.ceil(num_captures / shard_captures),
        shuffle_partitions(runs_df.sparkSession),
    )
    stride = max(num_captures // (num_shards * _SAMPLES_PER_SHARD), 1)
    samples = (
        runs_df.filter(pmod(xxhash64("sort_key"), lit(stride)) == 0)
        .select("sort_key")
        .distinct()
        .collect()
    )
    return sorted(key for (key,) in samples)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _split_runs(
    batches: Iterator[pa.RecordBatch], splitters: list[str]
) -> Iterator[pa.RecordBatch]:
    """Split each batch into sorted slices at shard boundaries and run boundaries."""
    for batch in batches:
        keys = batch["sort_key"].to_pylist()
        shard_ids = np.array([bisect_right(splitters, key) for key in keys], np.int64)
        is_new_run = [False, *(key < previous for previous, key in zip(keys, keys[1:]))]
        slice_starts = np.flatnonzero(
            (np.diff(shard_ids, prepend=-1) != 0) | is_new_run
        )
        captures = pa.ListArray.from_arrays(
            [*slice_starts, len(keys)], batch.to_struct_array()
        )
        yield pa.record_batch({"shard": shard_ids[slice_starts], "captures": captures})


def _merge_shard(slices: pa.Table) -> pa.Table:
    capture_lists = slices["captures"].combine_chunks()
    captures = pa.Table.from_struct_array(capture_lists.flatten())
    entries = list(zip(captures["sort_key"].to_pylist(), range(len(captures))))
    bounds = np.cumsum([0, *capture_lists.value_lengths().to_pylist()])
    sorted_indices = [
        index
        for _, index in merge_runs(
            [entries[start:end] for start, end in zip(bounds, bounds[1:])]
        )
    ]
    merged = captures.drop_columns("sort_key").take(sorted_indices)
    merged = merged.append_column("shard", pa.repeat(slices["shard"][0], len(merged)))
    return merged.append_column("capture_rank", pa.array(np.arange(len(merged))))
