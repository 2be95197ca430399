"""Pack documents into training sequences of several allowed lengths, using variable-sized best-fit bin packing.

Only documents that exceed the maximum length are split into multiple chunks. Chunks are placed longest first, each
in the open sequence, of any length, with the least remaining capacity that fits it. If none fits, a new sequence is
opened at the length with the lowest cost per token it can still expect to hold. Finally, every sequence is shrunk to
the cheapest length that holds its contents. See Friesen and Langston, "Variable sized bin packing" (1986).

Chunks are hash-partitioned into shards of bounded size, which are packed independently using only the chunk lengths.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clinlake.llm import token_bytes
from clinlake.llm.selection import ROW_KEY, row_key
from clinlake.operators.dedup import number_duplicates
from clinlake.operators.skew import find_hot_keys
from clinlake.sinks.scratch import materialize

PIECES_PER_SHARD = 4096

_PLACEMENT_SCHEMA = "doc_id long, content long, copy long, start long, tokens long, sequence_id long, capacity long, offset long"


class Placement(NamedTuple):
    sequence: int
    capacity: int
    offset: int


def training_costs(
    lengths: Iterable[int], overhead: float = 256, attention_parity: float = 16384
) -> dict[int, float]:
    """Estimate the training cost of a sequence of each length, in token equivalents.

    The cost is a fixed ``overhead``, a linear token term and a quadratic attention term. The last two are equal at a
    length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def materialize_tokens(docs: DataFrame, token_ids: Column) -> DataFrame:
    """Tokenise once for both :func:`pack` and :func:`build_sequences`, returning ``row_key, ids, length`` per row."""
    encoded = docs.select(
        row_key(), token_bytes.encode_token_ids(token_ids).alias("ids")
    )
    return materialize(
        encoded.withColumn("length", token_bytes.count(col("ids"))), "tokens", "zstd"
    )


def pack(
    docs: DataFrame,
    token_count: Column,
    costs: Mapping[int, float],
    chunks_per_shard: int = PIECES_PER_SHARD,
    key: Column | None = None,
) -> DataFrame:
    """Build a packing plan with ``doc_id, copy, start, tokens, sequence_id, capacity, offset, row_key`` per chunk.

    ``token_count`` is a document's length, and ``costs`` maps each allowed sequence length to its cost. A chunk holds
    ``tokens`` tokens of its document, beginning at ``start``, and is placed at ``offset`` in its sequence. The plan is
    deterministic for the same rows, regardless of partitioning; chunks of equal length are placed in id order.

    A document whose length is null or 0 gets one row, with 0 tokens and no sequence. Duplicate rows are each packed,
    numbered by ``copy`` from 1. Null is a valid id. ``key`` supplies the ``row_key`` when the input has no text
    column.
    """
    if not costs or min(costs) < 1:
        raise ValueError("name at least one sequence length, and only positive ones")
    max_length = max(costs)
    doc_lengths = docs.select(
        _key_or_default(key), greatest(token_count.cast("long"), lit(0)).alias("length")
    )
    numbered = materialize(number_duplicates(doc_lengths, "copy"), "lengths")
    num_chunks = numbered.agg(F.sum(ceil(col("length") / max_length))).first()[0] or 1

    starts = F.sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    chunk_size = least(col("length") - col("start"), lit(max_length)).alias("tokens")
    chunks = numbered.withColumn("start", explode(starts)).select(
        f"{ROW_KEY}.*", "copy", "start", chunk_size
    )

    def pack_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "content", "copy", "start")
        ]
        rows = rows.drop_columns("shard").sort_by(
            [("tokens", "descending"), *tiebreakers]
        )
        sequences, capacities, offsets = zip(
            *best_fit(rows["tokens"].to_pylist(), costs)
        )
        sequence_ids = [key[0].as_py() << 32 | sequence for sequence in sequences]
        placement_columns = {
            "sequence_id": sequence_ids,
            "capacity": capacities,
            "offset": offsets,
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | placement_columns)

    shard = pmod(
        xxhash64(*chunks.columns), lit(math.ceil(num_chunks / chunks_per_shard))
    )
    placed = (
        chunks.filter("tokens > 0")
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    placements = placed.unionByName(
        chunks.filter("tokens = 0"), allowMissingColumns=True
    )
    return placements.withColumn(ROW_KEY, struct("doc_id", "content")).drop("content")


def build_sequences(
    docs: DataFrame,
    placements: DataFrame,
    token_ids: Column,
    padding_id: int,
    key: Column | None = None,
) -> DataFrame:
    """Apply a packing plan to ``docs``, returning ``sequence_id, capacity, input_ids, doc_ids, offsets, starts, lengths``.

    ``token_ids`` is an array of 32-bit ids or the ``ids`` column from :func:`materialize_tokens`. Its lengths and
    ``key`` must match those used for packing. ``input_ids`` is padded to the capacity, and ``offsets`` marks where each
    chunk begins, for masking attention between documents. ``starts`` and ``lengths`` give each chunk's token range in
    its document. A document without tokens gets its own row, with a null ``sequence_id`` and a capacity of 0.
    """
    plan = materialize(placements, "placements")
    encoded = docs.select(_key_or_default(key), token_ids.alias("ids"))
    ids_type = "array<int>"
    if isinstance(input_type := encoded.schema["ids"].dataType, ArrayType):
        encoded = encoded.withColumn("ids", token_bytes.encode_token_ids(col("ids")))
        ids_type = input_type.simpleString()

    ids = token_bytes.slice_tokens(col("ids"), col("start"), col("tokens")).alias("ids")
    chunk = struct("offset", "doc_id", "start", "tokens", ids)
    grouped_chunks = _join_token_ids(
        plan.filter(col("sequence_id").isNotNull()), encoded
    ).groupBy("sequence_id", "capacity")
    empty_defaults = {
        "capacity": lit(0),
        "offset": lit(0),
        "ids": lit(None).cast(encoded.schema["ids"].dataType),
    }
    unplaced = plan.filter(col("sequence_id").isNull()).withColumns(empty_defaults)
    sequences = grouped_chunks.agg(
        sort_array(collect_list(chunk)).alias("pieces")
    ).unionByName(
        unplaced.select("sequence_id", "capacity", array(chunk).alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        token_bytes.concat_and_pad_ids(col("pieces.ids"), col("capacity"), padding_id)
        .cast(ids_type)
        .alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        col("pieces.start").alias("starts"),
        col("pieces.tokens").alias("lengths"),
    )


def _key_or_default(key: Column | None) -> Column:
    # Match the type of a materialized key. Otherwise the join adds a cast and cannot reuse an earlier shuffle.
    return (
        (row_key() if key is None else key)
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias(ROW_KEY)
    )


def _join_token_ids(placements: DataFrame, encoded: DataFrame) -> DataFrame:
    """Join each placement to its document's ``ids``. Deduplication and the join share one shuffle."""
    if not (hot_keys := find_hot_keys(placements, [ROW_KEY])):
        return placements.join(encoded.dropDuplicates([ROW_KEY]), ROW_KEY)
    hot_rows, other_rows = hot_keys.split(placements, [ROW_KEY])
    hot_ids, other_ids = (
        df.dropDuplicates([ROW_KEY]) for df in hot_keys.split(encoded, [ROW_KEY])
    )
    # Safe to broadcast: there is one row per hot key.
    return other_rows.join(other_ids, ROW_KEY).unionByName(
        hot_rows.join(broadcast(hot_ids), ROW_KEY)
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Placement]:
    """Assign chunks to sequences. ``sizes`` must be positive and fit the maximum length, and should be descending."""
    open_bins: list[tuple[int, int]] = []
    used_tokens, assignments, remaining_tokens = [], [], sum(sizes)
    for size in sizes:
        if (best_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, sequence = open_bins.pop(best_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            sequence = len(used_tokens)
            used_tokens.append(0)
        assignments.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, sequence))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= used)[1]
        for used in used_tokens
    ]
    return [
        Placement(sequence, capacities[sequence], offset)
        for sequence, offset in assignments
    ]
