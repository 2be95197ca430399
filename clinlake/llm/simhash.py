"""Near-duplicate detection with SimHash, using pigeonhole blocking to find candidate pairs.

Split 64 bits into ``b`` blocks. Two fingerprints within Hamming distance ``d`` agree on at least ``b - d`` whole
blocks, so joining on every combination of that many blocks finds all such pairs (Manku et al., "Detecting
near-duplicates for web crawling", 2007). ``b`` grows with the corpus to keep random bucket collisions rare.

Large duplicate clusters stay cheap. Identical fingerprints are deduplicated before the search. Skewed buckets are
split into cells, and each pair of cells is verified in its own task. Each task emits only enough edges to preserve
connectivity, rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from clinlake.llm.batches import map_text_chunks
from clinlake.llm.selection import ROW_KEY, row_key, replicate_documents
from clinlake.operators.components import connected_components
from clinlake.operators.skew import lookup_join
from clinlake.sinks.scratch import materialize

BITS = 64
HASH_SEED = 42
CELL_SIZE = 512

_MAX_RANDOM_COLLISIONS = 2
_MAX_SHARED_BLOCKS = 5
_SAMPLES_PER_CELL = 16
_SHINGLE_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**19
_BUCKET_KEYS = ["mask", "bits"]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the fingerprint as a bigint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a text without words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_text_chunks(text, compute_fingerprints, "long")


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(width, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id, kept, row_key`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    document's connected component, and the document with that id is marked ``kept``.

    Texts without words have the fingerprint 0 and are matched like any other. Null ids sort last.
    Duplicate rows get the same result.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), row_key()).alias("order")
    hashed = materialize(
        docs.select(sort_key, simhash(col("text"), shingle_words).alias("fingerprint")),
        "simhashes",
    )
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("order").alias("first"), count("*").alias("documents")
    )
    fingerprints = materialize(fingerprints, "distinct-simhashes")

    components = connected_components(
        build_similarity_edges(fingerprints, max_distance), "left", "right"
    )
    clustered = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = clustered.filter(col("component").isNotNull() | (col("documents") > 1))
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint")),
        "simhash-groups",
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = materialize(
        lookup_join(clustered, representatives, ["component"]).select(
            "fingerprint", "leader"
        ),
        "simhash-leaders",
    )

    representative = coalesce("leader", "order")
    return lookup_join(hashed, lookup, ["fingerprint"]).select(
        f"order.{ROW_KEY}.doc_id",
        "fingerprint",
        representative[ROW_KEY]["doc_id"].alias("component_id"),
        (representative == col("order")).alias("kept"),
        f"order.{ROW_KEY}",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_near_duplicates`` cluster, even if that row is duplicated."""
    dedup_results = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return replicate_documents(docs, row_key(), dedup_results, F.max("kept"))


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {BITS // 4}")
    for num_shared in range(2, _MAX_SHARED_BLOCKS + 1):
        num_blocks = max_distance + num_shared
        if num_fingerprints <= _MAX_RANDOM_COLLISIONS * 2 ** (
            BITS * num_shared // num_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``left, right`` edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    cells = materialize(
        _split_buckets_into_cells(
            fingerprints, block_masks(fingerprints.count(), max_distance), cell_size
        ),
        "simhash-cells",
    )

    def build_join_side(side: str, other_key: str, other_cells: Column) -> DataFrame:
        members = col("members").alias(side)
        return cells.select(
            *_BUCKET_KEYS,
            col("cell").alias(f"{side}_cell"),
            explode(other_cells).alias(other_key),
            members,
        )

    left = build_join_side("left", "right_cell", sequence("cell", col("cells") - 1))
    right = build_join_side("right", "left_cell", sequence(lit(0).cast("long"), "cell"))
    cell_pairs = left.join(right, [*_BUCKET_KEYS, "left_cell", "right_cell"]).select(
        "left", "right"
    )
    return cell_pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "left long, right long",
    )


def _split_buckets_into_cells(
    fingerprints: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Split each non-singleton bucket into ``cells`` lists of at most roughly ``cell_size`` ``members``."""

    def assign_buckets(df: DataFrame) -> DataFrame:
        masked = array(
            *[col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks]
        )
        return df.select("fingerprint", posexplode(masked).alias(*_BUCKET_KEYS))

    # Estimate bucket sizes from a sample. The estimates only affect how many cells a bucket is split into.
    stride = max(cell_size // _SAMPLES_PER_CELL, 1)
    sampled = assign_buckets(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(stride)) == 0)
    )
    skewed_buckets = (
        sampled.groupBy(*_BUCKET_KEYS)
        .agg(ceil(count("*") * stride / cell_size).alias("cells"))
        .filter("cells > 1")
    )
    return (
        lookup_join(
            assign_buckets(fingerprints),
            materialize(skewed_buckets, "crowded-buckets"),
            _BUCKET_KEYS,
        )
        .fillna({"cells": 1})
        .groupBy(
            *_BUCKET_KEYS,
            "cells",
            pmod(xxhash64("fingerprint"), col("cells")).alias("cell"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter((size("members") > 1) | (col("cells") > 1))
    )


def _verify_candidate_pairs(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two cells by Hamming distance, flushing matches as star edges whenever the buffer fills."""
    pairs, num_pairs = [], 0
    for batch in meetings:
        for left, right in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(left_indices):
                pairs.append(np.stack([left[left_indices], right[right_indices]]))
                num_pairs += len(left_indices)
            if num_pairs >= _EDGE_BATCH_SIZE:
                yield _to_star_edges(np.hstack(pairs))
                pairs, num_pairs = [], 0
    if pairs:
        yield _to_star_edges(np.hstack(pairs))


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce a ``(2, n)`` array of pairs to edges from each node to the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"left": nodes[is_child], "right": nodes[parent[is_child]]})
