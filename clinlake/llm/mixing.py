"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents. The integer part is guaranteed;
the fractional part is the probability of one extra copy. Pairs of undecided documents randomly exchange probability
mass, preserving their combined expected size, until one of them reaches 0 or 1 (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). Each source therefore ends up within
half a document of its target, a bound that independent sampling would not give.

Each source is hash-partitioned into leaves of bounded size. Each leaf yields at most one undecided document, and
these are resolved in a reduction tree, so no task has to hold an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from clinlake.llm.batches import word_count
from clinlake.llm.selection import ROW_KEY, row_key, replicate_documents
from clinlake.operators.dedup import number_duplicates
from clinlake.sinks.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
NODE_ROWS = 2048


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights by cycling ``pattern`` over the sources (code-point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, scale: float, max_copies: float
) -> dict:
    """Allocate ``scale`` times the total size across sources by weight, as exact fractions.

    Each source is capped at ``max_copies`` times its size; the excess is redistributed to the others by weight.
    """
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if min([scale, max_copies, *exact_weights.values()]) < 0:
        raise ValueError("weights, scale and max_copies must not be negative")
    budget = Fraction(scale) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        filter(exact_weights.get, sizes),
        key=lambda name: sizes[name] / exact_weights[name],
    ):
        targets[source] = min(
            Fraction(max_copies) * sizes[source],
            budget * exact_weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    scale: float = 1.0,
    max_copies: float = 2,
    size: Column | None = None,
    seed: int = 0,
    node_rows: int = NODE_ROWS,
) -> DataFrame:
    """Build a sampling plan with ``doc_id, size, source_size, target, taken, copies, source, row_key`` per input row.

    ``weights`` maps each ``source`` to its weight, or is a function that builds that mapping from the sorted sources;
    see ``compute_capped_targets``. ``size`` defaults to the word count. The plan is deterministic for the same rows
    and seed, regardless of partitioning. Weights are configuration, so more than ``MAX_SOURCES`` sources is an error.

    Null is a valid source, and a source without a weight is not sampled. A document whose size is null or 0 is never
    sampled. Ids only seed the random draws: rows with null or duplicate ids are treated as separate documents.
    """
    if node_rows < 2:
        raise ValueError("a node of the tree needs at least two rows")
    size = greatest(
        word_count(col("text")) if size is None else size.cast("long"), lit(0)
    )
    source = struct(col("source").cast("string").alias("name")).alias("source")
    doc_sizes = materialize(
        number_duplicates(
            docs.select(row_key("source"), source, size.alias("size")), "repeat"
        ),
        "sizes",
    )
    source_totals = (
        doc_sizes.groupBy("source.name")
        .agg(F.sum("size"), count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    source_totals.sort(key=lambda row: (row.name is None, row.name))

    sizes = {name: total for name, total, _ in source_totals}
    targets = compute_capped_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, scale, max_copies
    )
    leaf_counts = {
        name: math.ceil(row_count / node_rows) for name, _, row_count in source_totals
    }
    # Safe to broadcast: there is one row per source, and the source count was checked above.
    quotas = broadcast(
        docs.sparkSession.createDataFrame(_compute_quotas(sizes, targets, leaf_counts))
    )

    is_eligible = col("size") > 0
    undecided = doc_sizes.join(quotas, "source").select(
        f"{ROW_KEY}.*",
        "source_number",
        "size",
        pmod(xxhash64(ROW_KEY, "repeat", lit(seed)), col("leaves")).alias("node"),
        when(is_eligible, col("copies")).otherwise(0).alias("copies"),
        when(is_eligible, col("chance")).otherwise(0.0).alias("chance"),
    )
    rounded = _round_in_tree(
        undecided, max(leaf_counts.values(), default=1), node_rows, seed
    )
    return rounded.join(quotas.drop("copies", "chance"), "source_number").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        col("source.name").alias("source"),
        struct("doc_id", "content").alias(ROW_KEY),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents that ``plan_mix`` sampled from ``docs``, with all their columns and one row per copy."""
    return replicate_documents(docs, row_key("source"), plan, F.sum("copies"))


def _compute_quotas(
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    leaves: Mapping[Source, int],
) -> pa.Table:
    sampling_rates = [
        targets[name] / size if size else Fraction(0) for name, size in sizes.items()
    ]
    columns = {
        "source": pa.StructArray.from_arrays(
            [pa.array(list(sizes), pa.string())], ["name"]
        ),
        "source_number": pa.array(range(len(sizes)), pa.int32()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array([float(targets[name]) for name in sizes], pa.float64()),
        "leaves": pa.array([leaves[name] for name in sizes], pa.int64()),
        "copies": pa.array([math.floor(rate) for rate in sampling_rates], pa.int64()),
        "chance": pa.array([float(rate % 1) for rate in sampling_rates], pa.float64()),
    }
    return pa.table(columns)


def _round_in_tree(
    undecided: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each node and pass its undecided rows to its parent, up to the root of the widest tree."""
    level_results = []
    while True:
        round_node = _make_node_rounder(
            [seed % 2**64, len(level_results)], is_root=num_nodes == 1
        )
        rounded = undecided.groupBy("source_number", "node").applyInArrow(
            round_node, undecided.schema.toNullable()
        )
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, [*level_results, rounded])
        rounded = materialize(rounded, "rounded")
        level_results.append(rounded.filter("chance = 0"))
        undecided = rounded.filter("chance > 0").withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = math.ceil(num_nodes / fan_in)


def _make_node_rounder(
    seeds: list[int], is_root: bool
) -> Callable[[pa.Table], pa.Table]:
    def round_node(rows: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [*seeds, rows["source_number"][0].as_py(), rows["node"][0].as_py()]
        )
        # Process large documents first, so the one left undecided tends to be small.
        rows = rows.sort_by(
            [(name, "descending") for name in ("size", "content", "doc_id", "chance")]
        )
        probs = np.array(
            pivot(rows["chance"].to_pylist(), rows["size"].to_pylist(), rng)
        )
        if is_root:
            # A source's last undecided document cannot be paired, so round it to the outcome closest to the target.
            probs = np.round(probs)
        updated_columns = {
            "copies": rows["copies"].to_numpy() + (probs == 1),
            "chance": probs % 1,
        }
        return pa.table(
            {name: updated_columns.get(name, rows[name]) for name in rows.column_names}
        )

    return round_node


def pivot(
    probs: Sequence[float], sizes: Sequence[int], rng: np.random.Generator
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving their size-weighted sum and each one's expectation."""
    probs, pending = list(probs), None
    for current, draw in enumerate(rng.random(len(probs)).tolist()):
        if not 0 < probs[current] < 1:
            continue
        if pending is None:
            pending = current
            continue
        to_pending = min(
            sizes[pending] * (1 - probs[pending]), sizes[current] * probs[current]
        )
        to_current = min(
            sizes[current] * (1 - probs[current]), sizes[pending] * probs[pending]
        )
        recipient, donor = (
            (pending, current)
            if draw * (to_pending + to_current) < to_current
            else (current, pending)
        )
        mass = sizes[pending] * probs[pending] + sizes[current] * probs[current]
        probs[recipient] = min(mass / sizes[recipient], 1.0)
        probs[donor] = min(max(mass - sizes[recipient], 0.0) / sizes[donor], 1.0)
        pending = next(
            (index for index in (recipient, donor) if 0 < probs[index] < 1), None
        )
    return probs
