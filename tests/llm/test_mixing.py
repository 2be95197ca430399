from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from clinlake.llm import mixing, queries
from clinlake.llm.mixing import apply_mix, compute_capped_targets, pivot, plan_mix
from tests.comparing import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


def redistribute_targets(sizes):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes.keys() - capped)
        targets = {
            source: capped.get(
                source, remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in sizes
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def assert_within_half_a_document(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.taken == row.size * row.copies
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_query_meets_source_targets(spark, sample_dir):
    sizes = Counter()
    for row in read_table_rows(sample_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        redistribute_targets(sizes)
    )
    assert_within_half_a_document(plan_rows)


def test_redistributes_excess_from_capped_sources():
    sizes = {"small": 10, "middle": 40, "large": 150, "empty": 0, "unweighted": 0}
    targets = compute_capped_targets(
        sizes,
        {"small": 3, "middle": 1, "large": 1, "empty": 5},
        scale=1.5,
        max_copies=2,
    )
    assert targets == {
        "small": 20,
        "middle": 80,
        "large": 200,
        "empty": 0,
        "unweighted": 0,
    }


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    probabilities = [0.1, 0.5, 0.0, 0.9, 1.0, 0.3, 0.3]
    sizes = [7, 1, 4, 20, 3, 20, 2]
    rng = np.random.default_rng(0)
    outcomes = np.array([pivot(probabilities, sizes, rng) for _ in range(20_000)])
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_deep_sampling_tree_meets_targets_and_is_partition_invariant(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 3 = 0, 'hot', string(id % 7)) source"
    )

    def build_plan(num_partitions, seed=0):
        settings = {
            "scale": 0.8,
            "size": col("doc_id") % 90,
            "seed": seed,
            "node_rows": 8,
        }
        return plan_mix(
            docs.repartition(num_partitions), mixing.repeating_weights(1, 2), **settings
        )

    baseline_df = build_plan(2).drop("row_key")
    assert_within_half_a_document(baseline_df.collect())
    assert_same_rows(baseline_df, build_plan(7).drop("row_key"))
    assert rows(baseline_df, "doc_id", "copies") != rows(
        build_plan(2, seed=1), "doc_id", "copies"
    )


def test_samples_edge_case_rows_according_to_plan(either_session):
    docs = with_conflicting_columns(create_documents_df(either_session, EDGE_CASE_ROWS))
    plan_df = plan_mix(docs, **queries.MIX_SETTINGS)
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs, plan_df)
    assert len(plan_rows) == len(EDGE_CASE_ROWS) and mixed_df.columns == docs.columns
    sizes = {row.source: row.source_size for row in plan_rows}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        redistribute_targets(sizes)
    )
    assert_within_half_a_document(plan_rows)
    expected = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(rows(mixed_df, "doc_id", "source")) == expected


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(
            create_documents_df(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]),
            {},
        )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert apply_mix(docs, plan_mix(docs, {})).isEmpty()
