"""Test that each pipeline stage is applied to the output of the previous stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from clinlake.llm import queries
from clinlake.sinks.scratch import materialize
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    flatten_sequences,
    with_conflicting_columns,
)
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    reference_fingerprint,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    input_dtypes = docs.dtypes
    outputs = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir), name)
        outputs.append(docs.collect())
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = outputs
    assert (
        set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids)
        for row in read_table_rows(sample_dir, "labels")
    )
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )

    normalized_texts = [re.sub(r"\s", "", row.text) for row in exact_deduped]
    assert sorted(normalized_texts) == sorted(
        {re.sub(r"\s", "", row.text) for row in non_toxic}
    )

    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in exact_deduped
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 4)
    )
    assert Counter(
        components[fingerprints[row.doc_id]] for row in near_deduped
    ) == Counter(set(components.values()))

    words_before, words_after = (
        sum(len(row.text.split()) for row in output) for output in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert Counter(
        row.doc_id for row in flatten_sequences(packed) if row.start == 0
    ) == Counter(row.doc_id for row in mixed)
    assert all(len(row.input_ids) == row.capacity for row in packed)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", set()),
        ("exact_dedup", {900, 901}),
        ("simhash_near_dedup", {901, 902}),
        ("source_mix", {900, 901, 902}),
        ("best_fit_packing", set()),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    labels = spark.createDataFrame([(None, 1), (907, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    output_rows = (
        flatten_sequences(result.collect())
        if name == "best_fit_packing"
        else result.collect()
    )
    assert {row.doc_id for row in output_rows} == {
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    } - dropped
    assert result.columns == docs.columns or name == "best_fit_packing"


def test_packed_output_does_not_rescan_input_documents(spark, tmp_path):
    docs = materialize(
        create_documents_df(spark, [(1, "one two"), (1, "one two"), (2, "three")]),
        "mixed",
    )
    packed = corpus_pipeline.best_fit_packing(spark, docs, str(tmp_path))
    assert not set(packed.inputFiles()) & set(docs.inputFiles())
    assert Counter(row.doc_id for row in flatten_sequences(packed.collect())) == {
        1: 2,
        2: 1,
    }


@pytest.mark.parametrize(
    "given, survivors",
    [(EDGE_CASE_ROWS, {None, 903, 904, 905, 906, 907, 908}), ([], set())],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, given, survivors):
    with_conflicting_columns(create_documents_df(spark, given)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, None, 0) for doc_id, *_ in given]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.doc_id
        for row in flatten_sequences(
            corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
    } == survivors
