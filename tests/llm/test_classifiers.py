"""Tests for the quality and toxicity models: correctness against brute force and accuracy on held-out rows."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from clinlake.llm import queries
from clinlake.llm.quality import ChainBatch, fit_quality, score_quality
from clinlake.llm.toxicity import (
    drop_toxic,
    fit_and_score,
    fit_toxicity,
    score_toxicity,
)
from clinlake.llm.training import fit_logistic, collect_labelled_sample, sigmoid
from tests.comparing import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["zorg", "blixt", "quaxhead", "wuffgy", "jibbz"]
SPAM_TEXT = "WIN $$$ NOW!!! CLICK ### HERE!!! WIN $$$ NOW!!! CLICK ### HERE!!! " * 3


def generate_toxic_text(seed, num_words=120):
    rng = Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


@pytest.fixture(scope="module")
def quality_model(spark):
    def build_text(doc_id):
        lines = [
            generate_text(10 * doc_id + i, 10 + 7 * i) for i in range(1 + doc_id % 5)
        ]
        return "\n".join(
            lines
            if doc_id % 3
            else [line.upper().replace(" ", "!!! $$$ ") for line in lines]
        )

    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*((doc_id, build_text(doc_id)) for doc_id in range(300)), *EDGE_CASE_ROWS],
        )
    )
    edge_case_labels = [
        (900, 0),
        (901, None),
        (None, 1),
        (907, 1),
        (907, 1),
        (5_000, 0),
    ]
    return fit_quality(
        docs,
        create_labels_df(
            spark,
            [
                *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)),
                *edge_case_labels,
            ],
        ),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # Many near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (doc_id, f"{generate_toxic_text(0)} gardening handbook {doc_id}")
        for doc_id in range(1_000, 1_200)
    ]
    texts = [
        (
            doc_id,
            (
                generate_text(doc_id, 20 + doc_id * 3)
                if doc_id % 4
                else generate_toxic_text(doc_id, 20 + doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 1_000))
        for doc_id, _ in texts + near_duplicates
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts + near_duplicates + EDGE_CASE_ROWS)
    )
    return fit_toxicity(
        docs,
        create_labels_df(
            spark, [*labels, (900, 1), (901, None), (None, 1), (907, 0), (907, 0)]
        ),
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, least_recall",
    [
        (queries.line_quality, "quality", 3, 1, 0.98),
        (queries.compression_toxicity, "toxic", 5, 0, 0.85),
    ],
)
def test_held_out_accuracy(
    spark, large_sample_dir, query, label, folds, fold, least_recall
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(large_sample_dir, "labels")
    }
    scored_rows = query(spark, large_sample_dir).collect()
    assert len(scored_rows) == len(read_table_rows(large_sample_dir, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([predicted for actual, predicted in held_out_pairs if actual])
        > least_recall
    )
    assert (
        np.mean([predicted for actual, predicted in held_out_pairs if not actual])
        < 0.02
    )


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.line_quality, 3, 1), (queries.compression_toxicity, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, query, folds, fold
):
    queries.read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    queries.read_table(spark, sample_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)).drop("bad_lines"),
        query(spark, sample_dir).drop("bad_lines"),
    )


def test_forward_backward_marginals_match_brute_force():
    chain = np.array([0, 0, 0, 0, 0, 3, 4, 4])
    evidence = np.random.default_rng(0).normal(0, 2, 8)
    agreement = 1.3
    labellings = np.array(list(product((0, 1), repeat=8)))
    agreement_counts = (
        (labellings[:, 1:] == labellings[:, :-1]) & (chain[1:] == chain[:-1])
    ).sum(axis=1)
    weights = np.exp(labellings @ evidence + agreement * agreement_counts)
    forward, backward = ChainBatch(chain).sweeps(evidence, agreement)
    assert sigmoid(forward + backward - evidence) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_bad_lines_are_reported_and_weighted_by_length(spark, quality_model):
    lines = [
        generate_text(1),
        "",
        SPAM_TEXT.strip(),
        generate_text(2),
        SPAM_TEXT.strip(),
    ]
    [(score, bad_lines)] = rows(
        score_quality(
            create_documents_df(spark, [(1, "\n".join(lines))]), quality_model
        ),
        "score",
        "bad_lines",
    )
    assert bad_lines == [2, 4]
    assert score == pytest.approx(
        len((lines[0] + lines[3]).encode()) / len("".join(lines).encode()), abs=0.1
    )


def test_quality_scoring_does_not_truncate_long_text(spark, quality_model):
    docs = create_documents_df(
        spark, [(1, LONG_TEXT), (2, LONG_TEXT + f"\n{SPAM_TEXT}" * 20_000)]
    )
    assert rows(score_quality(docs, quality_model), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


def test_detects_toxic_words_regardless_of_position_and_case(spark, toxicity_model):
    toxic_passage = " ".join(generate_toxic_text(seed, 10) for seed in range(12))
    toxic_texts = [
        generate_toxic_text(7_001),
        generate_text(7_002, 30) + " ZORG!!! You, Quaxhead?",
        f"{generate_text(7_003, 20_000)} {toxic_passage}",
    ]
    benign_texts = [
        generate_text(7_004),
        generate_text(7_003, 20_000),
        "gardening handbook " * 5,
    ]
    docs = create_documents_df(spark, enumerate(toxic_texts + benign_texts))
    assert rows(drop_toxic(docs, toxicity_model), "doc_id") == [(3,), (4,), (5,)]


def test_fit_and_score_matches_separate_calls(either_session):
    texts = [
        (doc_id, generate_text(doc_id) if doc_id % 4 else generate_toxic_text(doc_id))
        for doc_id in range(160)
    ]
    docs = with_conflicting_columns(
        create_documents_df(either_session, texts + EDGE_CASE_ROWS)
    )
    labels_df = create_labels_df(
        either_session,
        [
            *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)),
            (None, 1),
            (907, 0),
        ],
    )
    single_pass_df = fit_and_score(docs, labels_df)
    two_pass_df = score_toxicity(docs, fit_toxicity(docs, labels_df))
    assert_same_rows(
        single_pass_df.select("row.doc_id", "score", "predicted"),
        two_pass_df.select("doc_id", "score", "predicted"),
    )
    assert_same_rows(single_pass_df.select("row.*"), docs)
    flagged_ids = {
        doc_id
        for (doc_id,) in rows(
            single_pass_df.filter("predicted = 1").select("row.doc_id")
        )
    }
    assert flagged_ids <= set(range(0, 160, 4)) and len(flagged_ids) >= 36


def test_scores_edge_case_rows(spark, quality_model, toxicity_model):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    for scored_df in (
        score_quality(docs, quality_model),
        score_toxicity(docs, toxicity_model),
    ):
        scores = rows(scored_df, "doc_id", "score")
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert scores[2:5] == [(900, 0), (901, 0), (902, 0)]
        assert scores[9] == pytest.approx(scores[10])
    assert_same_rows(drop_toxic(docs, toxicity_model), docs)


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_drop_toxic_keeps_all_rows_with_insufficient_labels(spark, known):
    docs = create_documents_df(
        spark, [(1, generate_text(1)), (2, None), (3, generate_toxic_text(3))]
    )
    assert (
        drop_toxic(docs, fit_toxicity(docs, create_labels_df(spark, known))).count()
        == 3
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    labels_df = create_labels_df(spark, [])
    assert score_toxicity(docs, fit_toxicity(docs, labels_df)).isEmpty()
    assert fit_and_score(docs, labels_df).isEmpty()
    untrained_model = fit_quality(docs, labels_df)
    assert score_quality(docs, untrained_model).isEmpty()
    assert rows(
        score_quality(
            create_documents_df(spark, [(1, "a\nb"), (2, "")], 2), untrained_model
        ),
        "score",
    ) == [(0,), (0.5,)]


def test_training_sample_respects_row_and_size_limits(spark):
    docs = create_documents_df(spark, [(doc_id, "x" * 100) for doc_id in range(200)])
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    )
    assert np.bincount(
        collect_labelled_sample(docs, labels_df, 30, 10**6, per_label=True)[1]
    ).tolist() == [30, 20]
    assert len(collect_labelled_sample(docs, labels_df, 30, 1_050)[0]) == 10


def test_logistic_regression_recovers_positive_rates():
    weights = fit_logistic(
        np.array([[1.0, 0], [1, 1]]),
        np.array([10, 700]),
        np.array([100, 1_000]),
        penalty=1e-9,
    )
    assert sigmoid(np.cumsum(weights)) == pytest.approx([0.1, 0.7], abs=1e-3)
