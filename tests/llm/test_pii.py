"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from clinlake.llm import queries
from clinlake.llm.pii.boosting import (
    fit_boosted_trees,
    calibrate_threshold,
    fit_detector,
)
from clinlake.llm.pii.detector import Detector, detect_pii, redact, format_spans
from clinlake.llm.pii.examples import generate_synthetic_examples
from clinlake.llm.training import sigmoid
from tests.comparing import get_query_plan, rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    with_conflicting_columns,
)

RULES_ONLY_DETECTOR = Detector([], {})


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_on_random_text(spark, detector):
    rng = Random(0)
    fragments = [
        *"@.+-() _1aé😀\n",
        "x.y",
        "a@b.c",
        "10.",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "+1 ",
        "4111 1111 ",
        "1" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    detections_df = detect_pii(create_documents_df(spark, enumerate(texts)), detector)
    result = rows(
        detections_df.select(
            "doc_id", format_spans(F.filter("spans", lambda span: span["certain"]))
        )
    )
    assert result == [
        (doc_id, ",".join(reference_spans(text))) for doc_id, text in enumerate(texts)
    ]
    assert all(
        any(pii_type in spans for _, spans in result) for pii_type in REFERENCE_RULES
    )


def test_query_detects_rule_based_spans_and_secrets_without_false_positives(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.personal_data_spans(spark, sample_dir)
    secret_spans = []
    for doc_id, *counts, checksum, spans in rows(result):
        rule_spans = reference_spans(text := texts.pop(doc_id))
        assert counts == [
            sum(span.startswith(pii_type) for span in rule_spans)
            for pii_type in REFERENCE_RULES
        ]
        assert checksum == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        secret_matches = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16}', text
        )
        secret_spans.append(
            [f"secret:{match.start()}:{match.end()}" for match in secret_matches]
        )
        assert spans == ",".join(rule_spans + secret_spans[-1])
    assert not texts and any(secret_spans)
    assert_no_python_udfs(get_query_plan(result))
    assert "Exchange" not in get_query_plan(result)


def test_context_disambiguates_identical_formats(spark, detector):
    cases = {
        "Call me on 6175550142 tonight": "Call me on [PHONE] tonight",
        "The file has 6175550142 bytes": None,
        "The root is 1.7320508075688787": None,
        "SSN: 219099999, thanks": "SSN: [SSN], thanks",
        "We shipped order 617-555-0142 today": None,
        "😀 Ring (617) 555-0142 or +1 (617) 555-0143.": "😀 Ring [PHONE] or [PHONE].",
        "jo [at] example [dot] org, jo@example.org": "[EMAIL], [EMAIL]",
        "client 2001:db8::8a2e:370:7334 left at 12:30:45": "client [IP] left at 12:30:45",
        "Amex 3782 822463 10005 expires 2031-04-17": "Amex [CARD] expires 2031-04-17",
        "password=0a1b2c3d4e5f6a7b8c in commit 0a1b2c3d4e5f6a7b8c": "password=[SECRET] in commit 0a1b2c3d4e5f6a7b8c",
        "root@10.0.0.1": "[EMAIL]",
    }
    redacted = rows(
        redact(create_documents_df(spark, enumerate(cases)), detector), "doc_id", "text"
    )
    assert [text for _, text in redacted] == [
        expected or text for text, expected in cases.items()
    ]


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 2_000, seed=1).withColumn(
        "truth", format_spans(col("spans"))
    )
    pairs = rows(
        detect_pii(examples_df, detector).select("truth", format_spans(col("spans")))
    )
    assert (
        np.mean([expected == predicted for expected, predicted in pairs if expected])
        > 0.95
    )
    assert (
        np.mean([expected == predicted for expected, predicted in pairs if predicted])
        > 0.95
    )


def test_spark_tree_inference_matches_training_predictions(spark):
    features = np.random.default_rng(0).integers(0, 10, (400, 3))
    labels = (features[:, 0] > 4) & (features[:, 1] > 6) | (features[:, 2] == 3)
    trees, log_odds = fit_boosted_trees(
        features, labels, np.ones(400, bool), trees=30, depth=3
    )
    assert ((log_odds > 0) == labels).all()
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "row int, features array<int>"
    )
    scores = rows(
        features_df.select("row", Detector(trees, {}).probability(features_df.features))
    )
    assert [score for _, score in scores] == pytest.approx(sigmoid(log_odds))


def test_calibration_selects_lowest_threshold_meeting_target_precision():
    log_odds = np.array([4.0, 3, 2, 1, -1, -2])
    labels = np.array([1, 1, 0, 1, 0, 0])
    assert calibrate_threshold(log_odds, labels, 0.9) == pytest.approx(sigmoid(2.5))
    assert calibrate_threshold(log_odds, labels, 0.5) == pytest.approx(0.5)
    assert calibrate_threshold(log_odds, 0 * labels, 0.5) is None


def test_handles_long_repetitive_text_and_many_matches(spark, detector):
    texts = [
        "1" * 300_000,
        "1 " * 50_000,
        "a@b" + ".c" * 100_000,
        "a" * 300_000 + " @",
        "é a@b.c 10.0.0.1 " * 10_000,
    ]
    redacted_df = redact(create_documents_df(spark, enumerate(texts), 5), detector)
    lengths = [
        len(text)
        for text in (
            texts[0],
            texts[1],
            "[EMAIL]",
            texts[3],
            "é [EMAIL] [IP] " * 10_000,
        )
    ]
    expected = list(zip(range(5), (0, 0, 1, 0, 20_000), lengths))
    assert rows(redacted_df.select("doc_id", size("spans"), length("text"))) == expected


def test_redact_leaves_edge_case_rows_unchanged(either_session, detector):
    docs = with_conflicting_columns(create_documents_df(either_session, EDGE_CASE_ROWS))
    expected = [(*row, []) for row in rows(docs, "doc_id", "text")]
    assert rows(redact(docs, detector), "doc_id", "text", "spans") == expected


def test_empty_input(spark):
    assert fit_detector(generate_synthetic_examples(spark, 0)) == RULES_ONLY_DETECTOR
    assert redact(create_documents_df(spark, []), RULES_ONLY_DETECTOR).isEmpty()
    assert (
        redact(
            create_documents_df(spark, [(1, "a@b.c 617-555-0142")]), RULES_ONLY_DETECTOR
        )
        .first()
        .text
        == "[EMAIL] 617-555-0142"
    )
