"""Test model accuracy on held-out data and check for label leakage."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from clinlake.models.anomalies import score_provider_anomalies
from clinlake.models.fraud import FraudModel
from clinlake.models.readmission import ReadmissionModel, stays_with_history
from clinlake.models.turnaround import TurnaroundModel
from clinlake.queries import DEMO, Dataset, models
from tests.brute_force import query_shared_sql
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def settings(tmp_path):
    return replace(DEMO, lake_path=str(tmp_path))


def load_model_path_and_report(lake_path):
    [report_path] = lake_path.rglob("quality.json")
    return str(report_path.parent), json.loads(report_path.read_text())


def area_under_roc(scored_rows):
    negatives = sorted(score for _, label, score in scored_rows if label == 0)
    positives = [score for _, label, score in scored_rows if label == 1]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return mean(doubled_ranks) / (2 * len(negatives))


def test_fraud_scores(spark, large_sample_dir, settings, tmp_path):
    scores = models.claims_fraud_model(spark, large_sample_dir, settings)
    model_path, metrics = load_model_path_and_report(tmp_path)
    assert area_under_roc(rows(scores)) >= 0.8
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(rows(scores)), abs=0.01
    )

    claims = (
        Dataset(spark, large_sample_dir, settings)
        .current("claims")
        .join(scores, "claim_id", "left_semi")
    )
    scores_without_labels = FraudModel.load(spark, model_path).score(
        claims.drop("fraud_label")
    )
    assert_same_rows(
        scores_without_labels.select("claim_id", "fraud_score"),
        scores.drop("fraud_label"),
    )


def test_readmission_risk_scores(spark, large_sample_dir, settings, tmp_path):
    scores = models.readmission_risk_model(spark, large_sample_dir, settings)
    assert area_under_roc(rows(scores)) >= 0.6

    dataset = Dataset(spark, large_sample_dir, settings)
    stays = stays_with_history(
        dataset.current("claims"), dataset.table("diagnosis_codes")
    )
    stays = stays.join(scores, "claim_id", "left_semi")
    scores_without_labels = ReadmissionModel.load(
        load_model_path_and_report(tmp_path)[0]
    ).score(stays.drop("readmitted"))
    assert_same_rows(
        scores_without_labels.select("claim_id", "risk_score"),
        scores.drop("readmitted"),
    )


def test_turnaround_predictions(spark, sample_dir, settings, tmp_path):
    predictions = models.turnaround_model(spark, sample_dir, settings)
    model_path, metrics = load_model_path_and_report(tmp_path)
    mae = mean(
        abs(actual - predicted)
        for _, actual, predicted in rows(predictions)
        if actual is not None
    )
    assert mae == pytest.approx(metrics["mean_absolute_error"])
    assert mae <= 0.9 * metrics["baseline_error"]

    order_features = Dataset(spark, sample_dir, settings).current(
        "test_master", "test_name", "provider_name", "order_date"
    )
    reloaded_predictions = TurnaroundModel.load(spark, model_path).predict(
        order_features.join(predictions, "test_id", "left_semi")
    )
    assert_same_rows(
        reloaded_predictions.select("test_id", "predicted_days"),
        predictions.drop("actual_days"),
    )


def test_ranks_all_billing_providers_on_dirty_data(strained, awkward_dir):
    ranking = models.claims_anomaly_scores(strained, awkward_dir).filter(
        "anomaly_score BETWEEN 0 AND 100"
    )
    assert rows(ranking, "provider_id", "provider_name") == [
        (1, "North"),
        (2, "South"),
        (3, "East"),
        (99, None),
    ]


def test_readmission_labels(strained, awkward_dir):
    claim_ids_by_stay = defaultdict(list)
    for claim in query_shared_sql(awkward_dir, "silver_claims"):
        patient, start, end = stay = (
            claim["emp_id"],
            claim["service_start"],
            claim["service_end"],
        )
        if claim["claim_type"] == "Inpatient" and None not in stay and start <= end:
            claim_ids_by_stay[stay].append(claim["claim_id"])
    expected = Counter()
    for stay, ids in claim_ids_by_stay.items():
        gaps = [
            (other[1] - stay[2]).days
            for other in claim_ids_by_stay
            if other != stay and other[0] == stay[0]
        ]
        if stay[2].month in (4, 5):
            expected[min(ids), any(0 <= gap <= 30 for gap in gaps)] += 1
    scored_rows = rows(models.readmission_risk_model(strained, awkward_dir))
    assert (
        Counter(
            (claim_id, label)
            for claim_id, label, score in scored_rows
            if 0 <= score <= 1
        )
        == expected
    )


def test_provider_with_inflated_bills_ranks_first(spark, sample_dir):
    dataset = Dataset(spark, sample_dir, DEMO)
    ranking = (
        models.claims_anomaly_scores(spark, sample_dir)
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.anomaly_score for row in ranking] == sorted(
        (row.anomaly_score for row in ranking), reverse=True
    )

    # Inject synthetic overbilling for the least anomalous provider with at least 50 claims.
    target_provider_id = [row.provider_id for row in ranking if row.claim_count >= 50][
        -1
    ]
    markup = when(col("provider_id") == target_provider_id, 20).otherwise(1)
    inflated_claims = dataset.current("claims").withColumn(
        "billed_amount", col("billed_amount") * markup
    )
    top_provider = score_provider_anomalies(
        inflated_claims, dataset.table("providers"), dataset.table("diagnosis_codes")
    ).filter("anomaly_rank = 1")
    assert rows(top_provider, "provider_id", "main_signal") == [
        (target_provider_id, "unit_price")
    ]
