"""Train models on historical data, score later records, and report evaluation metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinlake.functions.dates import calendar_date
from clinlake.marts.claims import READMISSION_DAYS
from clinlake.models.anomalies import score_provider_anomalies
from clinlake.models.fraud import FraudModel
from clinlake.models.readmission import ReadmissionModel, stays_with_history
from clinlake.models.toolkit import evaluate_classifier, report_metrics
from clinlake.models.turnaround import TurnaroundModel, with_actual_days
from clinlake.queries.claims import DIAGNOSES, PROVIDERS
from clinlake.queries.dataset import CLAIMS, DEMO, RESULTS, TESTS, Dataset, Settings
from clinlake.sinks.lake import GOLD
from clinlake.sinks.scratch import materialize


def claims_fraud_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    scored_from: dt.date = dt.date(2025, 5, 1),
) -> DataFrame:
    """Train on audited claims with a service start before ``scored_from`` and score all later claims for fraud."""
    dataset = Dataset(spark, data_dir, settings)
    model_path = _get_model_path(dataset, "fraud")
    is_train = col("service_start") < scored_from
    columns = [
        "provider_id",
        "procedure_code",
        "service_start",
        "quantity",
        "billed_amount",
        "fraud_label",
    ]
    claims = materialize(dataset.current(CLAIMS, *columns), "claims")
    scored_claims = FraudModel.train(claims.filter(is_train), model_path).score(
        claims.filter(~is_train)
    )
    scores = dataset.publish(
        scored_claims.select("claim_id", "fraud_label", "fraud_score"),
        GOLD,
        "fraud_scores",
    )
    report_metrics(
        spark, model_path, evaluate_classifier(scores, "fraud_label", "fraud_score")
    )
    return scores


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    scored_from: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Train on stays that ended before ``scored_from`` and score later stays with a complete readmission window."""
    dataset = Dataset(spark, data_dir, settings)
    model_path = _get_model_path(dataset, "readmission")
    discharge_date = col("service_end")
    claims = dataset.current(
        CLAIMS, "emp_id", "claim_type", "diagnosis_code", "service_start", "service_end"
    )
    stays = materialize(stays_with_history(claims, dataset.table(DIAGNOSES)), "stays")
    is_holdout = discharge_date.between(
        scored_from, settings.run_date - dt.timedelta(days=READMISSION_DAYS)
    )
    scored_stays = ReadmissionModel.train(
        stays.filter(discharge_date < scored_from), model_path
    ).score(stays.filter(is_holdout))
    scores = dataset.publish(
        scored_stays.select("claim_id", "readmitted", "risk_score"),
        GOLD,
        "readmission_risks",
    )
    report_metrics(
        spark, model_path, evaluate_classifier(scores, "readmitted", "risk_score")
    )
    return scores


def turnaround_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    scored_from: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Train on tests ordered before ``scored_from`` and predict turnaround time for all later tests."""
    dataset = Dataset(spark, data_dir, settings)
    model_path = _get_model_path(dataset, "turnaround")
    is_train = calendar_date("order_date") < scored_from
    orders = dataset.current(TESTS, "test_name", "provider_name", "order_date")
    tests = materialize(
        with_actual_days(orders, dataset.current(RESULTS, "test_id", "result_date")),
        "tests",
    )
    model = TurnaroundModel.train(tests.filter(is_train), model_path)
    scored_tests = model.predict(tests.filter(~is_train)).select(
        "test_id", "actual_days", "predicted_days"
    )
    predictions = dataset.publish(scored_tests, GOLD, "turnaround_predictions")
    report_metrics(spark, model_path, model.quality(predictions))
    return predictions


def claims_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Rank providers by billing anomaly score relative to their peers, to prioritize audits."""
    dataset = Dataset(spark, data_dir, settings)
    columns = [
        "provider_id",
        "diagnosis_code",
        "procedure_code",
        "service_start",
        "quantity",
        "billed_amount",
    ]
    claims = materialize(dataset.current(CLAIMS, *columns), "claims")
    return score_provider_anomalies(
        claims, dataset.table(PROVIDERS), dataset.table(DIAGNOSES)
    )


def _get_model_path(dataset: Dataset, name: str) -> str:
    return dataset.lake.path("models", f"{name}/{dataset.run.id}")
