"""Claim fraud scoring, trained on labels from past audits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from clinlake.models.billing import billing_signals, compute_procedure_baselines
from clinlake.models.toolkit import fit_classifier, with_probability
from clinlake.operators.skew import lookup_join
from clinlake.session import run_concurrently
from clinlake.sinks.tables import read_table, write_table

# Pseudo-count of non-fraudulent audits used to smooth each provider's fraud rate.
PRIOR_AUDITS = 20


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression on a claim's deviation from its procedure baseline and its provider's audit history."""

    norms: DataFrame
    records: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def train(cls, training_claims: DataFrame, path: str) -> FraudModel:
        """Train on claims with a ``fraud_label`` of 0 or 1 and save the model to a new directory."""
        spark = training_claims.sparkSession
        label = col("fraud_label")
        audited = training_claims.filter(label.isin(0, 1))
        lookups = {
            "norms": compute_procedure_baselines(training_claims),
            "records": audited.groupBy("provider_id").agg(
                count("*").alias("audits"), F.sum(label).alias("frauds")
            ),
        }
        run_concurrently(
            spark, lambda name: write_table(lookups[name], f"{path}/{name}"), lookups
        )
        baselines, audit_stats = (
            read_table(spark, f"{path}/{name}") for name in lookups
        )

        # Exclude each claim's own label from its provider's counts to avoid target leakage and match scoring.
        leave_one_out = {"audits": col("audits") - 1, "frauds": col("frauds") - label}
        classifier = fit_classifier(
            _enrich_claims(audited, baselines, audit_stats).withColumns(leave_one_out),
            _feature_columns(),
            label,
        )
        classifier.save(f"{path}/classifier")
        return cls(baselines, audit_stats, classifier)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(
            read_table(spark, f"{path}/norms"),
            read_table(spark, f"{path}/records"),
            classifier,
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``fraud_score``, from 0 to 1. Unseen codes and missing values are treated as neutral."""
        enriched = _enrich_claims(claims, self.norms, self.records)
        scored = with_probability(
            enriched, _feature_columns(), self.classifier, "fraud_score"
        )
        return scored.select(*claims.columns, "fraud_score")


def _enrich_claims(
    claims: DataFrame, baselines: DataFrame, audit_stats: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(claims, baselines, ["procedure_code"]), audit_stats, ["provider_id"]
    )


def _feature_columns() -> list[Column]:
    signals = billing_signals()
    overcharge = greatest(signals["unit_price"], lit(0))
    return [
        *signals.values(),
        overcharge,
        col("frauds") / (col("audits") + PRIOR_AUDITS),
    ]
