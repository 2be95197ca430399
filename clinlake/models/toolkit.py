"""Shared training, scoring and evaluation utilities for the predictive models.

A saved model is a directory containing a small linear model and its feature lookup tables. Categorical codes
are encoded through those tables, which Spark builds and joins, so there is no limit on their cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, lit

from clinlake.sinks import files

log = logging.getLogger(__name__)


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column. Nulls are imputed as 0, so 0 should be each feature's neutral value."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*values)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )


def build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Build labelled examples, plus a weak prior that keeps the fit defined for empty or single-class input."""
    examples = df.select(
        feature_vector(features),
        label.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    zero_vector = feature_vector([lit(0)] * len(features))
    prior_labels = df.sparkSession.range(2, numPartitions=1)
    return examples.union(
        prior_labels.select(zero_vector, col("id").cast("double"), lit(0.01))
    )


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.001, maxIter=50, tol=1e-4
    )
    return estimator.fit(build_training_set(df, features, label))


def with_probability(
    df: DataFrame,
    features: Sequence[Column],
    model: LogisticRegressionModel,
    output_column: str,
) -> DataFrame:
    scored = model.transform(df.select("*", feature_vector(features)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def evaluate_classifier(
    scored: DataFrame, label_column: str, score_column: str
) -> dict[str, float | None]:
    """Return the class counts and the ROC AUC, which is ``None`` unless both classes are present."""
    labelled = scored.filter(col(label_column).isin(0, 1))
    positives, negatives = labelled.agg(
        count_if(col(label_column) == 1), count_if(col(label_column) == 0)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_column, labelCol=label_column
    )
    auc = evaluator.evaluate(labelled) if positives and negatives else None
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def report_metrics(
    spark: SparkSession, model_path: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and write them to the model directory."""
    log.info("held-out quality of %s: %s", model_path, metrics)
    files.write_json(spark, f"{model_path}/quality.json", metrics)
