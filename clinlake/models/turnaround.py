"""Prediction of a test's turnaround time (days to first result) at order time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log1p,
    lower,
    median,
    trim,
    when,
)

from clinlake.contracts import MAX_TURNAROUND_DAYS
from clinlake.functions.clinical import turnaround_days
from clinlake.marts.orders import with_first_result
from clinlake.models.toolkit import feature_vector, build_training_set
from clinlake.operators.skew import lookup_join
from clinlake.sinks import files
from clinlake.sinks.tables import read_table, write_table

# Order matters: each feature is target-encoded on the residuals of the preceding ones.
CATEGORICAL_FEATURES = ("test_name", "provider_name")
# Pseudo-count of zero-residual tests used to shrink each category's effect towards zero.
PRIOR_TESTS = 2


def with_actual_days(tests: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``actual_days``, the days to first result; null if there is no result or the value is out of range."""
    valid_days = when(
        turnaround_days().between(0, MAX_TURNAROUND_DAYS), turnaround_days()
    )
    return with_first_result(tests, results).select(
        *tests.columns, valid_days.alias("actual_days")
    )


@dataclass(frozen=True)
class TurnaroundModel:
    """A linear regression of log turnaround days on test name, provider and order hour.

    The log transform makes effects multiplicative and targets the median of a long-tailed distribution.
    """

    effects: dict[str, DataFrame]
    regression: LinearRegressionModel
    training_median: float

    @classmethod
    def train(cls, training_tests: DataFrame, path: str) -> TurnaroundModel:
        """Train on the output of :func:`with_actual_days` and save the model to a new directory."""
        spark = training_tests.sparkSession
        log_days = log1p("actual_days")
        labelled = training_tests.dropna(subset=["actual_days"])
        # The exact median is cheap here: it buffers a count for each of the few distinct values, not every row.
        mean_log_days, median_days = (
            labelled.agg(avg(log_days), median("actual_days")).fillna(0).first()
        )

        effects, residual = {}, log_days - mean_log_days
        for feature in CATEGORICAL_FEATURES:
            effect = (F.sum(residual) / (count("*") + PRIOR_TESTS)).alias(
                f"{feature}_effect"
            )
            write_table(
                labelled.groupBy(_normalize_category(feature)).agg(effect),
                f"{path}/{feature}",
            )
            effects[feature] = read_table(spark, f"{path}/{feature}")
            labelled = _with_category_effect(labelled, feature, effects[feature])
            residual -= col(f"{feature}_effect")

        estimator = LinearRegression(
            solver="normal", weightCol="weight", regParam=0.001
        )
        regression = estimator.fit(
            build_training_set(labelled, _feature_columns(), log_days)
        )
        regression.save(f"{path}/regression")
        files.write_json(
            spark, f"{path}/baseline.json", {"training_median": median_days}
        )
        return cls(effects, regression, median_days)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TurnaroundModel:
        effects = {
            feature: read_table(spark, f"{path}/{feature}")
            for feature in CATEGORICAL_FEATURES
        }
        baseline = files.read_json(spark, f"{path}/baseline.json")
        return cls(
            effects,
            LinearRegressionModel.load(f"{path}/regression"),
            baseline["training_median"],
        )

    def predict(self, tests: DataFrame) -> DataFrame:
        """Add ``predicted_days``, using only features available at order time."""
        encoded = tests
        for feature, effects in self.effects.items():
            encoded = _with_category_effect(encoded, feature, effects)
        clipped_days = least(
            greatest(expm1("prediction"), lit(0)), lit(MAX_TURNAROUND_DAYS)
        )
        predictions = self.regression.transform(
            encoded.select("*", feature_vector(_feature_columns()))
        )
        return predictions.select(*tests.columns, clipped_days.alias("predicted_days"))

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the mean absolute error in days of the model and of a baseline that predicts the training median."""
        actual = col("actual_days")
        metrics = predictions.agg(
            count(actual).alias("tests"),
            avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
            avg(F.abs(actual - self.training_median)).alias("baseline_error"),
        )
        return metrics.first().asDict()


def _normalize_category(feature: str) -> Column:
    return coalesce(lower(trim(feature)), lit("")).alias("spelling")


def _with_category_effect(df: DataFrame, feature: str, effects: DataFrame) -> DataFrame:
    return lookup_join(
        df.select("*", _normalize_category(feature)), effects, ["spelling"]
    ).drop("spelling")


def _feature_columns() -> list[Column]:
    return [
        *[col(f"{feature}_effect") for feature in CATEGORICAL_FEATURES],
        hour("order_date") / 24 - 0.5,
    ]
