"""Readmission risk prediction at the time of discharge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, unix_date

from clinlake.functions.clinical import length_of_stay_days
from clinlake.marts.claims import READMISSION_DAYS, hospital_stays, with_diagnosis
from clinlake.models.toolkit import fit_classifier, with_probability
from clinlake.sinks.scratch import materialize

LOOKBACK_DAYS = 60


def stays_with_history(
    claims: DataFrame,
    diagnosis_codes: DataFrame,
    readmission_days: int = READMISSION_DAYS,
) -> DataFrame:
    """Return one row per stay with the features known at discharge and the ``readmitted`` label.

    The label is 1 if another stay began within ``readmission_days`` of discharge. Claims are pre-aggregated to one
    row per patient and day, so window and join sizes are bounded by the date range, not a patient's claim count.
    """
    stays = materialize(hospital_stays(claims), "stays")

    def select_events(
        df: DataFrame, date_column: str, claim_count: int, admission_count: int
    ) -> DataFrame:
        return df.select(
            "emp_id", date_column, lit(claim_count), lit(admission_count)
        ).toDF("emp_id", "day", "claims", "stays")

    daily_counts = (
        select_events(claims, "service_start", claim_count=1, admission_count=0)
        .union(select_events(stays, "service_start", claim_count=0, admission_count=1))
        .union(select_events(stays, "service_end", claim_count=0, admission_count=0))
        .groupBy("emp_id", "day")
        .agg(F.sum("claims").alias("claims"), F.sum("stays").alias("stays"))
    )
    patient_window = Window.partitionBy("emp_id").orderBy(unix_date("day"))
    lookback_window = patient_window.rangeBetween(-LOOKBACK_DAYS, -1)
    rolling_counts = {
        "recent_claims": F.sum("claims").over(lookback_window),
        "recent_stays": F.sum("stays").over(lookback_window),
        "admissions": F.sum("stays").over(
            patient_window.rangeBetween(0, readmission_days)
        ),
    }
    inpatient_daily_counts = daily_counts.join(
        stays.select("emp_id").distinct(), "emp_id"
    )
    patient_history = materialize(
        inpatient_daily_counts.withColumns(rolling_counts), "diary"
    )
    before_admission = patient_history.select(
        "emp_id", col("day").alias("service_start"), "recent_claims", "recent_stays"
    )
    after_discharge = patient_history.select(
        "emp_id", col("day").alias("service_end"), "admissions"
    )
    # A same-day stay begins on its discharge date, so it must not count as its own readmission.
    is_readmitted = col("admissions") > (length_of_stay_days() == 0).cast("int")
    return (
        with_diagnosis(stays, diagnosis_codes)
        .join(before_admission, ["emp_id", "service_start"])
        .join(after_discharge, ["emp_id", "service_end"])
        .select(
            "claim_id",
            "service_end",
            length_of_stay_days().alias("stay_days"),
            "is_chronic",
            "recent_claims",
            "recent_stays",
            is_readmitted.cast("int").alias("readmitted"),
        )
    )


@dataclass(frozen=True)
class ReadmissionModel:
    """A logistic regression on length of stay, chronic diagnosis and the patient's recent claims and stays."""

    classifier: LogisticRegressionModel

    @classmethod
    def train(cls, training_stays: DataFrame, path: str) -> ReadmissionModel:
        """Train on the output of :func:`stays_with_history` and save the model to a new directory."""
        classifier = fit_classifier(
            training_stays, _feature_columns(), col("readmitted")
        )
        classifier.save(f"{path}/classifier")
        return cls(classifier)

    @classmethod
    def load(cls, path: str) -> ReadmissionModel:
        return cls(LogisticRegressionModel.load(f"{path}/classifier"))

    def score(self, stays: DataFrame) -> DataFrame:
        """Add ``risk_score``, from 0 to 1."""
        return with_probability(
            stays, _feature_columns(), self.classifier, "risk_score"
        )


def _feature_columns() -> list[Column]:
    return [
        log1p("stay_days"),
        col("is_chronic"),
        log1p("recent_claims"),
        log1p("recent_stays"),
    ]
