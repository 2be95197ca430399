"""Gold tables and reports on insurance claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.marts import claims
from clinlake.plans.star_schema import build_star_schema, read_claims_with_patients
from clinlake.queries.dataset import CLAIMS, DEMO, EMPLOYEES, Dataset, Settings

PROVIDERS = "providers"
DIAGNOSES = "diagnosis_codes"


def claims_star_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write the claims fact table, patient dimension and two marts, and return the claims joined to patients."""
    dataset = Dataset(spark, data_dir, settings)
    employees_df = dataset.current(EMPLOYEES, "city", "statecode")
    hot_keys = dataset.hot_keys(CLAIMS, "emp_id")
    build_star_schema(
        dataset.current(CLAIMS),
        employees_df,
        dataset.table(PROVIDERS),
        dataset.lake,
        hot_patients=hot_keys,
    )
    patient_columns = ["patient_key", "patient_id", "patient_state"]
    provider_columns = ["provider_id", "provider_name", "network_name"]
    service_columns = [
        "claim_type",
        "service_month",
        "stay_days",
        "billed_amount",
        "paid_amount",
    ]
    return read_claims_with_patients(dataset.lake).select(
        "claim_id", *patient_columns, *provider_columns, *service_columns
    )


def claims_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Aggregate claim volume, patient count and cost by provider and month."""
    dataset = Dataset(spark, data_dir, settings)
    patients_df = claims.build_patient_dimension(
        dataset.current(EMPLOYEES, "city", "statecode")
    )
    fact_df = claims.build_claims_fact(
        dataset.current(CLAIMS),
        patients_df,
        dataset.table(PROVIDERS),
        dataset.hot_keys(CLAIMS, "emp_id"),
    )
    return claims.monthly_cost(fact_df)


def readmissions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    days: int = claims.READMISSION_DAYS,
) -> DataFrame:
    """Return each provider's count and rate of hospital readmissions within ``days`` of discharge."""
    columns = ["emp_id", "provider_id", "claim_type", "service_start", "service_end"]
    return claims.readmissions(
        Dataset(spark, data_dir, settings).current(CLAIMS, *columns), days
    )


def care_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Merge overlapping and adjacent hospital stays into care episodes, each with its duration and cost."""
    columns = ["emp_id", "claim_type", "service_start", "service_end", "paid_amount"]
    return claims.care_episodes(
        Dataset(spark, data_dir, settings).current(CLAIMS, *columns)
    )


def diagnosis_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Enrich every claim row with diagnosis details, joining on the normalized diagnosis code."""
    dataset = Dataset(spark, data_dir, settings)
    return claims.with_diagnosis(
        dataset.table(CLAIMS).select("claim_id", "diagnosis_code"),
        dataset.table(DIAGNOSES),
    )


def diagnosis_cost_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, top: int = 10
) -> DataFrame:
    """Return the ``top`` diagnoses by cost for each provider network."""
    dataset = Dataset(spark, data_dir, settings)
    claims_df = dataset.current(CLAIMS, "provider_id", "diagnosis_code", "paid_amount")
    return claims.top_diagnoses_by_cost(
        claims_df, dataset.table(PROVIDERS), dataset.table(DIAGNOSES), top
    )


def claims_duplicate_billing(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, max_gap_days: int = 3
) -> DataFrame:
    """Find services that a provider billed again for the same patient under a new claim ID."""
    dataset = Dataset(spark, data_dir, settings)
    claims_df = dataset.current(
        CLAIMS, *claims.SERVICE_KEYS, "service_start", "billed_amount"
    )
    return claims.find_duplicate_billing(
        claims_df, max_gap_days, dataset.hot_keys(CLAIMS, *claims.SERVICE_KEYS)
    )


def claims_price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, factor: float = 3
) -> DataFrame:
    """Find claims billed at more than ``factor`` times the typical price for the same procedure and quantity."""
    dataset = Dataset(spark, data_dir, settings)
    claims_df = dataset.current(
        CLAIMS, "provider_id", *claims.PRICE_GROUP_KEYS, "billed_amount"
    )
    return claims.find_price_outliers(
        claims_df, factor, dataset.hot_keys(CLAIMS, *claims.PRICE_GROUP_KEYS)
    )
