"""Build the gold claims star schema from silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake.marts import claims as marts
from clinlake.operators.skew import HotKeys, salted_join
from clinlake.session import run_concurrently
from clinlake.sinks.lake import GOLD, Lake
from clinlake.sinks.tables import TARGET_FILE_BYTES, target_file_size

PATIENT_DIM_TABLE = "dim_patient"
CLAIMS_FACT_TABLE = "fact_claims"
MART_BUILDERS = {"claims_cost": marts.monthly_cost, "readmissions": marts.readmissions}


def build_star_schema(
    claims_df: DataFrame,
    employees_df: DataFrame,
    providers_df: DataFrame,
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    hot_patients: HotKeys | None = None,
) -> None:
    """Write the patient dimension, then the claims fact table, then the cost and readmission marts derived from it."""

    def publish(df: DataFrame, name: str) -> DataFrame:
        return lake.publish(df.hint("rebalance"), GOLD, name)

    with target_file_size(lake.spark, target_file_bytes):
        patients_df = publish(
            marts.build_patient_dimension(employees_df), PATIENT_DIM_TABLE
        )
        fact_df = publish(
            marts.build_claims_fact(claims_df, patients_df, providers_df, hot_patients),
            CLAIMS_FACT_TABLE,
        )
        run_concurrently(
            lake.spark,
            lambda name: publish(MART_BUILDERS[name](fact_df), name),
            MART_BUILDERS,
        )


def read_claims_with_patients(lake: Lake) -> DataFrame:
    """Join the claims fact table to the patient dimension, with salting because the unknown patient can be a hot key."""
    fact_df = lake.read(GOLD, CLAIMS_FACT_TABLE)
    patients_df = lake.read(GOLD, PATIENT_DIM_TABLE)
    return salted_join(
        fact_df, patients_df, ["patient_key"], "inner", spread_by=["claim_id"]
    )
