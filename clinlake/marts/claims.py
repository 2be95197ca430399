"""The claims star schema, and reports on cost, readmissions and billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    struct,
    when,
)

from clinlake.functions import clinical
from clinlake.functions.dates import month
from clinlake.operators.dedup import top_n_per_key
from clinlake.operators.ordered import with_window_measures, last_before
from clinlake.operators.quantiles import lower_median
from clinlake.operators.skew import HotKeys, lookup_join, salted_join
from clinlake.sinks.scratch import materialize

UNKNOWN_PATIENT = "unknown"
READMISSION_DAYS = 30
SERVICE_KEYS = ["emp_id", "provider_id", "procedure_code"]
PRICE_GROUP_KEYS = ["procedure_code", "quantity"]


def _patient_key(emp_id: Column) -> Column:
    """Derive the surrogate key from ``emp_id`` alone, so keys are stable across runs and cannot collide."""
    return coalesce(concat(lit("emp:"), emp_id), lit(UNKNOWN_PATIENT))


def _sum_amount(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).cast("decimal(22,2)")


def build_patient_dimension(employees: DataFrame) -> DataFrame:
    """Return one row per employee, excluding protected columns, plus a default row for unknown patients."""
    known_patients = employees.select(
        _patient_key(col("emp_id")).alias("patient_key"),
        col("emp_id").alias("patient_id"),
        col("statecode").alias("patient_state"),
        col("city").alias("patient_city"),
    )
    unknown_row = employees.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_PATIENT).alias("patient_key")
    )
    return known_patients.unionByName(unknown_row, allowMissingColumns=True)


def with_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    return lookup_join(
        claims,
        providers.select("provider_id", "provider_name", "network_name"),
        ["provider_id"],
    )


def with_diagnosis(
    claims: DataFrame, diagnosis_codes: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``matched_code`` and its attributes from the diagnosis lookup table.

    Matching ignores case, spaces and dots. If several codes match, the lowest is used.
    """
    join_key = clinical.normalize_diagnosis_code(col("diagnosis_code"))
    codes = top_n_per_key(
        diagnosis_codes.withColumn("_key", join_key),
        ["_key"],
        ["diagnosis_code"],
        1,
        "_rank",
    )
    codes = codes.drop("_rank").withColumnRenamed("diagnosis_code", "matched_code")
    return lookup_join(claims.withColumn("_key", join_key), codes, ["_key"], how).drop(
        "_key"
    )


def build_claims_fact(
    claims: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    hot_patients: HotKeys | None = None,
) -> DataFrame:
    """Return one row per claim, with a ``patient_key`` that always exists in :func:`build_patient_dimension`."""
    patient_keys = patients.select(col("patient_id").alias("emp_id"), "patient_key")
    keyed_claims = salted_join(
        claims, patient_keys, ["emp_id"], hot=hot_patients, spread_by=["claim_id"]
    )
    return (
        with_provider(keyed_claims.fillna({"patient_key": UNKNOWN_PATIENT}), providers)
        .withColumns(
            {
                "service_month": month("service_start"),
                "stay_days": clinical.length_of_stay_days(),
            }
        )
        .select(
            *claims.columns,
            "patient_key",
            "provider_name",
            "network_name",
            "service_month",
            "stay_days",
        )
    )


def monthly_cost(fact: DataFrame) -> DataFrame:
    """Aggregate claim counts, distinct known patients and exact totals per provider and month.

    ``fact`` is the output of :func:`build_claims_fact`.
    """
    is_unknown = col("patient_key") == UNKNOWN_PATIENT
    return fact.groupBy("provider_id", "service_month", "network_name").agg(
        count("*").alias("claim_count"),
        count_distinct(when(~is_unknown, col("patient_key"))).alias("patients"),
        count_if(is_unknown).alias("unknown_patient_claims"),
        _sum_amount("billed_amount").alias("billed_total"),
        _sum_amount("paid_amount").alias("paid_total"),
    )


def hospital_stays(claims: DataFrame) -> DataFrame:
    """Return inpatient claims that have a patient ID and a valid date range.

    Claims are deduplicated by patient and service dates, keeping the lowest ``claim_id``.
    """
    inpatient = claims.filter(
        col("emp_id").isNotNull() & clinical.length_of_stay_days().isNotNull()
    )
    return top_n_per_key(
        inpatient, ["emp_id", "service_start", "service_end"], ["claim_id"], 1, "_rank"
    ).drop("_rank")


def readmissions(claims: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Count readmissions within ``days`` of a discharge, and stays followed by a readmission, per provider."""
    # Stays are unique per patient and date pair, so window size is bounded by the date range, not claim volume.
    patient_window = Window.partitionBy("emp_id").orderBy(
        "service_start", "service_end"
    )
    stays = hospital_stays(claims).select(
        "provider_id",
        datediff("service_start", lag("service_end").over(patient_window))
        .between(0, days)
        .alias("came_back"),
        datediff(lead("service_start").over(patient_window), "service_end")
        .between(0, days)
        .alias("will_return"),
    )
    return stays.groupBy("provider_id").agg(
        count("*").alias("stays"),
        count_if("came_back").alias("readmissions"),
        count_if("will_return").alias("returned_stays"),
        (count_if("came_back") / count("*")).alias("readmission_rate"),
    )


def care_episodes(claims: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Merge each patient's inpatient claims that overlap or are at most ``max_gap_days`` apart into episodes.

    A transfer between hospitals counts as two stays but one episode, with a combined duration and cost.
    """
    # Pre-aggregate to one row per patient and admission date, so window size is bounded by the date range.
    admissions = (
        claims.filter(
            col("emp_id").isNotNull() & clinical.length_of_stay_days().isNotNull()
        )
        .groupBy("emp_id", "service_start")
        .agg(
            F.max("service_end").alias("end"),
            count("*").alias("claims"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    patient_window = Window.partitionBy("emp_id").orderBy("service_start")
    gap_days = datediff(
        "service_start",
        F.max("end").over(patient_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return (
        admissions.withColumn(
            "opening",
            when(gap_days.isNull() | (gap_days > max_gap_days), col("service_start")),
        )
        .withColumn("episode_start", F.max("opening").over(patient_window))
        .groupBy("emp_id", "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            datediff(F.max("end"), "episode_start").alias("episode_days"),
            F.sum("claims").alias("claim_count"),
            _sum_amount("paid").alias("paid_total"),
        )
    )


def top_diagnoses_by_cost(
    claims: DataFrame, providers: DataFrame, diagnosis_codes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each network's ``top_n`` diagnoses by amount paid."""
    totals = (
        with_provider(with_diagnosis(claims, diagnosis_codes, "inner"), providers)
        .groupBy(
            "network_name", col("matched_code").alias("diagnosis_code"), "description"
        )
        .agg(
            count("*").alias("claim_count"),
            _sum_amount("paid_amount").alias("paid_total"),
        )
    )
    ranked = top_n_per_key(
        totals,
        ["network_name"],
        [desc("paid_total"), "diagnosis_code"],
        top_n,
        "cost_rank",
    )
    return ranked.select(
        "network_name",
        "cost_rank",
        "diagnosis_code",
        "description",
        "claim_count",
        "paid_total",
    )


def find_duplicate_billing(
    claims: DataFrame, max_gap_days: int = 3, hot_services: HotKeys | None = None
) -> DataFrame:
    """Find claims within ``max_gap_days`` of the previous claim for the same patient, provider and procedure."""
    previous = last_before(struct("claim_id", "service_start"))
    services = claims.dropna(subset=SERVICE_KEYS)
    gap_days = datediff("service_start", "previous.service_start")
    return (
        with_window_measures(
            services,
            SERVICE_KEYS,
            ["service_start", "claim_id"],
            hot_services,
            previous=previous,
        )
        .filter(gap_days <= max_gap_days)
        .select(
            "claim_id",
            col("previous.claim_id").alias("previous_claim_id"),
            *SERVICE_KEYS,
            gap_days.alias("gap_days"),
            "billed_amount",
        )
    )


def find_price_outliers(
    claims: DataFrame, factor: float = 3, hot_price_groups: HotKeys | None = None
) -> DataFrame:
    """Find claims billed at more than ``factor`` times the exact median for the same procedure and quantity."""
    billed_amount = col("billed_amount")
    median = col("median")
    priced = claims.filter(
        col("procedure_code").isNotNull() & (col("quantity") > 0) & (billed_amount > 0)
    )
    priced = materialize(
        priced.select("claim_id", "provider_id", *PRICE_GROUP_KEYS, billed_amount),
        "priced-claims",
    )
    medians = lower_median(priced, PRICE_GROUP_KEYS, "billed_amount", hot_price_groups)
    return (
        salted_join(
            priced,
            medians,
            PRICE_GROUP_KEYS,
            "inner",
            hot=hot_price_groups,
            spread_by=["claim_id"],
        )
        .filter(billed_amount > lit(factor).cast("decimal(12,6)") * median)
        .select(
            "claim_id",
            "provider_id",
            *PRICE_GROUP_KEYS,
            billed_amount,
            median.alias("median_amount"),
            col("value_count").alias("peer_count"),
            (billed_amount.cast("double") / median.cast("double")).alias("price_ratio"),
        )
    )
