"""Unsupervised anomaly scoring and ranking of provider billing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from clinlake.marts.claims import with_diagnosis, with_provider
from clinlake.models.billing import billing_signals, compute_procedure_baselines
from clinlake.operators.ordered import with_window_measures, sum_before
from clinlake.operators.skew import lookup_join
from clinlake.sinks.scratch import materialize

# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def score_provider_anomalies(
    claims: DataFrame, providers: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Return one row per billing provider with ``anomaly_rank``, ``anomaly_score``, ``main_signal`` and all z-scores.

    Claims are compared with their procedure's baseline, so expensive specialities are not penalised.
    Each provider's signal means are scaled by their standard errors, so a few outliers do not inflate
    a low-volume provider's score. The score is the L2 norm of the positive z-scores.
    """
    signals = {
        **billing_signals(),
        "unknown_diagnosis": col("matched_code").isNull().cast("double"),
    }
    baselines = materialize(compute_procedure_baselines(claims), "procedure-norms")
    claims_with_diagnosis = with_diagnosis(
        claims.dropna(subset=["provider_id"]), diagnosis_codes
    )
    z_scores = _with_z_scores(
        _aggregate_provider_signals(
            lookup_join(claims_with_diagnosis, baselines, ["procedure_code"]), signals
        )
    )

    z = col("z")
    scores = z_scores.groupBy("provider_id", "claim_count").agg(
        F.round(sqrt(F.sum(greatest(z, lit(0)) ** 2)), 6).alias("anomaly_score"),
        F.max(when(z > 0, struct(z, "signal")))["signal"].alias("main_signal"),
        *[F.max(when(col("signal") == name, z)).alias(f"{name}_z") for name in signals],
    )
    ranking_input = materialize(scores, "scores").withColumns(
        {"list": lit(0), "place": -col("anomaly_score")}
    )
    ranked = with_window_measures(
        ranking_input, ["list"], ["place", "provider_id"], ahead=sum_before(lit(1))
    )
    return with_provider(ranked, providers).select(
        (col("ahead") + 1).alias("anomaly_rank"),
        "provider_id",
        "provider_name",
        "network_name",
        *scores.columns[1:],
    )


def _aggregate_provider_signals(
    claims: DataFrame, signals: Mapping[str, Column]
) -> DataFrame:
    """Compute the count (``n``), sum (``total``) and sum of squares (``squares``) per provider and signal."""

    def build_moments(name: str, value: Column) -> Column:
        aggregations = [
            count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        ]
        return struct(lit(name).alias("signal"), *aggregations)

    provider_stats = claims.groupBy("provider_id").agg(
        count("*").alias("claim_count"),
        array(*map(build_moments, signals, signals.values())).alias("moments"),
    )
    return materialize(
        provider_stats.select("provider_id", "claim_count", inline("moments")),
        "profiles",
    )


def _with_z_scores(provider_stats: DataFrame) -> DataFrame:
    """Add the z-score ``z`` per provider and signal. Both broadcast tables have only one row per signal."""
    n, raw_z = col("n"), col("raw")
    mean = try_divide(F.sum("total"), F.sum(n))
    global_stats = provider_stats.groupBy("signal").agg(
        mean.alias("mean"),
        greatest(try_divide(F.sum("squares"), F.sum(n)) - mean**2, lit(0)).alias(
            "variance"
        ),
    )
    standardised = provider_stats.join(broadcast(global_stats), "signal").withColumn(
        "raw", try_divide(col("total") - n * col("mean"), sqrt(n * col("variance")))
    )
    # Rescale by the IQR to correct for overdispersion: legitimate providers can differ beyond chance, e.g. in price.
    quartiles = percentile_approx(raw_z, [0.25, 0.75])
    robust_scale = greatest(
        (quartiles[1] - quartiles[0]) / _STANDARD_NORMAL_IQR, lit(1)
    )
    signal_scales = standardised.groupBy("signal").agg(robust_scale.alias("spread"))
    z = coalesce(raw_z / col("spread"), lit(0))
    return standardised.join(broadcast(signal_scales), "signal").withColumn("z", z)
