"""Overbilling features shared by the fraud model and anomaly scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, percentile_approx, weekday


def _log_unit_price() -> Column:
    return log(F.abs("billed_amount").cast("double") / greatest("quantity", lit(1)))


def compute_procedure_baselines(claims: DataFrame) -> DataFrame:
    """Estimate the median log unit price and quantity per procedure. Medians are robust to inflated claims."""
    return claims.groupBy("procedure_code").agg(
        percentile_approx(_log_unit_price(), 0.5, 1_000).alias("usual_log_price"),
        percentile_approx("quantity", 0.5, 1_000).alias("usual_quantity"),
    )


def billing_signals() -> dict[str, Column]:
    """Return features for claims joined with :func:`compute_procedure_baselines`; higher values are more suspicious."""
    return {
        "unit_price": _log_unit_price() - col("usual_log_price"),
        "quantity": log(
            greatest("quantity", lit(1)) / greatest("usual_quantity", lit(1))
        ),
        "even_amount": (col("billed_amount") % 10 == 0).cast("double"),
        "weekend": (weekday("service_start") >= 5).cast("double"),
    }
