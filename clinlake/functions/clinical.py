"""Business definitions shared by the data marts to keep reports consistent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    datediff,
    lit,
    lower,
    struct,
    translate,
    trim,
    try_divide,
    try_element_at,
    upper,
    when,
)

from clinlake.contracts import OVERDUE_DAYS
from clinlake.functions.dates import calendar_date, days_between
from clinlake.functions.text import empty_to_null

# Order statuses are case-sensitive; result statuses are lowercased before comparison.
OPEN_STATUSES = ("Ordered", "In Progress")
COMPLETED = "Completed"
CANCELLED = "Cancelled"
FINAL_RESULTS = ("normal", "abnormal")

# Reported unit -> (standard unit, conversion factor).
UNITS = {
    "mg/dL": ("mg/dL", 1.0),
    "g/dL": ("g/dL", 1.0),
    "mmol/L": ("mmol/L", 1.0),
    "ug/L": ("ug/L", 1.0),
    "U/L": ("U/L", 1.0),
    "10*9/L": ("10*9/L", 1.0),
    "%": ("%", 1.0),
    "mg/L": ("mg/dL", 0.1),
    "g/L": ("g/dL", 0.1),
    "umol/L": ("mmol/L", 0.001),
    "ng/mL": ("ug/L", 1.0),
    "IU/L": ("U/L", 1.0),
}


def is_completed() -> Column:
    return col("status").eqNullSafe(COMPLETED)


def is_open() -> Column:
    return coalesce(col("status").isin(*OPEN_STATUSES), lit(False))


def is_abnormal() -> Column:
    return lower("result_status").eqNullSafe("abnormal")


def is_final() -> Column:
    return coalesce(lower("result_status").isin(*FINAL_RESULTS), lit(False))


def days_open(as_of_date: dt.date) -> Column:
    return datediff(lit(as_of_date), calendar_date("order_date"))


def is_overdue(as_of_date: dt.date, overdue_days: int = OVERDUE_DAYS) -> Column:
    """Check whether an order is still open more than ``overdue_days`` after its order date."""
    return is_open() & coalesce(days_open(as_of_date) > overdue_days, lit(False))


def turnaround_days() -> Column:
    """Return calendar days from order to result: negative if the result predates the order, null if it is missing."""
    return days_between("order_date", "result_date")


def followup_priority(abnormal: Column, overdue: Column) -> Column:
    return when(abnormal, "High").when(overdue, "Medium").otherwise("Low")


def get_unit_conversion(units: Column) -> Column:
    """Normalize a unit name and return a struct of its standard ``unit`` and ``factor``, or null if unknown."""
    lookup_key = lower(translate(trim(units), "\N{MICRO SIGN}", "u"))
    entries = []
    for reported_unit, (unit, factor) in UNITS.items():
        entries += [
            lit(reported_unit.lower()),
            struct(lit(unit).alias("unit"), lit(factor).alias("factor")),
        ]
    return try_element_at(create_map(*entries), lookup_key)


def normalize_diagnosis_code(code: Column) -> Column:
    """Uppercase a diagnosis code and remove spaces and dots. Return null if the result is empty."""
    return empty_to_null(upper(translate(code, " .", "")))


def length_of_stay_days() -> Column:
    """Return the inpatient length of stay in nights, or null for other claim types and reversed or missing dates."""
    nights = days_between("service_start", "service_end")
    return when((col("claim_type") == "Inpatient") & (nights >= 0), nights)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer columns, rounding half away from zero. Return null if the denominator is 0.

    Decimal division keeps a value such as 1.025 exact, whereas a double would be slightly below it.
    """
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, scale).cast("double")
