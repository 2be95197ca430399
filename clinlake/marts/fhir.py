"""Lab results as FHIR Observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, struct, when

from clinlake.functions.clinical import is_final
from clinlake.functions.dates import format_iso_timestamp
from clinlake.functions.text import empty_to_null, parse_finite_number

# Code system URIs, and defaults for a missing code or unit.
LOINC = "http://loinc.org"
UCUM = "http://unitsofmeasure.org"
UNKNOWN_CODE = "UNK"
UNKNOWN_UNIT = "unit"


def _named_fields(**fields: Column | str) -> list[Column]:
    return [lit(value).alias(name) for name, value in fields.items()]


def _named_struct(**fields: Column | str) -> Column:
    return struct(*_named_fields(**fields))


def _status() -> Column:
    return when(is_final(), "final").otherwise("preliminary")


def _coding(results: DataFrame) -> Column:
    return _named_struct(
        system=LOINC, code=results.loinc_code, display=results.test_name
    )


def _patient(emp_id: Column) -> Column:
    return _named_struct(reference=concat(lit("Patient/"), emp_id))


def _with_defaults(results: DataFrame) -> DataFrame:
    filled = results.fillna({"loinc_code": UNKNOWN_CODE, "units": UNKNOWN_UNIT})
    return filled.withColumn("number", parse_finite_number(col("result_value")))


def build_observations(results: DataFrame) -> DataFrame:
    """Return one nested Observation per result for SQL queries, with a single coding and no arrays to unnest."""
    df = _with_defaults(results)
    return df.select(
        _named_fields(
            resourceType="Observation",
            id=df.result_id,
            status=_status(),
            code=_named_struct(coding=_coding(df), text=df.test_name),
            subject=_patient(df.emp_id),
            effectiveDateTime=df.result_date,
            valueQuantity=_named_struct(value=df.number, unit=df.units, system=UCUM),
            interpretation=df.result_status,
        )
    )


def build_r4_resources(results: DataFrame) -> DataFrame:
    """Return one Observation per result in the FHIR R4 schema, which uses arrays and forbids empty fields.

    Fields to omit are set to null, so ``to_json`` serializes each row as a FHIR resource.
    """
    string_columns = [
        "result_id",
        "emp_id",
        "test_name",
        "loinc_code",
        "result_status",
        "result_value",
        "units",
    ]
    df = _with_defaults(results).withColumns(
        {column: empty_to_null(col(column)) for column in string_columns}
    )
    return df.select(
        _named_fields(
            resourceType="Observation",
            id=df.result_id,
            status=_status(),
            code=_named_struct(coding=array(_coding(df)), text=df.test_name),
            subject=when(df.emp_id.isNotNull(), _patient(df.emp_id)),
            effectiveDateTime=format_iso_timestamp("result_date"),
            valueQuantity=when(
                df.number.isNotNull(),
                _named_struct(value=df.number, unit=df.units, system=UCUM),
            ),
            valueString=when(df.number.isNull(), df.result_value),
            interpretation=when(
                df.result_status.isNotNull(),
                array(_named_struct(text=df.result_status)),
            ),
        )
    )
