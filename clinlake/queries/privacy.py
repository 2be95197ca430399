"""Masking, tokenisation and auditing of protected health information (PHI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from clinlake.marts import identity
from clinlake.operators.dedup import INGEST_TS_COLUMN
from clinlake.operators.privacy import (
    REDACTION_COUNTS,
    mask_for_display,
    mask_and_hash_entity,
    redact,
)
from clinlake.operators.quality import union_entities
from clinlake.queries.dataset import (
    DEMO,
    EMPLOYEES,
    HEALTH_RECORDS,
    RESULTS,
    Dataset,
    Settings,
)
from clinlake.sinks.lake import GOLD


def phi_mask_hash(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Replace each PHI column with its masked value and salted hash in all employee rows, including history."""
    dataset = Dataset(spark, data_dir, settings)
    return mask_and_hash_entity(
        dataset.table(EMPLOYEES), dataset.contracts[EMPLOYEES], settings.salt
    )


def phi_format_mask(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Apply format-preserving masking to the SSN, email and phone number of every employee row."""
    masked = mask_for_display(Dataset(spark, data_dir, settings).table(EMPLOYEES))
    return masked.select(
        "emp_id", INGEST_TS_COLUMN, "masked_ssn", "masked_email", "masked_phone_number"
    )


def phi_link_token(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Build salted tokens for linking employee records that share an identifier."""
    return identity.build_link_tokens(
        Dataset(spark, data_dir, settings).table(EMPLOYEES), settings.salt
    )


def redact_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Redact each table with a free-text column and return the full tables with redaction counts, by entity name."""
    return {
        e.name: redact(dataset.table(e.name), e.free_text)
        for e in dataset.entities(*HEALTH_RECORDS)
        if e.free_text
    }


def phi_text_redaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the redacted text of records whose free text contained an email, SSN or phone number."""
    dataset = Dataset(spark, data_dir, settings)
    redacted_by_entity = {}
    for name, df in redact_tables(dataset).items():
        entity = dataset.contracts[name]
        redacted_by_entity[name] = df.filter(greatest(*REDACTION_COUNTS) > 0).select(
            col(entity.keys[0]).alias("record_id"),
            col(entity.free_text).alias("redacted_text"),
            *REDACTION_COUNTS,
        )
    return union_entities(redacted_by_entity)


def phi_leak_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Find records whose free text exposes a known employee's SSN or email, and identify the employee."""
    dataset = Dataset(spark, data_dir, settings)
    text_by_entity = {
        entity.name: dataset.table(entity.name)
        .select(entity.keys[0], entity.free_text)
        .toDF("record_id", "text")
        for entity in dataset.entities(*HEALTH_RECORDS)
        if entity.free_text
    }
    return identity.find_leaked_identifiers(
        text_by_entity, dataset.table(EMPLOYEES), settings.salt
    )


def deidentified_lab_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    min_residents: int = 10,
) -> DataFrame:
    """Write lab results for external analysts with tokenised ids, year-only dates and small-area suppression."""
    dataset = Dataset(spark, data_dir, settings)
    results = dataset.current(
        RESULTS,
        "emp_id",
        "loinc_code",
        "result_date",
        "result_status",
        "result_value",
        "units",
    )
    employees = dataset.current(EMPLOYEES, "zipcode")
    hot_keys = dataset.hot_keys(RESULTS, "emp_id")
    extract = identity.deidentify_results(
        results, employees, settings.salt, min_residents, hot_keys
    )
    return dataset.publish(extract, GOLD, "deidentified_lab_extract")
