"""Data quality audits. The underlying validators also return the valid rows; see ``ValidationResult``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    size,
    when,
)

from clinlake.contracts import Entity
from clinlake.functions.dates import calendar_date
from clinlake.functions.text import empty_to_null
from clinlake.marts.orders import check_patient_match, check_turnaround
from clinlake.operators import profiling, quality
from clinlake.operators.dedup import INGEST_TS_COLUMN, deduplicate_by_key
from clinlake.operators.quality import (
    REASON_COLUMN,
    REASONS_COLUMN,
    Validator,
    union_entities,
)
from clinlake.operators.skew import NO_HOT_KEYS, with_group_totals
from clinlake.plans.replay import ReplayableQuarantine
from clinlake.queries.dataset import (
    CLAIMS,
    DEMO,
    EMPLOYEES,
    HEALTH_RECORDS,
    INCIDENTS,
    RESULTS,
    SURVEYS,
    TESTS,
    Dataset,
    Settings,
)
from clinlake.session import run_concurrently


def dq_temporal(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    columns: Sequence[str] = ("service_start", "service_end"),
) -> DataFrame:
    """Return every claim row, with a rejection reason if any date in ``columns`` is null or in the future."""
    validation = (
        Validator(Dataset(spark, data_dir, settings).table(CLAIMS))
        .dates(columns, settings.run_date)
        .check()
    )
    return validation.rows.select("claim_id", *columns, REASON_COLUMN)


def dq_mandatory(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each entity's rows with nulls in mandatory columns, listing all affected columns."""
    dataset = Dataset(spark, data_dir, settings)

    def get_rejected_rows(entity: Entity) -> DataFrame:
        missing_columns = concat_ws(
            ",", *[when(col(column).isNull(), column) for column in entity.mandatory]
        )
        validation = (
            Validator(dataset.table(entity.name)).mandatory(entity.mandatory).check()
        )
        return validation.rejected.select(
            _record_id(entity),
            INGEST_TS_COLUMN,
            missing_columns.alias("missing_columns"),
            REASON_COLUMN,
        )

    return union_entities(
        {
            entity.name: get_rejected_rows(entity)
            for entity in dataset.entities(*HEALTH_RECORDS)
        }
    )


def dq_domain(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return rows with a coded value that is not among the column's allowed values."""
    dataset = Dataset(spark, data_dir, settings)

    def get_rejected_rows(entity: Entity) -> DataFrame:
        invalid_value = _invalid_value(
            quality.INVALID_DOMAIN, (domain.column for domain in entity.domains)
        )
        validation = (
            Validator(dataset.table(entity.name)).domains(entity.domains).check()
        )
        return validation.rejected.select(
            _record_id(entity), invalid_value.alias("found_value"), REASON_COLUMN
        )

    return union_entities(
        {
            entity.name: get_rejected_rows(entity)
            for entity in dataset.entities(*HEALTH_RECORDS)
            if entity.domains
        }
    )


def dq_referential(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return one row per record and foreign key that references a missing employee, witness or test order."""
    dataset = Dataset(spark, data_dir, settings)
    parent_tables = {name: dataset.table(name) for name in (EMPLOYEES, TESTS)}

    def find_orphan_keys(entity: Entity) -> tuple[str, DataFrame]:
        orphan_key = _invalid_value(
            quality.ORPHAN_KEY, (fk.column for fk in entity.links)
        )
        validation = (
            Validator(dataset.table(entity.name))
            .links(entity.links, parent_tables)
            .check(list_all=True)
        )
        violations = validation.rejected.withColumn(
            REASON_COLUMN, explode(REASONS_COLUMN)
        )
        return entity.name, violations.select(
            _record_id(entity), orphan_key.alias("foreign_value"), REASON_COLUMN
        )

    return union_entities(
        dict(
            run_concurrently(
                spark,
                find_orphan_keys,
                dataset.entities(TESTS, RESULTS, SURVEYS, INCIDENTS),
            )
        )
    )


def dq_referential_valid(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return test rows with a valid employee foreign key, unchanged. See ``dq_referential`` for the violations."""
    dataset = Dataset(spark, data_dir, settings)
    return (
        Validator(dataset.table(TESTS))
        .links(dataset.contracts[TESTS].links, {EMPLOYEES: dataset.table(EMPLOYEES)})
        .check()
        .valid
    )


def dq_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return every current test, flagging completed tests without a result and cancelled tests with one."""
    dataset = Dataset(spark, data_dir, settings)
    validator = Validator(dataset.current(TESTS, "emp_id", "status"))
    validator.lifecycle(
        dataset.contracts[TESTS].lifecycle, dataset.table(RESULTS), NO_HOT_KEYS
    )
    return validator.check(keep=[quality.HAS_RESULT_COLUMN]).rows


def dq_contract(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return every test row with all of its data contract violations."""
    dataset = Dataset(spark, data_dir, settings)
    return (
        _build_contract_validator(dataset, dataset.contracts[TESTS])
        .check(list_all=True)
        .rows.select(
            "test_id",
            "emp_id",
            "order_date",
            "status",
            size(REASONS_COLUMN).alias("failure_count"),
            REASON_COLUMN,
            empty_to_null(array_join(REASONS_COLUMN, ",")).alias(REASONS_COLUMN),
        )
    )


def dq_turnaround_bound(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return results that predate their order or exceed the data contract's maximum turnaround time."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.current(TESTS, "order_date")
    results = dataset.current(RESULTS, "test_id", "result_date")
    hot_keys = dataset.hot_keys(RESULTS, "test_id")
    return check_turnaround(
        tests, results, dataset.contracts.max_turnaround_days, hot_keys
    ).rejected


def dq_patient_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return results whose employee id does not match the one on their order."""
    dataset = Dataset(spark, data_dir, settings)
    tests = dataset.current(TESTS, "emp_id")
    results = dataset.current(RESULTS, "test_id", "emp_id")
    return check_patient_match(
        tests, results, dataset.hot_keys(RESULTS, "test_id")
    ).rejected


def dq_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Profile null, blank and padded values in every declared column to identify missing validation rules."""
    dataset = Dataset(spark, data_dir, settings)
    entities = dataset.entities(*HEALTH_RECORDS)
    return union_entities(
        {
            e.name: profiling.profile_columns(dataset.table(e.name), e.columns)
            for e in entities
        }
    )


def dq_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    late_after_days: int = 7,
) -> DataFrame:
    """Profile daily ingestion lag for tests, results and incidents to show how long late data can affect reports."""
    dataset = Dataset(spark, data_dir, settings)
    return union_entities(
        {
            entity.name: profiling.profile_arrival_lag(
                dataset.table(entity.name),
                entity.dates[0],
                INGEST_TS_COLUMN,
                late_after_days,
            )
            for entity in dataset.entities(TESTS, RESULTS, INCIDENTS)
        }
    )


def dq_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    threshold: float = 0.05,
) -> DataFrame:
    """Report rejection counts and rates by entity, ingestion date and reason, flagging rates above ``threshold``."""
    dataset = Dataset(spark, data_dir, settings)
    ingestion_date = calendar_date(INGEST_TS_COLUMN).alias("ingestion_date")
    entities = dataset.entities(EMPLOYEES, TESTS, RESULTS)
    return union_entities(
        {
            e.name: _build_contract_validator(dataset, e).failure_rates(
                ingestion_date, threshold
            )
            for e in entities
        }
    )


def dedup_business_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    keys: Sequence[str] = ("test_id", "loinc_code"),
) -> DataFrame:
    """Deduplicate lab results by composite business key, keeping the row with the latest result date."""
    columns = dict.fromkeys(
        [*keys, "result_id", "result_date", "result_status", "result_value"]
    )
    return deduplicate_by_key(
        Dataset(spark, data_dir, settings).table(RESULTS).select(*columns),
        keys,
        ["result_date"],
    )


def dedup_survivorship(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return every questionnaire row with the row count for its id (``copies``) and its deduplication outcome."""
    dataset = Dataset(spark, data_dir, settings)
    keys = ["survey_id"]
    hot_keys = dataset.hot_keys(SURVEYS, "survey_id")
    surveys_with_counts = with_group_totals(
        dataset.table(SURVEYS), keys, hot_keys, copies=count("*")
    )
    validation = quality.reject_duplicates(
        Validator(surveys_with_counts).mandatory(keys).check(),
        keys,
        [INGEST_TS_COLUMN],
        hot_keys,
    )
    copies = when(col("survey_id").isNotNull(), col("copies")).alias("copies")
    return validation.rows.select(
        "survey_id",
        "emp_id",
        "status",
        "completion_date",
        INGEST_TS_COLUMN,
        copies,
        REASON_COLUMN,
    )


def quarantine_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Append rows with invalid dates from four entities with different schemas to one quarantine table."""
    dataset = Dataset(spark, data_dir, settings)
    rejected_by_entity = {
        entity.name: Validator(dataset.table(entity.name))
        .dates(entity.dates, settings.run_date)
        .check()
        .rejected
        for entity in dataset.entities(TESTS, RESULTS, SURVEYS, INCIDENTS)
    }
    quarantined = dataset.lake.quarantine(
        union_entities(rejected_by_entity), "all_entities", dataset.run
    )
    id_columns = ["test_id", "result_id", "survey_id", "incident_id", "emp_id"]
    date_columns = ["order_date", "result_date", "incident_date"]
    return quarantined.select(
        "entity",
        *id_columns,
        *date_columns,
        "provider_name",
        "status",
        "amount",
        REASON_COLUMN,
        "quarantine_ts",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Quarantine test orders that were invalid at ingestion, then revalidate them and release those that now pass."""
    dataset = Dataset(spark, data_dir, settings)
    quarantine = ReplayableQuarantine(dataset.lake, dataset.contracts[TESTS])
    employees = dataset.table(EMPLOYEES)
    quarantine.admit(dataset.table(TESTS), employees, dataset.run)
    replayed = quarantine.replay(employees, settings.run_date)
    return replayed.select(
        "test_id",
        "emp_id",
        "order_date",
        INGEST_TS_COLUMN,
        "first_reason",
        "replay_reason",
        "released",
    )


def _build_contract_validator(dataset: Dataset, entity: Entity) -> Validator:
    parent_tables = {
        fk.parent: dataset.table(fk.parent) for fk in entity.links if fk.enforced
    }
    return Validator(dataset.table(entity.name)).declared(
        entity, dataset.run.date, parent_tables
    )


def _record_id(entity: Entity) -> Column:
    return col(entity.keys[0]).alias("record_id")


def _invalid_value(code: str, columns: Iterable[str]) -> Column:
    return coalesce(
        *[
            when(col(REASON_COLUMN) == code.format(column), col(column))
            for column in columns
        ]
    )
