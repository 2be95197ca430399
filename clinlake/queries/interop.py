"""Transform HL7 messages and CCDA documents into conformed lab results and FHIR resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get
from pyspark.sql.types import StructType

from clinlake.contracts import OBSERVATIONS
from clinlake.marts import encounters, fhir, labs
from clinlake.plans import hl7_files
from clinlake.queries.dataset import DEMO, RESULTS, Dataset, Settings
from clinlake.sinks.lake import GOLD, SILVER
from clinlake.sinks.scratch import materialize
from clinlake.sinks.tables import write_json_lines
from clinlake.sources import ccda, hl7
from clinlake.sources.feeds import RESULT_COLUMNS

MESSAGES = "hl7_messages"
DOCUMENTS = "ccda_documents"


def hl7_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Extract lab results from the HL7 feed. Payloads without a valid header are quarantined."""
    return hl7.lab_results(_validate_messages(Dataset(spark, data_dir, settings))).drop(
        "received_ts"
    )


def hl7_adt(spark: SparkSession, data_dir: str, settings: Settings = DEMO) -> DataFrame:
    """Extract HL7 admission, discharge and transfer (ADT) events. Payloads without a valid header are quarantined."""
    return hl7.movements(_validate_messages(Dataset(spark, data_dir, settings)))


def hl7_file_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load new HL7 files into the bronze, results and events tables, and report each stored message with its rows."""
    dataset = Dataset(spark, data_dir, settings)
    hl7_files.load_new_files(dataset.blob_zone(), "feeds", dataset.lake, dataset.run)
    return hl7_files.build_message_report(dataset.lake).drop("source_file")


def ccda_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Extract lab results from the CCDA documents. Malformed documents are quarantined."""
    dataset = Dataset(spark, data_dir, settings)
    parsed_df = materialize(ccda.parse_documents(dataset.table(DOCUMENTS)), "documents")
    dataset.lake.quarantine(
        ccda.get_malformed_documents(parsed_df), DOCUMENTS, dataset.run
    )
    return ccda.lab_results(parsed_df).drop("received_ts")


def adt_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Build hospital encounters from ADT messages."""
    return encounters.assemble_stays(
        hl7.movements(Dataset(spark, data_dir, settings).table(MESSAGES))
    )


def hl7_lab_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Check whether each HL7 lab result exists in silver with the same patient, status and value."""
    dataset = Dataset(spark, data_dir, settings)
    results_df = dataset.current(RESULTS, "emp_id", "result_status", "result_value")
    return labs.reconcile_feed(hl7.lab_results(dataset.table(MESSAGES)), results_df)


def lab_results_all_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Conform results from the extract, HL7 and CCDA into one silver table, and write its FHIR Observations to gold."""
    dataset = Dataset(spark, data_dir, settings)
    hl7_df = hl7.lab_results(dataset.table(MESSAGES))
    ccda_df = ccda.lab_results(ccda.parse_documents(dataset.table(DOCUMENTS)))
    conformed_df = labs.conform_sources(
        _get_current_results(dataset), hl7_df, ccda_df, settings.run_date
    )
    silver_df = dataset.publish(conformed_df, SILVER, "lab_results_all_sources")
    dataset.publish(
        fhir.build_observations(silver_df), GOLD, f"{OBSERVATIONS}_all_sources"
    )
    return silver_df


def lab_unit_standardize(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Convert lab values to standard units so that results from different labs can be compared."""
    results_df = Dataset(spark, data_dir, settings).current(
        RESULTS, "loinc_code", "result_value", "units"
    )
    return labs.standardize_units(results_df)


def lab_delta_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO, factor: float = 5
) -> DataFrame:
    """Find results that differ over ``factor``-fold from the patient's previous one, suggesting a specimen mix-up."""
    dataset = Dataset(spark, data_dir, settings)
    results_df = dataset.current(
        RESULTS, *labs.SERIES_KEYS, "result_date", "result_value", "units"
    )
    hot_keys = dataset.hot_keys(RESULTS, *labs.SERIES_KEYS)
    return labs.find_delta_check_failures(
        results_df,
        factor,
        shared_accounts=settings.shared_accounts,
        hot_series=hot_keys,
    )


def rolling_abnormal_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compute the seven-day rolling rate of abnormal results per test."""
    results_df = Dataset(spark, data_dir, settings).current(
        RESULTS, "test_name", "result_date", "result_status"
    )
    return labs.rolling_abnormal_rate(results_df)


def fhir_observation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Write one nested FHIR Observation per lab result, and return the flattened table."""
    dataset = Dataset(spark, data_dir, settings)
    observations_df = dataset.publish(
        fhir.build_observations(_get_current_results(dataset)), GOLD, OBSERVATIONS
    )
    return observations_df.select(
        *[
            col(path).alias(path.replace(".", "_"))
            for path in _get_leaf_paths(observations_df.schema)
        ]
    )


def fhir_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Export lab results as FHIR R4 JSON Lines, and return each written line with its main fields."""
    dataset = Dataset(spark, data_dir, settings)
    resources_df = fhir.build_r4_resources(_get_current_results(dataset))
    json_lines_df = write_json_lines(
        resources_df, dataset.lake.path(GOLD, "fhir_r4_observations")
    )
    return json_lines_df.withColumn(
        "parsed", from_json("line", resources_df.schema)
    ).select(
        "parsed.id",
        "parsed.status",
        get("parsed.code.coding.code", 0).alias("coding_code"),
        col("parsed.subject.reference").alias("subject_reference"),
        col("parsed.effectiveDateTime").alias("effective_date_time"),
        col("parsed.valueQuantity.value").alias("quantity_value"),
        col("parsed.valueString").alias("value_string"),
        col("line").alias("resource"),
    )


def _get_current_results(dataset: Dataset) -> DataFrame:
    return dataset.current(RESULTS, *RESULT_COLUMNS[1:])


def _validate_messages(dataset: Dataset) -> DataFrame:
    messages_df = dataset.table(MESSAGES)
    dataset.lake.quarantine(
        hl7.get_malformed_messages(messages_df), MESSAGES, dataset.run
    )
    return messages_df


def _get_leaf_paths(schema: StructType) -> list[str]:
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [
                f"{field.name}.{path}" for path in _get_leaf_paths(field.dataType)
            ]
        else:
            paths.append(field.name)
    return paths
