"""Event-driven job: validate file notifications, run the batch job on accepted files, and audit each outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from clinlake.operators.quality import union_entities
from clinlake.operators.skew import salted_join
from clinlake.plans.medallion import MedallionJob
from clinlake.plans.run_log import FAILED, SUCCESS, format_error
from clinlake.sinks.lake import AUDIT
from clinlake.sources.landing import LandingZone
from clinlake.sources.notices import LANDING_BUCKET, validate_notifications
from clinlake.sources.records import DEFECT

VERDICTS_TABLE = "notice_verdicts"
ALERTS_TABLE = "notice_alerts"
OUTCOMES_TABLE = "notice_outcomes"
ACCEPTED_FILES_TABLE = "admitted_files"
REJECTED = "REJECTED"


def process_arrivals(
    notifications_df: DataFrame,
    zone: LandingZone,
    job: MedallionJob,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Process file notifications and return the stored outcome and record counts for each distinct one.

    A rejected notification writes an alert without blocking the others. If no file is accepted, silver and gold
    are left unchanged. Otherwise they are rebuilt from all files accepted so far, including by earlier calls.
    Success is recorded only after gold is written; a failure is recorded and re-raised.
    """
    lake = job.lake
    run_id = job.run.id
    is_valid = col("is_valid")
    validated_df = lake.add_run(
        validate_notifications(notifications_df, zone.objects(), bucket),
        AUDIT,
        VERDICTS_TABLE,
        run_id,
    )
    lake.add_run(
        validated_df.filter(~is_valid).withColumn("alert_ts", job.run.timestamp()),
        AUDIT,
        ALERTS_TABLE,
        run_id,
    )

    def write_outcomes(
        df: DataFrame, status: str, error: str | None = None
    ) -> DataFrame:
        outcomes_df = df.select(
            "event_id",
            "object_key",
            when(is_valid, status).otherwise(REJECTED).alias("outcome"),
            *[
                when(is_valid, col(column)).alias(column)
                for column in ("records_read", "records_corrupt")
            ],
            when(is_valid, lit(error).cast("string")).alias("error"),
        )
        return lake.add_run(outcomes_df, AUDIT, OUTCOMES_TABLE, run_id)

    null_long = lit(None).cast("long")
    uncounted_df = validated_df.withColumns(
        {"records_read": null_long, "records_corrupt": null_long}
    )
    accepted_files_df = validated_df.filter(is_valid).select("object_key").distinct()
    if accepted_files_df.isEmpty():
        return write_outcomes(uncounted_df, REJECTED)
    try:
        validation_results = job.execute_on_files(
            zone.only(
                lake.publish(
                    accepted_files_df, AUDIT, ACCEPTED_FILES_TABLE, append=True
                )
            )
        )
    except Exception as error:
        write_outcomes(uncounted_df, FAILED, format_error(error))
        raise
    records_df = union_entities(
        {
            name: result.rows.select("object_key", DEFECT)
            for name, result in validation_results.items()
        }
    )
    aggregates = count("*").alias("records_read"), count(DEFECT).alias(
        "records_corrupt"
    )
    file_counts_df = records_df.groupBy("object_key").agg(*aggregates)
    return write_outcomes(
        salted_join(validated_df, file_counts_df, ["object_key"]).fillna(
            0, file_counts_df.columns[1:]
        ),
        SUCCESS,
    )
