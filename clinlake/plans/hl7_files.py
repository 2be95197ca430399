"""Ingest landed HL7 files into bronze messages and silver lab results and encounter events.

Each batch first writes a manifest of its files, and each table records the last batch appended to it. The next
call therefore resumes an interrupted batch on the same files without writing duplicates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from clinlake.functions.dates import calendar_date
from clinlake.functions.privacy import link_token
from clinlake.operators.quality import CORRUPT_FILE, CORRUPT_RECORD, REASON_COLUMN
from clinlake.plans.run_log import SUCCESS, RunLog
from clinlake.run import Run
from clinlake.session import run_concurrently
from clinlake.sinks.lake import AUDIT, BRONZE, SILVER, Lake
from clinlake.sinks.scratch import materialize
from clinlake.sinks.tables import commit_pending_appends
from clinlake.sources import hl7
from clinlake.sources.landing import LandingZone, matches_folder_and_extension

FILES_TABLE = "hl7_files"
MESSAGES_TABLE = "hl7_messages"
RESULTS_TABLE = "hl7_results"
EVENTS_TABLE = "hl7_events"


def load_new_files(zone: LandingZone, folder: str, lake: Lake, run: Run) -> None:
    """Incrementally load the folder's new ``.hl7`` files, appending their messages and the rows parsed from them.

    Files with no messages are quarantined, as are stray segments, which are stored only as a salted hash.
    """
    batch_ids = lake.run_ids(AUDIT, FILES_TABLE)
    if (
        batch_ids
        and RunLog(lake, batch_ids[-1]).entry(FILES_TABLE)["status"] != SUCCESS
    ):
        _load_batch(
            zone.only(lake.read_run(AUDIT, FILES_TABLE, batch_ids[-1])),
            folder,
            lake,
            replace(run, id=batch_ids[-1]),
        )

    new_files_df = (
        zone.objects()
        .filter(matches_folder_and_extension([folder], ["hl7"]))
        .select(*zone.identity)
    )
    if batch_ids:
        new_files_df = materialize(
            new_files_df.join(
                lake.read_runs(AUDIT, FILES_TABLE), zone.identity, "left_anti"
            ),
            "new-files",
        )
    if not batch_ids or not new_files_df.isEmpty():
        batch_run = replace(run, id=f"hl7_{len(batch_ids):09}")
        _load_batch(
            zone.only(lake.add_run(new_files_df, AUDIT, FILES_TABLE, batch_run.id)),
            folder,
            lake,
            batch_run,
        )


def build_message_report(lake: Lake) -> DataFrame:
    """Return every stored message with its ``result_rows`` and ``event_rows`` counts."""
    messages_df = lake.read(BRONZE, MESSAGES_TABLE)
    key_columns = _get_message_key_columns(messages_df)
    results_df, events_df = (
        lake.read(SILVER, name).select(*key_columns, lit(name).alias("table"))
        for name in (RESULTS_TABLE, EVENTS_TABLE)
    )
    counts_df = (
        results_df.union(events_df)
        .groupBy(*key_columns)
        .pivot("table", [RESULTS_TABLE, EVENTS_TABLE])
        .count()
    )
    counts_df = counts_df.toDF(*key_columns, "result_rows", "event_rows")
    return (
        messages_df.select(*key_columns, "ingestion_date", "payload")
        .join(counts_df, key_columns, "left")
        .fillna(0, counts_df.columns[-2:])
    )


def _load_batch(zone: LandingZone, folder: str, lake: Lake, batch_run: Run) -> None:
    files_df = hl7.split_files(zone.contents([folder], ["hl7"]))

    def append_once(df: DataFrame, layer: str, name: str, *partition_by: str) -> None:
        commit_pending_appends(lake.spark, lake.path(layer, name))
        if not lake.has(layer, name, batch_run.id):
            lake.write(
                df,
                layer,
                name,
                partition_by=partition_by,
                append=True,
                run_id=batch_run.id,
            )

    with RunLog(lake, batch_run.id).stage(FILES_TABLE):
        exploded_df = files_df.select(
            *zone.file_columns, posexplode("messages").alias("index", "payload")
        )
        bronze_df = exploded_df.select(
            *zone.identity,
            (col("index") + 1).alias("message_no"),
            "payload",
            lit(batch_run.id).alias("batch_id"),
            col("last_modified").alias("ingest_ts"),
            calendar_date("last_modified").alias("ingestion_date"),
        )
        append_once(
            bronze_df.withColumnRenamed("object_key", "source_file"),
            BRONZE,
            MESSAGES_TABLE,
            "ingestion_date",
        )

        batch_df = lake.read(BRONZE, MESSAGES_TABLE).filter(
            col("batch_id") == batch_run.id
        )
        message_id = struct(*_get_message_key_columns(batch_df)).alias("message_id")
        messages_df = batch_df.select(
            message_id, col("ingest_ts").alias("received_ts"), "payload"
        )
        steps = [
            lambda: append_once(
                hl7.lab_results(messages_df)
                .select("message_id.*", "*")
                .drop("message_id"),
                SILVER,
                RESULTS_TABLE,
            ),
            lambda: append_once(
                hl7.movements(messages_df)
                .select("message_id.*", "*")
                .drop("message_id"),
                SILVER,
                EVENTS_TABLE,
            ),
            lambda: lake.quarantine(
                materialize(_build_rejects(files_df, zone, batch_run.salt), "rejects"),
                FILES_TABLE,
                batch_run,
            ),
        ]
        run_concurrently(lake.spark, lambda step: step(), steps)


def _build_rejects(files_df: DataFrame, zone: LandingZone, salt: str) -> DataFrame:
    """Build quarantine rows: one with a null hash per file that has no messages, and one per stray segment."""
    corrupt_file_marker = when(array_size("messages") > 0, array()).otherwise(
        array(lit(None))
    )
    hashes = concat(
        corrupt_file_marker,
        coalesce(
            transform("stray_segments", lambda segment: link_token(segment, salt)),
            array(),
        ),
    )
    rejected_df = files_df.select(
        *zone.file_columns, explode(hashes).alias("segment_hash")
    )
    return rejected_df.withColumn(
        REASON_COLUMN,
        when(isnull("segment_hash"), CORRUPT_FILE).otherwise(CORRUPT_RECORD),
    )


def _get_message_key_columns(messages_df: DataFrame) -> list[str]:
    return messages_df.columns[: messages_df.columns.index("message_no") + 1]
