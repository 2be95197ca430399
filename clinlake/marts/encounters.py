"""Hospital stays built from HL7 ADT messages, which may be late, duplicated or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from clinlake.functions.dates import hours_between
from clinlake.operators.dedup import top_n_per_key

# HL7 trigger events.
ADMIT = "A01"
TRANSFER = "A02"
DISCHARGE = "A03"
CANCEL = "A11"


def assemble_stays(adt_events: DataFrame) -> DataFrame:
    """Return one row per admitted, non-cancelled visit from ADT events parsed by :mod:`clinlake.sources.hl7`.

    Messages are deduplicated by facility and control ID, keeping the first delivered.
    """
    event_code = col("event_code")
    event_ts = col("event_ts")
    valid_events = adt_events.dropna(subset=["visit_id", "control_id", "event_ts"])
    deduped_events = top_n_per_key(
        valid_events, ["control_id", "facility"], ["message_id"], 1, "_delivery"
    )
    visits = deduped_events.groupBy("visit_id").agg(
        F.min(
            when(
                event_code == ADMIT,
                struct(event_ts, "message_id", "emp_id", "facility"),
            )
        ).alias("admission"),
        F.max(when(event_code == DISCHARGE, event_ts)).alias("discharge"),
        F.max(
            when(col("ward").isNotNull(), struct(event_ts, "message_id", "ward"))
        ).alias("placement"),
        count_if(event_code == TRANSFER).alias("transfers"),
        count_if(event_code == CANCEL).alias("cancellations"),
    )
    return (
        visits.filter(col("admission").isNotNull() & (col("cancellations") == 0))
        .withColumn("admitted_at", col("admission.event_ts"))
        .withColumn(
            "discharged_at",
            when(col("discharge") >= col("admitted_at"), col("discharge")),
        )
        .select(
            "visit_id",
            "admission.emp_id",
            "admission.facility",
            "admitted_at",
            "discharged_at",
            hours_between("admitted_at", "discharged_at").alias("stay_hours"),
            "transfers",
            col("placement.ward").alias("last_ward"),
        )
    )
