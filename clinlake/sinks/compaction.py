"""Small-file compaction for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, struct

from clinlake.operators.ordered import with_window_measures, sum_before
from clinlake.operators.skew import lookup_join
from clinlake.sinks.scratch import materialize
from clinlake.sinks.tables import (
    TARGET_FILE_BYTES,
    mark_committed,
    concurrent_partition_writers,
)


def get_file_stats(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Return ``file, file_bytes, file_rows`` for each file in a Parquet scan without reading column data."""
    return df.groupBy(*partition_by, col("_metadata.file_path").alias("file")).agg(
        F.max("_metadata.file_size").alias("file_bytes"), count("*").alias("file_rows")
    )


def compact(
    df: DataFrame,
    target_path: str,
    partition_by: Sequence[str] = (),
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite a Parquet scan to a new path in files of about ``file_bytes``, preserving rows and partitions.

    Rows are assigned to output files by cumulative byte offset within each partition, which merges small files,
    splits large ones and keeps adjacent rows together. Each output file is streamed by its own task.
    The source table is not modified, and the target is committed only after the write completes.
    """
    offsets_df = materialize(
        _compute_file_offsets(df, partition_by, file_bytes), "compaction-layout"
    )
    (end_offset,) = offsets_df.agg(F.max(col("_start") + col("_bytes"))).first()
    indexed_df = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    row_offset = col("_start") + floor(col("_row") / col("_rows") * col("_bytes"))
    repartitioned_df = (
        lookup_join(indexed_df, offsets_df, ["_file"])
        .select(
            *df.columns, floor(row_offset / file_bytes).cast("int").alias("_new_file")
        )
        .repartitionById((end_offset or 0) // file_bytes + 1, "_new_file")
        .drop("_new_file")
    )
    with concurrent_partition_writers(df.sparkSession):
        repartitioned_df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
            target_path, compression="snappy"
        )
    mark_committed(df.sparkSession, target_path, df.schema)


def _compute_file_offsets(
    df: DataFrame, partition_by: Sequence[str], file_bytes: int
) -> DataFrame:
    """Compute each file's global byte offset, aligning every partition to an output file boundary."""
    partition = struct(lit(0).alias("_table"), *partition_by).alias("partition")
    file_stats_df = materialize(
        get_file_stats(df, partition_by).select(
            partition, "file", "file_bytes", "file_rows"
        ),
        "files",
    )
    # An unpartitioned window is safe here: there is only one row per partition directory.
    preceding_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets_df = (
        file_stats_df.groupBy("partition")
        .agg((ceil(F.sum("file_bytes") / file_bytes) * file_bytes).alias("room"))
        .select(
            "partition",
            coalesce(F.sum("room").over(preceding_window), lit(0)).alias(
                "partition_start"
            ),
        )
    )
    file_offsets_df = with_window_measures(
        file_stats_df,
        ["partition"],
        ["file"],
        bytes_before=sum_before(col("file_bytes")),
    )
    return lookup_join(file_offsets_df, partition_offsets_df, ["partition"]).select(
        col("file").alias("_file"),
        (col("partition_start") + col("bytes_before")).alias("_start"),
        col("file_bytes").alias("_bytes"),
        col("file_rows").alias("_rows"),
    )
