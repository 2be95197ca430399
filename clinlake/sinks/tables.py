"""Snappy-compressed Parquet tables compatible with any Parquet reader.

A commit marker, written last, records the table's schema and run ID. A directory without one is uncommitted.
The stored schema ensures that empty and partitioned tables are read back with exactly the types written.

Existing tables are never written in place. New data is fully written to a staging directory and then moved in,
so a failed job leaves the table unchanged. Replaced data is archived in ``_superseded`` next to the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_count, when
from pyspark.sql.types import StringType, StructType

from clinlake.operators.skew import NO_HOT_KEYS, HotKeys, row_salt_hash
from clinlake.session import override_conf
from clinlake.sinks import files

COMMIT_MARKER = "_TABLE.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SUPERSEDED_DIR = "_superseded"
TARGET_FILE_BYTES = 128 * 2**20
VERBATIM_COLUMN_TEMPLATE = "_verbatim_{}"

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION = 2.5
_MAX_FOLDER_NAME_BYTES = 255
_MAX_OPEN_FILES = 16
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_STAGING_DIR = "_staging"


class UncommittedTableError(FileNotFoundError):
    """Raised when a table was never written or its last write was not committed."""


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    max_files: int | None = None,
    dominant: HotKeys = NO_HOT_KEYS,
    gathered: bool = False,
    append: bool = False,
    run_id: str | None = None,
) -> None:
    """Overwrite or append to a table.

    By default, the file count scales with the data: partitioned tables are rebalanced so that small
    partitions get one file and large ones are split as needed. ``max_files`` instead distributes rows evenly
    across that many files, plus at most one per additional partition. ``dominant`` identifies hot partitions
    that hold enough of every task's rows to be written without a shuffle, at the cost of reading ``df`` twice.
    Set ``gathered`` to skip the rebalance when rows are already clustered by partition.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    output_df = _with_safe_partition_values(df, partition_by)
    if max_files or not gathered:
        output_df = _repartition_for_write(output_df, partition_by, max_files, dominant)

    def write_to(output_dir: str) -> None:
        write_parquet(output_df, output_dir, partition_by)
        mark_committed(spark, output_dir, output_df.schema, run_id)

    commit_pending_appends(spark, path)
    if append and is_committed(spark, path):
        write_to(f"{path}/{_STAGING_DIR}/{_new_version_name(path)}")
        commit_pending_appends(spark, path)
        spark.catalog.refreshByPath(path)
    else:
        _publish(spark, path, write_to)


def commit_pending_appends(spark: SparkSession, path: str) -> None:
    """Move fully staged appends into the table, resuming any interrupted commit."""
    for staging_dir in _list_pending_appends(spark, path):
        staging_root = files.absolute_path(spark, staging_dir)
        for file in list(files.list_files_recursive(spark, staging_dir)):
            if file.path.endswith(".parquet"):
                files.move(
                    spark,
                    staging_dir
                    + (relative_path := file.path.removeprefix(staging_root)),
                    path + relative_path,
                )
        files.write_json(
            spark,
            f"{path}/{COMMIT_MARKER}",
            files.read_json(spark, f"{staging_dir}/{COMMIT_MARKER}"),
        )
        files.move(
            spark,
            staging_dir,
            f"{path}/{SUPERSEDED_DIR}/{staging_dir.rpartition('/')[2]}",
        )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory without repartitioning or adding a commit marker."""
    # Even a small dataset can span hundreds of partitions, so keep AQE from coalescing the write into one task.
    conf_overrides = (
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "2KB"}
        if partition_by
        else {}
    )
    with override_conf(df.sparkSession, conf_overrides):
        df.write.partitionBy(*partition_by).parquet(path, compression="snappy")


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with a known schema, using one file listing task per core rather than per partition."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with override_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def mark_committed(
    spark: SparkSession, path: str, schema: StructType, run_id: str | None = None
) -> None:
    files.write_json(
        spark,
        f"{path}/{COMMIT_MARKER}",
        {"schema": schema.jsonValue(), "run_id": run_id},
    )


def is_committed(spark: SparkSession, path: str, run_id: str | None = None) -> bool:
    """Return whether the table's last write was committed and, if ``run_id`` is given, came from that run."""
    marker = _read_commit_marker(spark, path)
    return marker is not None and run_id in (None, marker["run_id"])


def read_table_schema(spark: SparkSession, path: str) -> StructType:
    if (marker := _read_commit_marker(spark, path)) is None:
        raise UncommittedTableError(f"there is no finished table at {path}")
    return StructType.fromJson(marker["schema"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`, restoring its original column order and partition values."""
    df = read_parquet(spark, schema := read_table_schema(spark, path), path).select(
        *schema.names
    )
    for column in schema.names:
        if (verbatim_column := VERBATIM_COLUMN_TEMPLATE.format(column)) in schema.names:
            df = df.withColumn(column, coalesce(column, verbatim_column)).drop(
                verbatim_column
            )
    return df


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Export rows as UTF-8 JSON Lines, omitting null fields, and return the output in a ``line`` column.

    As with tables, a previous export stays in place until the new one is complete, and is then archived.
    """
    _publish(
        df.sparkSession,
        path.rstrip("/"),
        lambda output_dir: df.write.json(output_dir, ignoreNullFields=True),
    )
    return df.sparkSession.read.text(path).toDF("line")


def target_file_size(
    spark: SparkSession, file_bytes: int = TARGET_FILE_BYTES
) -> AbstractContextManager[None]:
    """Temporarily size shuffle and scan partitions so that tasks write Parquet files of about ``file_bytes``."""
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            int(file_bytes * _SHUFFLE_EXPANSION)
        ),
        "spark.sql.files.maxPartitionBytes": str(file_bytes),
    }
    return override_conf(spark, conf_overrides)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow tasks that write only a few partitions to keep one file writer open per partition.

    By default, Spark first sorts each task's rows by partition, which needs many times their Parquet size.
    """
    return override_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def _publish(spark: SparkSession, path: str, write_to: Callable[[str], None]) -> None:
    """Write a new directory with ``write_to`` and publish it at ``path``, archiving any existing version."""
    if not files.exists(spark, path):
        write_to(path)
        return
    parent_dir = path.rpartition("/")[0] or "."
    version = _new_version_name(path)
    write_to(staging_dir := f"{parent_dir}/{_STAGING_DIR}/{version}")
    files.move(spark, path, f"{parent_dir}/{SUPERSEDED_DIR}/{version}")
    files.move(spark, staging_dir, path)
    spark.catalog.refreshByPath(path)


def _new_version_name(path: str) -> str:
    return f"{path.rpartition('/')[2]}.{uuid.uuid4().hex}"


def _read_commit_marker(spark: SparkSession, path: str) -> dict | None:
    return (
        None
        if _list_pending_appends(spark, path)
        else files.read_json(spark, f"{path}/{COMMIT_MARKER}")
    )


def _list_pending_appends(spark: SparkSession, path: str) -> list[str]:
    staging_dirs = [
        f"{path}/{_STAGING_DIR}/{name}"
        for name in files.list_child_names(spark, f"{path}/{_STAGING_DIR}")
    ]
    return [
        staging_dir
        for staging_dir in staging_dirs
        if files.read_json(spark, f"{staging_dir}/{COMMIT_MARKER}")
    ]


def _with_safe_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Null out partition values unsafe for directory names (e.g. empty strings), saving them in a verbatim column."""
    for column in partition_by:
        if isinstance(df.schema[column].dataType, StringType):
            value = col(column)
            name_bytes = (
                len(f"{column}=".encode())
                + octet_length(value)
                + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
            )
            is_safe = (
                (name_bytes <= _MAX_FOLDER_NAME_BYTES)
                & ~value.isin("", NULL_PARTITION)
                & ~value.contains("\0")
            )
            df = df.withColumns(
                {
                    column: when(is_safe, value),
                    VERBATIM_COLUMN_TEMPLATE.format(column): when(~is_safe, value),
                }
            )
    return df


def _repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], max_files: int | None, hot_keys: HotKeys
) -> DataFrame:
    if not partition_by:
        return df.repartition(max_files) if max_files else df
    if max_files:
        salted_df = df.withColumn("_spread", row_salt_hash(df.columns))
        return salted_df.repartitionByRange(max_files, *partition_by, "_spread").drop(
            "_spread"
        )
    if not hot_keys:
        return df.hint("rebalance", *partition_by)
    hot_df, remaining_df = hot_keys.split(df, partition_by)
    return hot_df.union(remaining_df.hint("rebalance", *partition_by))
