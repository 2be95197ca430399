"""Versioned Parquet tables that stay readable during read-modify-write updates.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite corrupts the table.
Instead, each write goes to a new directory and is then committed by a small manifest listing each partition's
active directories. Unchanged partitions are not copied. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType

from clinlake.operators.skew import fits_broadcast, lookup_join
from clinlake.sinks import files
from clinlake.sinks.scratch import materialize
from clinlake.sinks.tables import (
    NULL_PARTITION,
    TARGET_FILE_BYTES,
    UncommittedTableError,
    read_parquet,
    write_parquet,
)

# Appends compact a partition's small directories once this many accumulate. Large ones are not rewritten.
MAX_FOLDERS_PER_PARTITION = 64


@dataclass(frozen=True)
class SnapshotTable:
    """A table with the given schema, optionally partitioned by one date, integer or boolean column.

    Set ``regroup`` if writes span many partitions. Rows are then shuffled by the partition column first,
    which prevents every task from writing a small file to every partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    regroup: bool = False

    def __post_init__(self) -> None:
        allowed_types = (DateType, IntegralType, BooleanType)
        if self.partition_by and not isinstance(
            self.schema[self.partition_by].dataType, allowed_types
        ):
            raise ValueError(
                f"cannot partition by {self.partition_by}: it is no date, integer or boolean"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SnapshotTable:
        """Open an existing table using the schema and partitioning from its latest manifest."""
        if not (manifest := _read_latest_manifest(spark, path)):
            raise UncommittedTableError(f"there is no finished table at {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    def manifest(self) -> dict[str, Any]:
        """Return the latest manifest, including its ``version``, ``partitions`` directories and ``notes``."""
        return _read_latest_manifest(self.spark, self.path) or {
            "version": 0,
            "partitions": {},
            "notes": {},
        }

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the current version, such as a job's watermark."""
        return self.manifest()["notes"].get(name, default)

    def is_new(self) -> bool:
        return not self.manifest()["partitions"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) of the current snapshot. Later commits do not affect the result."""
        partition_dirs = self.manifest()["partitions"]
        selected_partitions = (
            partition_dirs
            if partitions is None
            else sorted(partition_dirs.keys() & set(partitions))
        )
        return self._read(
            [
                folder
                for partition in selected_partitions
                for folder in partition_dirs[partition]
            ]
        )

    def folder_sizes(self) -> list[int]:
        """Return the size in bytes of each directory in the current version."""
        return [
            self._bytes(folder)
            for folders in self.manifest()["partitions"].values()
            for folder in folders
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition values in ``df`` as strings. Only distinct values are collected to the driver."""
        partitions_df = (
            df.select(self.partition_by)
            .distinct()
            .select(col(self.partition_by).cast("string"))
        )
        return {value or NULL_PARTITION for (value,) in partitions_df.collect()}

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Atomically overwrite the given partitions (default: all) with ``df``, dropping any left empty."""
        retained_dirs = {} if partitions is None else self._all_but(partitions)
        new_dirs = self._write(df)
        if conflicting_partitions := sorted(new_dirs.keys() & retained_dirs.keys()):
            raise ValueError(
                f"rows belong to partitions that were not to be replaced: {conflicting_partitions}"
            )
        self._commit(retained_dirs, new_dirs, notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Atomically append rows, compacting small directories in partitions that have too many."""
        retained_dirs = self.manifest()["partitions"]
        dirs_to_compact = []
        for partition in [
            partition
            for partition, folders in retained_dirs.items()
            if len(folders) >= MAX_FOLDERS_PER_PARTITION
        ]:
            small_dirs = [
                folder
                for folder in retained_dirs[partition]
                if self._bytes(folder) < TARGET_FILE_BYTES
            ]
            if len(small_dirs) >= MAX_FOLDERS_PER_PARTITION:
                retained_dirs[partition] = [
                    folder
                    for folder in retained_dirs[partition]
                    if folder not in small_dirs
                ]
                dirs_to_compact += small_dirs
        self._commit(
            retained_dirs,
            self._write(df.unionByName(self._read(dirs_to_compact))),
            notes,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        key_columns: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``updates_df``.

        If an update can move a record to another partition, pass the record key as ``key_columns`` so that
        existing records are located by scanning those columns. If the matched keys are small enough to broadcast,
        the other records in the affected partitions are copied without a shuffle.
        """
        if self.is_new():
            self.replace(merge_fn(updates_df), **notes)
            return
        partitions_df = updates_df.select(self.partition_by)
        matched_keys_df = None
        if key_columns:
            target_keys_df = self.read().select(*key_columns, self.partition_by)
            source_keys_df = updates_df.select(*key_columns)
            matched_keys_df = materialize(
                lookup_join(
                    target_keys_df, source_keys_df, key_columns, "left_semi"
                ).distinct(),
                "updated",
            )
            partitions_df = partitions_df.union(
                matched_keys_df.select(self.partition_by)
            )
        affected_partitions = self.partitions_of(partitions_df)
        affected_df, unaffected_df = self.read(affected_partitions), self.read([])
        if matched_keys_df is not None and fits_broadcast(matched_keys_df):
            keys_df = broadcast(matched_keys_df.select(*key_columns))
            affected_df, unaffected_df = (
                affected_df.join(keys_df, list(key_columns), how)
                for how in ("left_semi", "left_anti")
            )
        merged_df = merge_fn(
            updates_df.unionByName(affected_df.select(*updates_df.columns))
        )
        self.replace(merged_df.unionByName(unaffected_df), affected_partitions, **notes)

    def superseded_folders(self) -> list[str]:
        """List directories that the current version no longer references, for a retention job to expire."""
        active_dirs = {
            folder
            for folders in self.manifest()["partitions"].values()
            for folder in folders
        }
        snapshots = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith("snapshot=")
        ]
        folders = [
            folder
            for snapshot in snapshots
            for folder in self._partitions_in(snapshot).values()
        ]
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in active_dirs
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return read_parquet(self.spark, self.schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return read_parquet(self.spark, self.schema, *paths, basePath=self.path).select(
            *self.schema.names
        )

    def _bytes(self, folder: str) -> int:
        return files.folder_bytes(self.spark, f"{self.path}/{folder}")

    def _all_but(self, partitions: Collection[str]) -> dict[str, list[str]]:
        return {
            partition: folders
            for partition, folders in self.manifest()["partitions"].items()
            if partition not in partitions
        }

    def _write(self, df: DataFrame) -> dict[str, str]:
        snapshot = f"snapshot=s{uuid.uuid4().hex}"
        partition_columns = [self.partition_by] if self.partition_by else []
        output_df = df.select(*self.schema.names)
        write_parquet(
            (
                output_df.hint("rebalance", *partition_columns)
                if self.regroup
                else output_df
            ),
            f"{self.path}/{snapshot}",
            partition_columns,
        )
        return self._partitions_in(snapshot)

    def _commit(
        self,
        retained_dirs: Mapping[str, list[str]],
        new_dirs: Mapping[str, str],
        notes: Mapping[str, Any],
    ) -> None:
        manifest_names = files.list_child_names(self.spark, f"{self.path}/_versions")
        version = (
            int(manifest_names[-1].removesuffix(".json")) + 1 if manifest_names else 1
        )
        partitions = {
            **retained_dirs,
            **{
                partition: [*retained_dirs.get(partition, []), folder]
                for partition, folder in new_dirs.items()
            },
        }
        manifest = {
            "version": version,
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": partitions,
            "notes": notes,
        }
        files.write_json(
            self.spark,
            f"{self.path}/_versions/{version:012}.json",
            manifest,
            overwrite=False,
        )

    def _partitions_in(self, snapshot: str) -> dict[str, str]:
        if not self.partition_by:
            return {"all": snapshot}
        prefix = f"{self.partition_by}="
        names = files.list_child_names(self.spark, f"{self.path}/{snapshot}")
        return {
            name.removeprefix(prefix): f"{snapshot}/{name}"
            for name in names
            if name.startswith(prefix)
        }


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    for name in reversed(files.list_child_names(spark, f"{path}/_versions")):
        if manifest := files.read_json(spark, f"{path}/_versions/{name}"):
            return manifest
    return None
