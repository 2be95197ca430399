"""Find superseded data in a lake. Deletion is left to the owner's retention policy."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from clinlake.sinks import files
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sinks.tables import SUPERSEDED_DIR, UncommittedTableError


def superseded_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield directories under ``path`` that no current table version references.

    Expire only those older than the longest-running job, since newer ones may still have active readers or writers.
    """
    try:
        yield from SnapshotTable.open(spark, path).superseded_folders()
    except UncommittedTableError:
        for name in files.list_child_names(spark, path, folders_only=True):
            child_dir = f"{path.rstrip('/')}/{name}"
            if name == SUPERSEDED_DIR:
                yield from (
                    f"{child_dir}/{version}"
                    for version in files.list_child_names(spark, child_dir)
                )
            elif "=" not in name:
                yield from superseded_folders(spark, child_dir)
