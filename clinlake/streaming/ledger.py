"""Table-backed state for large streams, used instead of the executor state store.

Late clinical records must never be dropped, so there is no watermark and a state store would have to
hold every row ever seen. These tables live on shared storage instead, and a micro-batch only appends to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from clinlake.functions.dates import calendar_date
from clinlake.operators.skew import lookup_join
from clinlake.session import cached
from clinlake.sinks.snapshots import SnapshotTable
from clinlake.sinks.tables import TARGET_FILE_BYTES

BATCH = "batch"
DAY = "day"


def is_new_batch(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the table's last committed batch. A restart can replay a batch."""
    return table.note(BATCH, -1) < batch_id


class EventStore:
    """Stores the distinct rows of ``stream_df``, partitioned by the date of ``time`` and looked up by ``key``.

    Rows are related if they share a key and their times are at most ``reach_days`` apart. A micro-batch
    reads only the partitions within that range and filters them to its own keys.
    """

    def __init__(
        self, stream_df: DataFrame, path: str, key: str, time: str, reach_days: int = 0
    ):
        self._key = key
        self._time = time
        self._reach_days = reach_days
        self._table = SnapshotTable(
            stream_df.sparkSession,
            path,
            self._filed(stream_df, 0).schema,
            DAY,
            regroup=True,
        )

    @contextmanager
    def entering(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Append a micro-batch's new rows and yield them along with potentially related stored rows.

        The yielded rows are deduplicated, and each carries its ``day`` and the ``batch`` it was first seen in.
        """
        combined_df = self._filed(batch, batch_id).unionByName(
            self._earlier_rows(batch)
        )
        with cached(
            combined_df.groupBy(*batch.columns, DAY).agg(F.min(BATCH).alias(BATCH))
        ) as deduped_df:
            if is_new_batch(self._table, batch_id):
                self._table.append(
                    deduped_df.filter(col(BATCH) == batch_id), batch=batch_id
                )
            yield deduped_df

    def _filed(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {DAY: calendar_date(self._time), BATCH: lit(batch_id).cast("long")}
        )

    def _earlier_rows(self, batch: DataFrame) -> DataFrame:
        if self._table.is_new():
            return self._table.read()
        day_offsets = explode(sequence(lit(-self._reach_days), lit(self._reach_days)))
        offsets_df = (
            batch.select(calendar_date(self._time).alias(DAY))
            .distinct()
            .withColumn("shift", day_offsets)
        )
        partitions = self._table.partitions_of(
            offsets_df.select(date_add(DAY, "shift").alias(DAY))
        )
        return lookup_join(
            self._table.read(partitions),
            batch.select(self._key),
            [self._key],
            "left_semi",
        )


class ChangeLog:
    """A merge-on-read table: changes are appended, and ``resolve`` reduces them to the current rows on read.

    Once the changes outgrow the base data, the table is compacted into one resolved directory. A read therefore
    costs at most about twice the table size, and compaction costs a constant factor of the data appended.
    """

    def __init__(
        self,
        changes_df: DataFrame,
        path: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._table = SnapshotTable(changes_df.sparkSession, path, changes_df.schema)
        self._resolve = resolve

    def add(self, changes_df: DataFrame, batch_id: int, **notes: str) -> None:
        """Append a micro-batch's changes unless they were committed before a restart, then compact if needed."""
        if is_new_batch(self._table, batch_id):
            self._table.append(changes_df, batch=batch_id, **notes)
        sizes = self._table.folder_sizes()
        if sum(sizes) > max(2 * max(sizes), TARGET_FILE_BYTES):
            self._table.replace(self.read(), batch=batch_id, **notes)

    def note(self, name: str, default: str) -> str:
        return self._table.note(name, default)

    def read(self) -> DataFrame:
        return self._resolve(self._table.read())
