"""Start and resume streaming jobs, and read their output."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clinlake.run import utc_now
from clinlake.session import override_conf
from clinlake.sinks import files
from clinlake.sources.landing import NO_AGE_LIMIT

# Process a backlog in micro-batches of this size to limit the work lost on an interruption.
MAX_BATCH_BYTES = 512 * 2**30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late clinical records are always accepted, so state never expires. RocksDB keeps it on disk, off the heap.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its output table. The checkpoint and all tables are stored under ``home``.

    Rebuilding the same job with the same ``home`` resumes it without data loss or duplicates.
    """

    spark: SparkSession
    home: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    live_writer: DataStreamWriter | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers every ``interval``. Dates are validated against each batch's processing date."""
        return self._start(self.live_writer or self.writer, processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table. Dates are validated against the job's run date."""
        self._start(self.writer, availableNow=True).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter, **trigger) -> StreamingQuery:
        with override_conf(
            self.spark,
            (
                {}
                if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else _ROCKSDB_STATE_CONF
            ),
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.home}/checkpoint"
            )


def build_foreach_batch_job(
    stream_df: DataFrame,
    base_path: str,
    run_date: dt.date,
    write_batch: Callable[[DataFrame, int, dt.date], None],
    read_table: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``write_batch`` with each micro-batch, its ID and the latest allowed record date."""
    spark = stream_df.sparkSession
    last_batch_path = f"{base_path}/last_batch.json"

    def build_writer(get_batch_date: Callable[[], dt.date]) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A batch replayed after a restart must be validated against the same date as its first attempt.
            last_batch = files.read_json(spark, last_batch_path)
            if not last_batch or last_batch["batch"] != batch_id:
                files.write_json(
                    spark,
                    last_batch_path,
                    last_batch := {
                        "batch": batch_id,
                        "day": get_batch_date().isoformat(),
                    },
                )
            write_batch(batch_df, batch_id, dt.date.fromisoformat(last_batch["day"]))

        return stream_df.writeStream.foreachBatch(process_batch)

    return StreamJob(
        spark,
        base_path,
        build_writer(lambda: run_date),
        read_table,
        build_writer(lambda: utc_now().date()),
    )


def build_append_job(stream_df: DataFrame, base_path: str) -> StreamJob:
    """Build a job that appends each row of a stream to a Parquet table exactly once."""
    spark = stream_df.sparkSession
    path = f"{base_path}/table"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        base_path,
        writer,
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would skew a single task.
    To limit this, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def read_parquet_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    # The file source only accepts a single file as a glob, so build a glob that matches exactly this path.
    folder, _, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.options(**NO_AGE_LIMIT).parquet(f"{folder or '.'}/{{{name}}}")
