"""Fallback reader for Parquet files that do not match their contract's schema or are not valid Parquet."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    struct,
    try_url_decode,
    when,
)

from clinlake.sinks.tables import NULL_PARTITION

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 8_192


def extract_partition_value(column: str) -> Column:
    """Extract a Hive-style partition value (e.g. ``status=In%20Progress``) from ``object_key``, or null if absent."""
    key = col("object_key")
    escaped = regexp_extract(
        key, rf"(?i)/{re.escape(column)}=(?!{NULL_PARTITION}/)([^/]*)/", 1
    )
    unescaped = coalesce(
        try_url_decode(replace(escaped, lit("+"), lit("%2B"))), escaped
    )
    return when(lower(key).contains(f"/{column.lower()}="), nullif(unescaped, lit("")))


def read_rows_as_strings(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand each file's ``content`` into rows with a ``members`` struct of ``columns`` cast to strings.

    Column names are matched case-insensitively and timestamps are formatted in UTC. A file that cannot be fully
    read produces a single row with null ``members``.
    """
    string_struct = struct(*[lit("").alias(column) for column in columns])
    output_schema = (
        files_df.drop("content")
        .withColumn("members", string_struct)
        .schema.toNullable()
    )
    return files_df.mapInArrow(partial(_rows, columns=list(columns)), output_schema)


def _rows(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    null_record = pa.nulls(1, pa.struct({column: pa.string() for column in columns}))
    for batch in batches:
        for row_index, content in enumerate(batch["content"]):
            content = content.as_buffer() or b""
            for records in (
                _iter_string_batches(content, columns)
                if _is_readable(content, columns)
                else [null_record]
            ):
                yield batch.drop_columns("content").take(
                    pa.repeat(row_index, len(records))
                ).append_column("members", records)


def _is_readable(content: pa.Buffer | bytes, columns: list[str]) -> bool:
    try:
        for _ in _iter_string_batches(content, columns):
            pass
    except (pa.ArrowException, OSError):
        return False
    return True


def _iter_string_batches(
    content: pa.Buffer | bytes, columns: list[str]
) -> Iterator[pa.StructArray]:
    for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(
        _ROWS_PER_BATCH, use_threads=False
    ):
        arrays_by_name = dict(
            zip(map(str.lower, reversed(batch.column_names)), reversed(batch.columns))
        )
        arrays = [
            arrays_by_name.get(column.lower(), pa.nulls(len(batch)))
            for column in columns
        ]
        yield pa.StructArray.from_arrays(
            [_upcast_floats(array).cast(pa.string()) for array in arrays], columns
        )


def _upcast_floats(values: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(values.type):
        return values.cast(pa.timestamp("us"), safe=False)
    return values.cast(pa.float64()) if pa.types.is_floating(values.type) else values
