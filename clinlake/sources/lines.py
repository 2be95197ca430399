"""Split text files into lines, from whole-file, gzip-compressed or block-based reads.

All readers follow the same rules. A line ends at a line feed or at end of file, and a carriage return immediately
before either is part of the line ending. A leading byte-order mark and empty lines are ignored.

The readers return the file metadata columns followed by ``header, is_first, line``. An unreadable file produces
a single row with a null line.
"""

from __future__ import annotations

import gzip
import io
import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from clinlake.functions.text import strip_byte_order_mark
from clinlake.operators.dedup import top_n_per_key
from clinlake.operators.skew import lookup_join
from clinlake.session import shuffle_partitions
from clinlake.sinks.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_CHUNK = 2_000
UNPACKED_PIECE_BYTES = 4 * 2**20

# Parses the ``header`` from a file's first line. Evaluated once per file, not once per line.
HeaderReader = Callable[[Column], Column]


def explode_file_lines(files_df: DataFrame, read_header: HeaderReader) -> DataFrame:
    """Explode each row's ``file_text`` into one row per line."""
    return _explode_chunks(_to_single_chunk(files_df, read_header))


def explode_large_file_lines(
    files_df: DataFrame, read_header: HeaderReader
) -> DataFrame:
    """Explode large ``file_text`` values into lines, repartitioning by chunk to spread the work across tasks."""
    single_chunk_df = _to_single_chunk(files_df, read_header)
    chunk_starts = sequence(
        lit(1), greatest(size("lines"), lit(1)), lit(LINES_PER_CHUNK)
    )
    chunks = posexplode_outer(
        transform(chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK))
    )
    chunks_df = single_chunk_df.select(
        *single_chunk_df.drop("piece", "lines").columns, chunks.alias("piece", "lines")
    )
    return _explode_chunks(
        chunks_df.repartition(
            shuffle_partitions(chunks_df.sparkSession), "object_key", "piece"
        )
    )


def build_unreadable_file_lines(
    files_df: DataFrame, read_header: HeaderReader
) -> DataFrame:
    null_line = lit(None).cast("string")
    return files_df.withColumns(
        {"header": read_header(null_line), "is_first": lit(False), "line": null_line}
    )


def read_gzip_lines(compressed_df: DataFrame, read_header: HeaderReader) -> DataFrame:
    """Read lines from each row's gzip ``content``. Null content or a decompression error marks the file unreadable."""
    metadata_df = compressed_df.drop("content")
    chunk_schema = metadata_df.withColumns(
        {"piece": lit(0), "file_text": lit(b"")}
    ).schema.toNullable()
    chunks_df = compressed_df.mapInArrow(_decompress_batches, chunk_schema).withColumn(
        "lines", _split_lines(col("file_text").cast("string"))
    )
    # Every chunk starts with the file's first line so that its header can be parsed independently.
    chunk_lines = when(col("piece") == 0, col("lines")).otherwise(
        F.slice("lines", 2, size("lines"))
    )
    chunk_lines = when(col("file_text").isNull(), array(lit(None))).otherwise(
        chunk_lines
    )
    header = read_header(get("lines", 0)).alias("header")
    return _explode_chunks(
        chunks_df.select(
            *metadata_df.columns, header, "piece", chunk_lines.alias("lines")
        )
    )


def read_block_lines(
    scan_df: DataFrame,
    build_file_columns: Callable[[Column, Column], list[Column]],
    read_header: HeaderReader | None,
) -> DataFrame:
    """Read lines from a block-based text scan of large files, without shuffling them or leaving the JVM.

    ``build_file_columns`` derives the file columns from a path and modification time. A first pass finds each file's
    header line and counts its occurrences. If ``read_header`` is None, that pass is skipped, ``header`` is omitted
    and ``is_first`` is always false.
    """
    text = col("value")
    lines_df = scan_df.filter(~text.isin("", "\r")).select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_modification_time").alias("_modified"),
        (col("_metadata.file_block_start") == 0).alias("_opens_file"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    file_columns = build_file_columns(col("_file"), col("_modified"))
    if read_header is None:
        return lines_df.select(*file_columns, lit(False).alias("is_first"), "line")

    first_lines_df = _get_first_lines(lines_df)
    headers_df = first_lines_df.select(
        *file_columns,
        read_header(col("line")).alias("header"),
        "_file",
        col("line").alias("_first_line"),
        "_copies",
    )
    columns = headers_df.columns[: len(file_columns) + 1]
    records_df = lookup_join(lines_df, headers_df, ["_file"], "inner").filter(
        col("line") != col("_first_line")
    )
    header_copies_df = headers_df.withColumn(
        "_copy", explode(sequence(lit(1).cast("long"), "_copies"))
    )
    return records_df.select(*columns, lit(False).alias("is_first"), "line").union(
        header_copies_df.select(*columns, col("_copy") == 1, "_first_line")
    )


def _get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first ``line`` and its occurrence count in that file, as ``_copies``.

    Counting every distinct line would shuffle the whole file. Nearly all records contain a "0" and headers rarely
    do, so only lines without one are counted individually. Files whose first line contains a "0" are rescanned.
    """
    line = col("line")
    # Relies on each task reading the lines of a block in order.
    indexed_df = lines_df.withColumn(
        "_place", when(col("_opens_file"), monotonically_increasing_id())
    )

    def count_first_lines(df: DataFrame, is_header_candidate: Column) -> DataFrame:
        grouped = df.groupBy(
            "_file", "_modified", when(is_header_candidate, line).alias("line")
        )
        counts_df = grouped.agg(
            F.min("_place").alias("_place"), count("*").alias("_copies")
        )
        return materialize(
            top_n_per_key(counts_df, ["_file"], [asc_nulls_last("_place")], 1, "_rank"),
            "headers",
        )

    first_pass_df = count_first_lines(indexed_df, ~line.contains("0"))
    if (unresolved_df := first_pass_df.filter(line.isNull()).select("_file")).isEmpty():
        return first_pass_df
    rescan_df = lookup_join(indexed_df, unresolved_df, ["_file"], "left_semi")
    first_lines_df = materialize(
        rescan_df.groupBy("_file").agg(min_by(line, "_place").alias("_first_line")),
        "first-lines",
    )
    recounted_df = count_first_lines(
        lookup_join(rescan_df, first_lines_df, ["_file"], "inner"),
        line == col("_first_line"),
    )
    return first_pass_df.filter(line.isNotNull()).union(recounted_df)


def _split_lines(text: Column) -> Column:
    terminated_text = concat(strip_byte_order_mark(text), lit("\n"))
    return array_remove(
        split(replace(terminated_text, lit("\r\n"), lit("\n")), "\n"), ""
    )


def _to_single_chunk(files_df: DataFrame, read_header: HeaderReader) -> DataFrame:
    """Return each file's ``header`` and all its ``lines`` as a single chunk (``piece`` 0)."""
    split_df = files_df.withColumn("lines", _split_lines(col("file_text"))).drop(
        "file_text"
    )
    return split_df.withColumns(
        {"header": read_header(get("lines", 0)), "piece": lit(0)}
    )


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    is_first = (col("piece") == 0) & (col("index") == 0) & col("line").isNotNull()
    # A non-outer explode would make Spark split every file again just to check that the array is non-empty.
    return (
        chunks_df.select("*", posexplode_outer("lines").alias("index", "line"))
        .filter(col("index").isNotNull())
        .select(
            *chunks_df.drop("piece", "lines").columns,
            is_first.alias("is_first"),
            "line",
        )
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, content in enumerate(batch["content"]):
            file_metadata = batch.drop_columns("content").slice(row_index, 1)
            for chunk_index, text in enumerate(_pieces(content.as_py())):
                chunk_metadata = file_metadata.append_column(
                    "piece", pa.array([chunk_index], pa.int32())
                )
                yield chunk_metadata.append_column(
                    "file_text", pa.array([text], pa.binary())
                )


def _pieces(content: bytes | None) -> Iterator[bytes | None]:
    """Yield decompressed, line-aligned chunks, each starting with the file's first line, or one None if unreadable."""
    if content is None or not _is_valid_gzip(content):
        yield None
        return
    with gzip.open(io.BytesIO(content)) as stream:
        first_line = stream.readline()
        while first_line.removeprefix(BOM_UTF8) in (b"\n", b"\r\n"):
            first_line = stream.readline()
        yield first_line + stream.read(UNPACKED_PIECE_BYTES) + stream.readline()
        while chunk := stream.read(UNPACKED_PIECE_BYTES) + stream.readline():
            yield first_line + chunk


def _is_valid_gzip(content: bytes) -> bool:
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            stream.seek(0, io.SEEK_END)
    except (OSError, EOFError, zlib.error):
        return False
    return True
