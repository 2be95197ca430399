"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be indexed by offset. Duplicate payloads are stored once, and
their other captures become revisit records. Tasks stream archives through ``pyarrow.fs``, one
record at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from clinlake.llm.batches import limit_arrow_batch_size
from clinlake.llm.expressions import text_or_empty
from clinlake.operators.skew import lookup_join, salted_join
from clinlake.session import shuffle_partitions
from clinlake.sinks.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_UNKNOWN_TIME = dt.datetime(1970, 1, 1)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _BUFFER_BYTES = 2**15, 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return ``path, records, bytes`` for each archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the
    response and the rest as revisits. ``captured_at`` is a timestamp without time zone, interpreted as UTC. Each task
    attempt uses new file names, so read only the returned paths: the folder may also contain orphaned files from
    lost executors.

    Null html defaults to an empty payload, a null url to ``about:blank`` and a missing timestamp to the Unix epoch.
    URLs are percent-encoded where a header requires it. Null ids sort first. Duplicate rows are all written,
    with the same record type.
    """
    limit_arrow_batch_size(pages.sparkSession)
    timestamp = lit(None) if captured_at is None else captured_at
    capture = struct("page_id", "url", timestamp).cast(
        "struct<page_id: long, url: string, captured_at: timestamp_ntz>"
    )
    captures = pages.select(
        capture.alias("capture"), text_or_empty("html").cast("binary").alias("payload")
    )
    # Match payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    captures = captures.withColumn("checksum", unhex(sha2("payload", 256)))
    by_checksum = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "checksum"
    )
    originals = by_checksum.agg(
        F.max("capture").alias("original"), count("*").alias("captures")
    ).where("captures > 1")

    joined = lookup_join(
        captures,
        materialize(originals.drop("captures"), "repeated-payloads"),
        ["checksum"],
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("capture.page_id"))
    records = joined.select(
        "capture", when(is_revisit, col("original")).alias("original"), "payload"
    )
    write_partition = partial(
        _write, folder=folder.rstrip("/"), archive_bytes=archive_bytes
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, records long, bytes long"),
        "archives",
    )


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the archives at ``path``, using ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisits. ``payload``
    is null for revisits, and for all records if ``payloads`` is false. Truncated or corrupt archives raise an error.
    """
    paths = archives.select("path").repartition(
        shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(
        partial(_read, payloads=payloads),
        from_arrow_schema(RECORD_SCHEMA, prefer_timestamp_ntz=True),
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response with the same digest, leaving it null if none matches."""
    records = materialize(records, "records")
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    join_keys = ["payload_digest"]
    payload_lookup = lookup_join(
        responses.select(*join_keys, "payload"),
        revisits.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return responses.unionByName(
        salted_join(
            revisits.drop("payload"),
            payload_lookup.dropDuplicates(join_keys),
            join_keys,
        )
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(folder)
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    members = (_build_capture_record(**row) for row in rows)
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            f"{fs_path}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            bytes_written, num_records = archive.write(_build_info_record(filename)), 0
            for member in chain([first_member], members):
                bytes_written, num_records = (
                    bytes_written + archive.write(member),
                    num_records + 1,
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "records": [num_records],
                "bytes": [bytes_written],
            }
        )


def _build_info_record(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: clinlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    capture: dict, original: dict | None, payload: bytes
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": REVISIT if original else RESPONSE}
    headers.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"),
            _build_capture_identity(digest, **capture),
        )
    )
    if original:
        names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        headers.update(
            zip(names, _build_capture_identity(digest, **original)),
            **{"WARC-Profile": _REVISIT_PROFILE},
        )
    headers |= {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return _build_gzip_member(
        headers, http_header if original else http_header + payload
    )


def _build_capture_identity(
    digest: str, page_id: int | None, url: str | None, captured_at: dt.datetime | None
) -> tuple:
    """Return the record id, URI, date and page id. The record id is deterministic so revisits can reference it."""
    uri = quote(url or _UNKNOWN_URL, safe=string.punctuation)
    date = f"{(captured_at or _UNKNOWN_TIME).isoformat()}Z"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>",
        uri,
        date,
        page_id,
    )


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def _read(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (
        path for batch in batches for path in batch["path"].drop_null().to_pylist()
    ):
        for offset, length, record in _iter_gzip_members(path):
            if row := _parse_record(record, f"{path} at {offset}"):
                payload = row["payload"] if payloads else None
                rows.append(
                    row
                    | {
                        "path": path,
                        "offset": offset,
                        "length": length,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(record)
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        offset, buffer = 0, b""
        while buffer := buffer or archive.read(_READ_BYTES):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            chunks, bytes_read = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (buffer := archive.read(_READ_BYTES)):
                    raise ValueError(f"{path} is cut off in the record at {offset}")
                chunks.append(decompressor.decompress(buffer))
                bytes_read += len(buffer)
            buffer = decompressor.unused_data
            yield offset, bytes_read - len(buffer), b"".join(chunks)
            offset += bytes_read - len(buffer)


def _parse_record(record: bytes, location: str) -> dict | None:
    warc_header, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    if not warc_header.startswith(b"WARC/") or headers.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise ValueError(f"{location} is not one whole WARC record")
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    algorithm, _, encoded = headers.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        base64.b32decode(encoded).hex()
        if algorithm == "sha1" and len(encoded) == 32
        else None
    )
    if headers["warc-type"] == REVISIT:
        payload = None
        size = _parse_optional_int(_parse_headers(http_header).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError(f"the payload of {location} does not have its declared digest")
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers["warc-target-uri"],
        "captured_at": dt.datetime.fromisoformat(
            headers["warc-date"].removesuffix("Z")
        ),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for PyArrow. Unlike URIs, Hadoop paths are not percent-encoded and use ``s3a://``."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path, safe="/:@").replace("s3a://", "s3://")
    )
