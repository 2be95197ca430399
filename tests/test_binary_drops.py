"""Test ingestion of compressed, Parquet and HL7 files from blob tables and folders. All corruption is intentional."""

import datetime as dt
import gzip
import io
import re
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinlake.plans import bronze, hl7_files
from clinlake.queries import ingestion, interop
from clinlake.sinks.lake import QUARANTINE, SILVER
from clinlake.sources import hl7, lines, records
from clinlake.sources.landing import BlobTable, Folder
from tests import brute_force
from tests.comparing import assert_rows_are, get_query_plan, rows, read_table_rows

NOON = dt.datetime(2025, 3, 9, 12)


@pytest.fixture(params=["blobs", "folder"])
def land(request, strained, tmp_path):
    """Return a factory that builds a blob table or folder landing zone from a mapping of object keys to bytes."""

    def create_landing_zone(files):
        if request.param == "blobs":
            blobs = [
                (object_id, key, NOON, content)
                for object_id, (key, content) in enumerate(files.items())
            ]
            schema = "object_id long, object_key string, last_modified timestamp_ntz, content binary"
            return BlobTable(strained.createDataFrame(blobs, schema))
        for key, content in files.items():
            (path := tmp_path / "landing" / key).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_bytes(content)
        return Folder(strained, str(tmp_path / "landing"))

    return create_landing_zone


def test_compressed_files_match_brute_force(setup, contracts):
    expected = []
    entity = replace(contracts["lab_results"], time_formats=["iso8601"])
    for file in read_table_rows(setup[1], "landing_blobs"):
        if key_match := re.fullmatch(
            r"lab_results/(?i:.*\.(csv|json)(\.gz)?)", file["object_key"]
        ):
            try:
                text = (gzip.decompress if key_match[2] else bytes)(
                    bytes(file["content"])
                ).decode()
            except (TypeError, OSError, EOFError, zlib.error):
                expected.append(file | {"quarantine_reason": "CORRUPT_FILE"})
                continue
            for record in brute_force.parse_text_records(
                text, key_match[1].lower() == "csv", entity
            ):
                reason = "CORRUPT_RECORD" if "corrupt_record" in record else None
                expected.append(file | record | {"quarantine_reason": reason})
    assert {row["quarantine_reason"] for row in expected} == {
        None,
        "CORRUPT_FILE",
        "CORRUPT_RECORD",
    }
    assert_rows_are(ingestion.scan_compressed(*setup), expected)


def test_gzip_matches_uncompressed_and_corrupt_files_are_isolated(
    land, lake, contracts, run, monkeypatch
):
    monkeypatch.setattr(lines, "UNPACKED_PIECE_BYTES", 10)
    text = "\ufeff\r\nresult_date,result_id\r\n2025-03-09T07:00:00.25-05:00,é\n\n2025-03-09T12:00,R2\n,R3\r".encode()
    gzipped = gzip.compress(text[:40]) + gzip.compress(text[40:])
    files = {
        "a.csv": text,
        "a.CSV.GZ": gzipped,
        "cut.csv.gz": gzipped[:-4],
        "plain.json.gz": b"{}",
        "empty.csv.gz": b"",
    }
    zone = land({f"lab_results/{name}": content for name, content in files.items()})
    entity = replace(
        contracts["lab_results"], compression=["gzip"], time_formats=["iso8601"]
    )

    scanned = bronze.scan_with_quarantine(zone, entity, lake, run, records.TEXT_FORMATS)
    expected = [
        (None, None, "CORRUPT_RECORD"),
        ("R3", None, None),
        ("é", NOON.replace(microsecond=250_000), None),
    ]
    assert rows(
        scanned, "object_key", "result_id", "result_date", "quarantine_reason"
    ) == [
        *[
            (f"lab_results/{name}", *row)
            for name in ("a.CSV.GZ", "a.csv")
            for row in expected
        ],
        *[
            (f"lab_results/{name}", None, None, "CORRUPT_FILE")
            for name in ("cut.csv.gz", "plain.json.gz")
        ],
    ]
    assert lake.read_runs(QUARANTINE, entity.name).count() == 4
    assert (
        records.read_records(zone, contracts["lab_results"])
        .select("object_key")
        .distinct()
        .count()
        == 1
    )


def parquet(**columns):
    pq.write_table(pa.table(columns), buffer := io.BytesIO())
    return buffer.getvalue()


def test_reads_parquet_with_mixed_schemas_and_partition_layouts(land, contracts):
    valid_parquet = parquet(
        test_id=["T1"], order_date=[NOON], quantity=pa.array([1], pa.int32())
    )
    utc_timestamps = pa.array([NOON], pa.timestamp("ms", "UTC"))
    files = {
        "status=In%20Progress/a.parquet": valid_parquet,
        "old/status=__HIVE_DEFAULT_PARTITION__/b.PARQUET": parquet(
            ORDER_DATE=utc_timestamps, TEST_ID=["T2"], more=[{"a": 1}]
        ),
        "status=Done/wide.parquet": parquet(
            test_id=["T3", "T4"], quantity=[3, 2**40], amount=["1.5", "2"]
        ),
        "numbered.parquet": parquet(test_id=["T5"], order_date=[1741521600]),
        "nested.parquet": parquet(test_id=[{"a": 1}]),
        "cut.parquet": valid_parquet[:-20],
        "no-rows.parquet": parquet(test_id=pa.array([], pa.string())),
    }
    zone = land({f"test_master/{name}": content for name, content in files.items()})
    actual = records.read_records(
        zone, replace(contracts["test_master"], format="parquet")
    )
    assert rows(
        actual, "test_id", "order_date", "status", "amount", "quantity", "defect"
    ) == [
        *[
            (None, None, None, None, None, defect)
            for defect in ["BAD_VALUE"] * 2 + ["CORRUPT_FILE"] * 2
        ],
        ("T1", NOON, "In Progress", None, 1, None),
        ("T2", NOON, None, None, None, None),
        ("T3", None, "Done", 1.5, 3, None),
    ]


def test_valid_parquet_preserves_partition_values_and_uses_native_reader(
    spark, awkward_dir, tmp_path, contracts
):
    entity = replace(contracts["test_master"], format="parquet")
    tests = spark.read.parquet(f"{awkward_dir}/test_master.parquet").filter(
        "status IS DISTINCT FROM ''"
    )
    tests.write.partitionBy("status", "quantity").parquet(f"{tmp_path}/test_master")
    actual = records.read_records(Folder(spark, str(tmp_path)), entity)
    assert rows(actual, *entity.columns) == rows(tests, *entity.columns)
    assert "MapInArrow" not in get_query_plan(actual)


def test_parquet_row_counts_reconcile_per_file(spark, sample_dir):
    expected = Counter()
    for file in read_table_rows(sample_dir, "landing_blobs"):
        if re.fullmatch(r"test_master/.*(?i:\.parquet)", file["object_key"]):
            try:
                expected[file["object_id"], False] += pq.read_metadata(
                    io.BytesIO(file["content"])
                ).num_rows
            except (pa.ArrowException, OSError):
                expected[file["object_id"], True] = 1
    scanned = rows(
        ingestion.scan_parquet_drops(spark, sample_dir),
        "object_id",
        "quarantine_reason",
    )
    assert (
        Counter((object_id, reason == "CORRUPT_FILE") for object_id, reason in scanned)
        == expected
    )


def parse_reference_messages(text):
    """Split an HL7 file into messages by scanning its segments and delimiters sequentially."""
    messages, in_message = [], False
    for token in re.split("([\r\n\x0b\x1c])", text.removeprefix("\ufeff")):
        if token.startswith("MSH|"):
            messages.append("")
            in_message = True
        elif token.startswith(("FHS|", "BHS|", "BTS|", "FTS|", "\x0b", "\x1c")):
            in_message = False
        if in_message:
            messages[-1] += token
    return [message.rstrip("\r\n") for message in messages]


def test_hl7_files_match_brute_force(setup):
    expected = []
    for file in read_table_rows(setup[1], "landing_blobs"):
        if re.fullmatch(r"feeds/.*(?i:\.hl7)", file["object_key"]):
            for message_no, payload in enumerate(
                parse_reference_messages((file["content"] or b"").decode()), 1
            ):
                header, *segments = re.split("[\r\n]", payload)
                fields = header.split("|") + [""] * 9
                message_type = fields[1] == "^~\\&" and re.split("[~^]", fields[8])[0]
                result_count = sum(
                    segment.startswith("OBX|") for segment in segments
                ) * (message_type == "ORU")
                modified_date = file["last_modified"].date()
                expected.append(
                    (
                        file["object_id"],
                        message_no,
                        modified_date,
                        payload,
                        result_count,
                        message_type == "ADT",
                    )
                )
    assert rows(interop.hl7_file_ingest(*setup)) == sorted(expected)


def test_hl7_load_recovers_from_failure_and_is_idempotent(land, lake, run, monkeypatch):
    oru_message = "MSH|^~\\&|||||||ORU\r\n\r\nOBX|1\rOBX|2"
    adt_message = "MSH|^~\\&|||||||ADT^A01"
    files = {
        "feeds/a.hl7": f"\ufeffFHS|x\rnote 900-11-2222\n\x0b{oru_message}\r\x1c\rOBX|3\r{adt_message}\nBTS|2\n".encode(),
        "feeds/none.HL7": b"FHS|x\rFTS|0",
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(hl7, "movements", None)
        hl7_files.load_new_files(land(files), "feeds", lake, run)
    for _ in range(2):
        hl7_files.load_new_files(
            land(files | {"feeds/b.hl7": adt_message.encode()}), "feeds", lake, run
        )

    report = hl7_files.build_message_report(lake)
    assert rows(
        report, "source_file", "message_no", "payload", "result_rows", "event_rows"
    ) == [
        ("feeds/a.hl7", 1, oru_message, 2, 0),
        ("feeds/a.hl7", 2, adt_message, 0, 1),
        ("feeds/b.hl7", 1, adt_message, 0, 1),
    ]
    assert rows(lake.read(SILVER, hl7_files.EVENTS_TABLE), "event_code") == [
        ("A01",),
        ("A01",),
    ]
    rejects = lake.read_runs(QUARANTINE, hl7_files.FILES_TABLE)
    reasons = [("feeds/a.hl7", "CORRUPT_RECORD")] * 2 + [
        ("feeds/none.HL7", "CORRUPT_FILE")
    ]
    assert rows(rejects, "object_key", "quarantine_reason") == reasons
    assert "900-11" not in str(rejects.collect())
