"""Check that Folder and ObjectTable sources read the same files identically. All test data is synthetic."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clinlake.queries import DEMO, Dataset
from clinlake.session import override_conf
from clinlake.sources import ccda, hl7, landing, records
from clinlake.sources.landing import Folder, ObjectTable
from clinlake.sources.notices import validate_notifications
from tests.comparing import assert_same_rows, get_query_plan, rows, read_table_rows


@pytest.fixture(scope="module")
def landed(awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing") / "drop zone+1"
    for file in read_table_rows(awkward_dir, "landing_files"):
        if file["file_text"] is not None:
            path = root / file["object_key"]
            path.parent.mkdir(parents=True)
            path.write_bytes(file["file_text"].encode())
            os.utime(
                path,
                (0, file["last_modified"].replace(tzinfo=dt.timezone.utc).timestamp()),
            )
    return str(root)


@pytest.fixture
def as_table(strained, awkward_dir):
    files_df = Dataset(strained, awkward_dir, DEMO).table("landing_files")
    return ObjectTable(files_df.filter(col("file_text").isNotNull()))


def expected_records_with_hidden_files(zone, entity):
    """Return the records expected from a Folder with the same files, with hidden files flagged as CORRUPT_FILE."""
    is_hidden = col("object_key").rlike("/[._]")
    hidden_df = zone.objects().filter(
        is_hidden
        & landing.matches_folder_and_extension([entity.folder], [entity.format])
    )
    corrupt_df = hidden_df.select(
        *zone.file_columns, lit("CORRUPT_FILE").alias("defect")
    )
    return (
        records.read_records(zone, entity)
        .filter(~is_hidden)
        .unionByName(corrupt_df, allowMissingColumns=True)
    )


@pytest.mark.parametrize("large_file_bytes", [600, 10**6])
@pytest.mark.parametrize("changes", [{}, {"bind_by": "position"}, {"format": "json"}])
def test_folder_records_match_object_table(
    strained, landed, as_table, contracts, changes, large_file_bytes
):
    entity = replace(contracts["lab_results"], **changes)
    expected = expected_records_with_hidden_files(as_table, entity).toArrow()
    with override_conf(strained, {"spark.sql.files.maxPartitionBytes": "512"}):
        assert_same_rows(
            records.read_records(Folder(strained, landed, large_file_bytes), entity),
            expected,
        )


@pytest.mark.parametrize("max_named_files", [1, 1_000])
def test_folder_reads_only_selected_files(
    strained, landed, as_table, contracts, monkeypatch, max_named_files
):
    monkeypatch.setattr(landing, "MAX_NAMED_FILES", max_named_files)
    entity = contracts["test_master"]
    is_selected = col("object_key").contains("3")
    zone = Folder(strained, landed, 600).only(as_table.objects().filter(is_selected))
    expected = (
        expected_records_with_hidden_files(as_table, entity)
        .filter(is_selected)
        .toArrow()
    )
    assert expected.num_rows > 0
    assert_same_rows(records.read_records(zone, entity), expected)


def test_folder_listing_includes_empty_files(strained, landed, as_table):
    listing = rows(Folder(strained, landed).objects(), "object_key", "size_bytes")
    assert listing == rows(as_table.objects(), "object_key", "size_bytes")
    assert min(size for _, size in listing) == 0


def test_reports_hidden_files(spark, tmp_path, contracts):
    names = ["test_master/.b.csv", "test_master/_a.csv", "test_master/june/_old/c.csv"]
    for name in [*names, "test_master/_SUCCESS"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("test_id\nT1")
    zone = Folder(spark, str(tmp_path))
    assert rows(
        records.read_records(zone, contracts["test_master"]), "object_key", "defect"
    ) == [(name, "CORRUPT_FILE") for name in names]
    assert rows(zone.objects(), "storage_error") == [("HIDDEN_NAME",)] * 4


@pytest.mark.parametrize("large_file_bytes", [1, 10**6])
@pytest.mark.parametrize(
    "header", ["test_id,quantity,note", "test_id,quantity,as_of_2025"]
)
def test_corrupt_record_detection_is_independent_of_file_size(
    spark, tmp_path, contracts, large_file_bytes, header
):
    (tmp_path / "test_master").mkdir()
    (tmp_path / "test_master/a.csv").write_bytes(
        f"\ufeff\r\n{header}\r\nT1,1\r,\n \n{header}\nT2,2,\r".encode()
    )
    parsed_df = records.read_records(
        Folder(spark, str(tmp_path), large_file_bytes), contracts["test_master"]
    )
    assert rows(parsed_df, "test_id", "defect", "corrupt_record") == [
        (None, "BAD_VALUE", "T1,1\r,"),
        (None, "BAD_VALUE", header),
        (None, "FIELD_COUNT", " "),
        ("T2", None, None),
    ]
    assert "Arrow" not in get_query_plan(parsed_df) and "Python" not in get_query_plan(
        parsed_df
    )


def test_listing_table_avoids_directory_scan(spark, as_table):
    assert_same_rows(
        Folder(spark, "/absent", listing=as_table.objects()).objects(),
        as_table.objects(),
    )


def test_missing_folder_returns_no_records(spark, tmp_path, contracts):
    assert records.read_records(
        Folder(spark, str(tmp_path)), contracts["test_master"]
    ).isEmpty()


def test_large_file_is_parsed_across_multiple_partitions(spark, contracts):
    text = "\n".join(
        ["quantity,test_id", *[f"{number},T{number}" for number in range(30_000)]]
    )
    schema = "object_key string, size_bytes long, last_modified timestamp_ntz, file_text string"
    zone = ObjectTable(
        spark.createDataFrame([("test_master/a.csv", len(text), None, text)], schema),
        1_000,
    )
    parsed = (
        records.read_records(zone, contracts["test_master"])
        .select("quantity", spark_partition_id())
        .collect()
    )
    assert sorted(quantity for quantity, _ in parsed) == list(range(30_000))
    assert len({partition_id for _, partition_id in parsed}) > 3


def test_corrupt_record_detection_is_independent_of_column_pruning(as_table, contracts):
    entity = contracts["test_master"]
    parsed_df = records.read_records(as_table, entity)
    valid_df = records.drop_corrupt_records(parsed_df)
    corrupt_df = records.find_corrupt_csv_records(as_table, [entity])
    assert valid_df.columns == ["object_key", "last_modified", *entity.columns]
    assert (
        len(valid_df.select("test_id").collect())
        == len(valid_df.collect())
        == parsed_df.count() - corrupt_df.count()
    )


def test_parquet_files_are_conformed_to_declared_schema(spark, tmp_path, contracts):
    spark.createDataFrame(
        [(2, "T1", "x")], "quantity int, test_id string, extra string"
    ).write.parquet(f"{tmp_path}/t")
    entity = replace(contracts["test_master"], format="parquet", folder="t")
    valid_df = records.drop_corrupt_records(
        records.read_records(Folder(spark, str(tmp_path)), entity)
    )
    assert rows(valid_df, *entity.columns) == [("T1", *[None] * 7, 2)]


def test_notifications_are_validated_against_file_metadata(spark, tmp_path):
    for name, size in {
        "empty.csv": 0,
        "short.csv": 31,
        "enough.HL7": 32,
        "a.csv.gz": 99,
    }.items():
        (tmp_path / name).write_text("x" * size)
    expected = {"enough.HL7": 200, "no.csv": 404, "": 400}
    expected |= dict.fromkeys(["empty.csv", "short.csv", "a.csv.gz", "x/.csv"], 422)
    events_df = spark.createDataFrame(
        list(enumerate(expected)), "event_id long, object_key string"
    )
    result_df = validate_notifications(
        events_df.withColumn("bucket_name", lit("")),
        Folder(spark, str(tmp_path)).objects(),
    )
    assert dict(rows(result_df, "object_key", "status_code")) == expected


def test_validation_reads_no_file_contents(spark, sample_dir):
    data = Dataset(spark, sample_dir, DEMO)
    assert "file_text" not in get_query_plan(
        validate_notifications(
            data.table("landing_events"), data.landing_zone().objects()
        )
    )


def feed(spark, id_column, payloads):
    payloads_df = spark.createDataFrame(
        list(enumerate(payloads)), f"{id_column} long, payload string"
    )
    return payloads_df.withColumn("received_ts", lit(None).cast("timestamp_ntz"))


def test_hl7_observation_is_linked_to_nearest_preceding_order(spark):
    message = "MSH|^~\\&|||||||ORU\rOBX|1||||a\nOBR|1|T1\r\nOBR|2|T2\rOBX|1||||b\rNTE|OBX|\rOBR|3\rPID|1||E1\rOBX|1||||c"
    messages_df = feed(spark, "message_id", [message, "MSH|^~|" + message, None])
    actual = rows(
        hl7.lab_results(messages_df), "obx_no", "test_id", "emp_id", "result_value"
    )
    assert actual == [(1, None, "E1", "a"), (2, "T2", "E1", "b"), (3, None, "E1", "c")]
    assert rows(hl7.get_malformed_messages(messages_df)) == [
        (1, None, "CORRUPT_RECORD"),
        (2, None, "CORRUPT_RECORD"),
    ]


def test_ccda_parser_rejects_malformed_xml_and_unsafe_entities(spark, tmp_path):
    def build_document(value, prolog=""):
        text = f"<v:value>{value}</v:value>"
        path = "component/structuredBody/component/section/entry/organizer/component/observation"
        for name in reversed(path.split("/")):
            text = f'<v:{name}><v:code code="30954-2"/>{text}</v:{name}>'
        return f'{prolog}<v:ClinicalDocument xmlns:v="urn:hl7-org:v3">{text}</v:ClinicalDocument>'

    (secret := tmp_path / "secret").write_text("hidden")
    nested_entities = "".join(
        f'<!ENTITY e{level + 1} "&e{level};&e{level};">' for level in range(40)
    )
    payloads = [
        build_document(
            "é", '\N{BYTE ORDER MARK}<?xml version="1.0" encoding="ISO-8859-1"?>'
        ),
        build_document(
            "&outside;", f'<!DOCTYPE d [<!ENTITY outside SYSTEM "{secret.as_uri()}">]>'
        ),
        build_document("&e40;", f'<!DOCTYPE d [<!ENTITY e0 "ha">{nested_entities}]>'),
        build_document("1") + "<!-- unclosed",
        build_document("a & b"),
        build_document("1") * 2,
        build_document("1") + " text",
        build_document("1", "<other/>"),
        build_document("1") + "<other/><!-- </v:ClinicalDocument> -->",
        build_document("1", ' <?xml version="1.0"?>'),
        build_document(
            "<![CDATA[a<b]]> c<!-- d -->e ", "<!-- c --><!DOCTYPE d><?style x?>"
        )
        + "\n<!-- c -->\n",
        "<ClinicalDocument/>",
    ]
    parsed_df = ccda.parse_documents(feed(spark, "document_id", payloads))
    assert rows(ccda.lab_results(parsed_df), "document_id", "result_value") == [
        (0, "é"),
        (10, "a<b ce"),
    ]
    assert rows(ccda.get_malformed_documents(parsed_df)) == [
        (i, None, "CORRUPT_RECORD") for i in range(1, 10)
    ]
    plan = get_query_plan(ccda.lab_results(parsed_df).dropna())
    assert plan.count("from_xml(") == 1 and "EvalPython" not in plan
