import datetime as dt
import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from clinlake.llm import queries
from clinlake.llm.capture_index import (
    build_index,
    get_capture_history,
    merge_runs,
    url_key,
)
from clinlake.llm.warc import read_archives, restore_payloads, write_archives
from tests.comparing import sort_rows, rows, read_table_rows
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# The payload of page 8 is crafted to look like a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "é" * 500),
    (2, "http://example.org/b", "é" * 500),
    (3, "http://example.org/c", "x" * 999),
    (4, "http://example.org/c", "x" * 999),
    (5, None, None),
    (6, "http://example.org/ä b\r\nWARC-Type: revisit", ""),
    (7, "", LONG_TEXT),
    (7, "", LONG_TEXT),
    (8, "http://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (None, "http://example.org/e", "é" * 500),
    *[(page, "http://example.org/hot", "h" * 2_000) for page in range(100, 140)],
]
REVISITS = {1: 2, None: 2} | dict.fromkeys(range(100, 139), 139)


def build_expected_record(page_id, html, refers_to):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(runs):
    rng = Random(runs)
    sorted_runs = [
        sorted(rng.choices(range(50), k=rng.randrange(12))) for _ in range(runs)
    ]
    assert list(merge_runs(sorted_runs)) == sorted(
        item for run in sorted_runs for item in run
    )


def test_merge_breaks_ties_by_run_order():
    assert [type(item) for item in merge_runs([[1.0], [], [1], [True]])] == [
        float,
        int,
        bool,
    ]


def test_query_indexes_all_pages_in_url_order(spark, sample_dir):
    index = queries.warc_round_trip(spark, sample_dir)
    expected = [
        build_expected_record(page["page_id"], page["html"], None)
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert rows(index, *index.columns[:5]) == sort_rows(expected)
    assert [
        rank for *_, rank in rows(index, "url_key", "page_id", "capture_rank")
    ] == list(range(len(expected)))


def test_edge_case_pages_round_trip(either_session, tmp_path):
    pages = with_conflicting_columns(
        either_session.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    )
    records = read_archives(
        write_archives(pages, f"file:{tmp_path}/new folder", archive_bytes=2_000)
    )
    expected = sort_rows(
        build_expected_record(page_id, html, REVISITS.get(page_id))
        for page_id, _, html in EDGE_CASE_PAGES
    )
    assert (
        rows(
            records,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
    payloads = sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert rows(restore_payloads(records), "page_id", "payload") == payloads
    assert rows(build_index(with_conflicting_columns(records)), "capture_rank") == [
        (n,) for n in range(len(EDGE_CASE_PAGES))
    ]


def test_offset_and_length_locate_complete_record(spark, tmp_path):
    records = read_archives(
        write_archives(
            spark.createDataFrame(EDGE_CASE_PAGES[:2], PAGES_SCHEMA), str(tmp_path)
        )
    )
    revisit, response = (
        gzip.decompress(Path(path).read_bytes()[offset : offset + length]).decode()
        for _, path, offset, length in rows(
            records, "page_id", "path", "offset", "length"
        )
    )
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith("é" * 500 + "\r\n\r\n")
    record_id = response.split("WARC-Record-ID: ")[1].split()[0]
    assert f"WARC-Refers-To: {record_id}\r\n" in revisit and "é" not in revisit


def test_truncated_archive_raises(spark, tmp_path):
    archives = write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(tmp_path)
    )
    path = Path(archives.first().path)
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(archives).collect()


def test_capture_history_is_ordered_across_runs_and_shards(spark, tmp_path):
    rng, start = Random(0), dt.datetime(2024, 3, 9)
    urls = [
        "http://hot.example/",
        "https://WWW.hot.example:443#top",
        *[f"http://s{n}.example/p" for n in range(4)],
    ]
    captures = [
        (
            page,
            rng.choice(urls),
            "",
            start + dt.timedelta(milliseconds=500 * rng.randrange(200)),
        )
        for page in range(-300, 300)
    ]
    pages = spark.createDataFrame(captures, f"{PAGES_SCHEMA}, time timestamp_ntz")
    index = build_index(
        read_archives(write_archives(pages, str(tmp_path), captured_at=pages.time)),
        shard_captures=40,
    )
    assert [
        rank
        for *_, rank in rows(index, "url_key", "captured_at", "page_id", "capture_rank")
    ] == list(range(600))
    history = (
        get_capture_history(index, "HOT.example")
        .select("captured_at", "page_id")
        .collect()
    )
    assert history == sorted(
        (time, page) for page, url, _, time in captures if url in urls[:2]
    )


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://jo@www.Blog.Example.org:443/A?y=2&x=1#top",
            "org,example,blog)/a?x=1&y=2",
        ),
        ("http://example.org:8080", "org,example):8080"),
        ("example.org?", "org,example)/"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalization(spark, url, key):
    assert spark.range(1).select(url_key(lit(url))).first()[0] == key


def test_handles_empty_input(spark, tmp_path):
    assert build_index(
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        )
    ).isEmpty()
