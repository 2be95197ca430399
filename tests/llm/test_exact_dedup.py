import re

import pytest
from pyspark.sql.functions import length

from clinlake.llm import queries
from clinlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_digest,
    remove_whitespace,
)
from clinlake.queries.plain_sql import load_sql
from clinlake.sinks.scratch import materialize
from tests.comparing import assert_same_rows, connect_duckdb, get_query_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(load_sql("exact_dedup", queries.SQL_FOLDER))
        .to_arrow_table()
    )
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "digest",
    [md5_digest, lambda content: length(content) % 2],
    ids=["sound", "colliding"],
)
def test_keeps_longest_text_then_lowest_id_despite_hash_collisions(
    either_session, digest
):
    texts = [
        "ab",
        "a b",
        "a\tb",
        "ba",
        "a\xa0b",
        None,
        "",
        " \n",
        "AB",
        *["crowd"] * 30,
    ]
    docs = create_documents_df(either_session, enumerate(texts))
    options = {
        "normalise": remove_whitespace,
        "rank": queries.longest_first(),
        "digest": digest,
    }
    result = find_exact_duplicates(docs, **options)
    expected_groups = (
        [(1, 3)] * 3 + [(3, 1), (4, 1)] + [(7, 3)] * 3 + [(8, 1)] + [(9, 30)] * 30
    )
    assert rows(result) == [
        (doc_id, canonical_id, size, doc_id == canonical_id)
        for doc_id, (canonical_id, size) in enumerate(expected_groups)
    ]
    assert rows(drop_exact_duplicates(docs, **options), "doc_id") == sorted(
        {(canonical_id,) for canonical_id, _ in expected_groups}
    )


def test_dedup_scans_text_column_once_without_broadcast(strained):
    docs = materialize(
        create_documents_df(
            strained, [(doc_id, generate_text(doc_id % 40)) for doc_id in range(50)]
        ),
        "documents",
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert len(deduplicated_df.collect()) == 40
    final_plan = get_query_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    scan_ids = re.findall(r"Scan parquet +\((\d+)\)", final_plan)
    assert (
        sum(
            bool(
                re.search(
                    rf"\({scan_id}\) Scan parquet *\nOutput.*text#",
                    get_query_plan(deduplicated_df),
                )
            )
            for scan_id in scan_ids
        )
        == 1
    )


def test_finds_duplicates_in_edge_case_rows(spark):
    result = rows(
        find_exact_duplicates(
            with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [row for row in result if row[2] > 1] == [
        (None, 907, 3, False),
        (900, 900, 2, True),
        (901, 900, 2, False),
        (907, 907, 3, True),
        (907, 907, 3, True),
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(either_session):
    docs = with_conflicting_columns(
        create_documents_df(
            either_session, [*EDGE_CASE_ROWS, (908, generate_text(908) + " ", "c")]
        )
    )
    deduplicated_df = drop_exact_duplicates(docs, normalise=remove_whitespace)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        900,
        903,
        904,
        905,
        906,
        907,
        908,
        908,
    ]


def test_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
