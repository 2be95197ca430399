import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clinlake.llm.fingerprints import (
    BottomKSketcher,
    sketch_to_hex,
    merge_fingerprints,
    with_fingerprints,
)
from tests.comparing import get_query_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = text.lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_sketch_estimates(spark, sketcher, left, right):
    pair_df = spark.createDataFrame([(left, right)], "left string, right string")
    pair_df = pair_df.select(
        *[sketcher.sketch(col(name)).alias(name) for name in pair_df.columns]
    )
    similarity_cols = [
        metric(pair_df.left, pair_df.right)
        for metric in (sketcher.resemblance, sketcher.containment)
    ]
    return tuple(
        pair_df.select(
            *similarity_cols, sketcher.distinct_shingles(pair_df.left)
        ).first()
    )


@pytest.mark.parametrize(
    "words, tolerance", [(100, 1e-12), (6_000, 0.15)], ids=["exact", "estimated"]
)
def test_estimates_match_exact_shingle_metrics(spark, words, tolerance):
    left = f"{generate_text(1, 2 * words)} {generate_text(2, words)}"
    right = f"{generate_text(3, 2 * words)} {generate_text(1, 2 * words)}"
    left_set = shingles(left)
    right_set = shingles(right)
    expected = (
        len(left_set & right_set) / len(left_set | right_set),
        len(left_set & right_set) / len(left_set),
        len(left_set),
    )
    assert compute_sketch_estimates(
        spark, BottomKSketcher(k=512), left, right
    ) == pytest.approx(expected, rel=tolerance)


@pytest.mark.parametrize(
    "left, right, expected",
    [
        (None, " \n", (1, 1, 0)),
        ("", "some words", (0, 1, 0)),
        ("some words", "", (0, 0, 1)),
        ("Some\t\twords", "some words", (1, 1, 1)),
        ("words some", "some words", (0, 0, 1)),
        ("la " * 500, "la la la la la", (1, 1, 1)),
    ],
)
def test_short_and_empty_texts(spark, left, right, expected):
    assert compute_sketch_estimates(spark, BottomKSketcher(), left, right) == expected


def test_merged_partial_sketches_match_full_text_sketch(spark):
    words = generate_text(4, 2_000).split()
    pages = [
        (start, " ".join(words[start : start + 104]), "book")
        for start in range(0, len(words), 100)
    ]
    page_sketches_df = with_fingerprints(
        create_documents_df(spark, [*pages, *pages, (1, None, None)])
    )
    [(full_sketch,)] = rows(
        with_fingerprints(create_documents_df(spark, [(0, " ".join(words))])), "sketch"
    )
    assert rows(
        merge_fingerprints(page_sketches_df, ["source"]), "source", "sketch"
    ) == [(None, []), ("book", full_sketch)]
    half_sketches = [
        BottomKSketcher().sketch(lit(" ".join(half)))
        for half in (words[:1004], words[1000:])
    ]
    assert (
        spark.range(1).select(BottomKSketcher().merge(*half_sketches)).first()[0]
        == full_sketch
    )


def test_sketches_edge_case_rows_without_python_udfs_or_shuffle(spark):
    sketches_df = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    sketch_sizes = [
        length // 16
        for _, length in rows(
            sketches_df.select("doc_id", F.length(sketch_to_hex(sketches_df.sketch)))
        )
    ]
    assert sketch_sizes == [64, 64, 0, 0, 0, 1, 1, 64, 1, 64, 64, 64, 64]
    assert_no_python_udfs(get_query_plan(sketches_df))
    assert "hashpartitioning" not in get_query_plan(sketches_df)


def test_empty_input(spark):
    assert merge_fingerprints(
        with_fingerprints(create_documents_df(spark, [])), ["source"]
    ).isEmpty()
