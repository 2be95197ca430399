"""Tests for the array and text helpers against pure Python reference implementations."""

import operator
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from clinlake.llm.batches import word_count
from clinlake.llm.expressions import group_overlapping_spans, replace_spans, prefix_scan
from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.mark.parametrize(
    "combine, plain", [(operator.add, operator.add), (greatest, max)]
)
def test_prefix_scan_matches_accumulate_at_block_boundaries(spark, combine, plain):
    arrays = [
        [index * 7 % 11 for index in range(size)]
        for size in (0, 1, 2, 3, 4, 8, 9, 10, 99, 100, 101)
    ]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    for numbers, result in df.select(
        "numbers", prefix_scan(col("numbers"), combine)
    ).collect():
        assert result == list(accumulate(numbers, plain))


def spans(*pairs):
    return F.array(
        *[
            struct(lit(start).alias("start"), lit(end).alias("end"))
            for start, end in pairs
        ]
    )


def test_groups_nested_spans_with_enclosing_span(spark):
    input_spans = spans((12, 14), (0, 10), (1, 2), (8, 12), (20, 21))
    default_groups, groups_with_gap = (
        spark.range(1)
        .select(
            group_overlapping_spans(input_spans),
            group_overlapping_spans(input_spans, gap=1),
        )
        .first()
    )
    assert default_groups == [[(0, 10), (1, 2), (8, 12)], [(12, 14)], [(20, 21)]]
    assert list(map(len, groups_with_gap)) == [4, 1]


def test_replace_spans_uses_code_point_offsets(spark):
    replaced = replace_spans(
        lit("\ufeff😀ab\ufeffé-z"), spans((2, 4), (6, 7)), lambda _: lit("#")
    )
    assert spark.range(1).select(replaced).first()[0] == "\ufeff😀#\ufeffé#z"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    expected = sort_rows(
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        rows(
            create_documents_df(spark, EDGE_CASE_ROWS).select(
                "doc_id", word_count(col("text"))
            )
        )
        == expected
    )
