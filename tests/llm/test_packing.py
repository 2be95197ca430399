import base64
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from clinlake.llm import queries
from clinlake.llm.packing import best_fit, build_sequences, pack, training_costs
from clinlake.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from tests.comparing import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    flatten_sequences,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [*encoding.encode_ordinary(text), len(ranks)] if text else []


def validate_and_get_fill_rate(placements, costs):
    """Assert that sequences have no gaps or overlaps and use the smallest capacity that fits; return the fill rate."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id, row.capacity].append((row.offset, row.tokens))
    sequences.pop((None, None), None)
    for (_, capacity), chunks in sequences.items():
        used_tokens = 0
        for offset, num_tokens in sorted(chunks):
            assert offset == used_tokens
            used_tokens += num_tokens
        assert capacity == min(length for length in costs if length >= used_tokens)
    return sum(row.tokens for row in placements) / sum(
        capacity for _, capacity in sequences
    )


def test_best_fit_matches_hand_computed_example():
    # Length 10 has the lowest cost per token. The 14-token chunk needs length 20, leaving an exact fit for 6 tokens.
    costs = {5: 6, 10: 10, 20: 24}
    placements = best_fit([14, 7, 6, 6, 4, 3, 2], costs)
    assert placements == [
        (0, 20, 0),
        (1, 10, 0),
        (0, 20, 14),
        (2, 10, 0),
        (2, 10, 6),
        (1, 10, 7),
        (3, 5, 0),
    ]


def test_best_fit_downsizes_underfilled_sequences():
    assert best_fit([6, 6], {6: 8, 10: 10}) == [(0, 6, 0), (1, 6, 0)]


def test_best_fit_selects_smallest_sufficient_remaining_capacity():
    rng = Random(0)
    sizes = sorted((rng.randint(1, 64) for _ in range(500)), reverse=True)
    remaining_capacity = defaultdict(lambda: 64)
    for size, placement in zip(sizes, best_fit(sizes, {64: 1})):
        best_capacity = min(
            [capacity for capacity in remaining_capacity.values() if capacity >= size],
            default=64,
        )
        assert remaining_capacity[placement.sequence] == best_capacity
        remaining_capacity[placement.sequence] -= size


def test_query_packs_all_tokens_with_high_fill_rate(spark, sample_dir, encode):
    placements = flatten_sequences(
        queries.best_fit_packing(spark, sample_dir).collect()
    )
    token_counts = Counter()
    for row in sorted(placements, key=lambda row: row.start):
        assert row.start == token_counts[row.doc_id] and row.start % 8192 == 0
        token_counts[row.doc_id] += row.tokens
    assert token_counts == {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    assert validate_and_get_fill_rate(placements, queries.SEQUENCE_COSTS) > 0.99
    assert len({row.capacity for row in placements}) >= 3


def test_query_returns_padded_sequences_with_all_tokens(spark, tmp_path, encode):
    texts = {1: generate_text(1), 2: generate_text(2, 9_000), 3: "one", 4: ""}
    input_rows = [*texts.items(), (1, texts[1])]
    create_documents_df(spark, input_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens = {doc_id: encode(text) for doc_id, text in texts.items()}
    position_counts = Counter()
    for sequence in queries.best_fit_packing(spark, str(tmp_path)).collect():
        expected = []
        for chunk in flatten_sequences([sequence]):
            assert chunk.offset == len(expected)
            expected += tokens[chunk.doc_id][chunk.start : chunk.start + chunk.tokens]
            position_counts.update(
                (chunk.doc_id, chunk.start + i) for i in range(chunk.tokens)
            )
        assert sequence.input_ids == expected + tokens[3][-1:] * (
            sequence.capacity - len(expected)
        )
    assert position_counts == Counter(
        (doc_id, i) for doc_id, _ in input_rows for i in range(len(tokens[doc_id]))
    )


def test_packing_spreads_duplicates_across_shards_and_is_partition_invariant(spark):
    docs = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 5, id) AS doc_id", "'' AS text"
    )
    costs = {64: 70, 128: 128}
    baseline_df, repartitioned_df = (
        pack(docs.repartition(n), col("doc_id") % 150, costs, 300).drop("row_key")
        for n in (1, 5)
    )
    assert_same_rows(baseline_df, repartitioned_df)
    assert validate_and_get_fill_rate(baseline_df.collect(), costs) > 0.95
    assert rows(baseline_df.filter("doc_id = 5"), "copy") == [
        (copy,) for copy in range(1, 1_002)
    ]
    assert (
        max(
            Counter(
                row.sequence_id >> 32
                for row in baseline_df.filter("tokens > 0").collect()
            ).values()
        )
        < 400
    )


def test_chunked_encoding_matches_full_text_encoding(spark, encode):
    texts = [
        None,
        "",
        " ",
        "it's  two\n\n spaces \n",
        "a\xa0 b \x1c c \td",
        "<|endoftext|> 😀 12,5",
    ]
    texts += ["".join(texts[1:]) * 3_000, LONG_TEXT]
    encoded_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", Tokenizer().ids(col("text"))
    )
    assert rows(encoded_df) == [
        (doc_id, encode(text)) for doc_id, text in enumerate(texts)
    ]


def test_edge_case_rows_round_trip_through_packing(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    tokenizer = Tokenizer()
    costs = training_costs([64, 4096])
    placements_df = pack(docs, tokenizer.count(docs.text), costs)
    token_ids = tokenizer.ids(docs.text)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(
            docs, placements_df, token_ids, padding_id=-1
        ).collect()
    }
    assert all(len(row.input_ids) == row.capacity for row in sequences.values())

    unpacked = defaultdict(list)
    for row in placements_df.orderBy("start").collect():
        chunk_tokens = (
            sequences[row.sequence_id].input_ids[row.offset : row.offset + row.tokens]
            if row.tokens
            else []
        )
        unpacked[row.row_key, row.copy] += chunk_tokens
    assert sorted(unpacked.values()) == sorted(
        tokens for (tokens,) in docs.select(token_ids).collect()
    )
    assert rows(placements_df.filter("sequence_id IS NULL"), "doc_id", "tokens") == [
        (900, 0),
        (901, 0),
    ]


def test_every_text_is_tokenised_once(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    class CountingTokenizer(Tokenizer):
        def _encode(self, text):
            calls.add(1)
            return super()._encode(text)

    monkeypatch.setattr(queries, "Tokenizer", CountingTokenizer)
    queries.pack_documents(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id)) for doc_id in range(5)]
        )
    ).collect()
    assert calls.value == 5


@pytest.mark.parametrize(
    "ids", [[0, 65_535, 7], [65_536, -1, 2**31 - 1]], ids=["narrow", "wide"]
)
def test_preserves_16_and_32_bit_token_ids_across_duplicate_rows(strained, ids):
    docs = create_documents_df(
        strained, [(1, "same")] * 40 + [(2, "other"), (None, "other")]
    )
    sequences_df = build_sequences(
        docs, pack(docs, lit(3), {2: 1}), lit(ids), padding_id=9
    )
    assert Counter(tuple(row.input_ids) for row in sequences_df.collect()) == {
        tuple(ids[:2]): 42,
        (ids[2], ids[2]): 21,
    }


def test_empty_input(spark):
    assert queries.pack_documents(create_documents_df(spark, [])).isEmpty()
