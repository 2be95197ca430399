import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from clinlake.llm import passage_dedup, queries
from clinlake.llm.passage_dedup import remove_duplicate_passages
from clinlake.sinks.scratch import materialize
from tests.comparing import sort_rows, rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "settings",
    [{}, {"min_words": 3, "run_words": None}],
    ids=["production", "longer_lines"],
)
def test_line_dedup_matches_brute_force(either_session, settings):
    rng = Random(0)
    line_pool = [
        *(generate_text(seed, rng.randint(1, 6)) for seed in range(40)),
        *["Grüße 😀 from all"] * 15,
        "",
        "  ",
    ]
    line_transforms = (
        str,
        str.lower,
        lambda line: line.replace(" ", " \t"),
        lambda line: f" {line}\r",
    )
    texts = [
        "\n".join(
            rng.choice(line_transforms)(line) for line in rng.choices(line_pool, k=6)
        )
        for _ in range(60)
    ]

    seen, expected = set(), []

    def keep_if_new(match):
        words = tuple(match[0].lower().split())
        is_duplicate = len(words) >= settings.get("min_words", 1) and words in seen
        seen.add(words)
        return "" if is_duplicate else match[0]

    for doc_id, text in enumerate(texts):
        cleaned = re.sub(r"\S[^\n]*\s*", keep_if_new, text)
        expected.append((doc_id, cleaned, len(text) - len(cleaned)))
    result = remove_duplicate_passages(
        create_documents_df(either_session, enumerate(texts)), **settings
    )
    assert rows(result, "doc_id", "text", "removed_chars") == expected


def test_query_removes_short_duplicate_lines(spark, tmp_path):
    texts = [
        "Home\nAll rights reserved.\nka lo",
        "mi ren\nhome\nAll rights reserved.",
        "Home\nka lo",
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.passage_dedup(spark, str(tmp_path))
    assert rows(result, "doc_id", "text") == [(0, texts[0]), (1, "mi ren\n"), (2, "")]


def test_paragraph_dedup_respects_custom_rank(spark):
    docs = create_documents_df(
        spark, [(1, "é own\n\na b\nc d\n\nend", "web"), (2, "A b c\nd\n\na b", "books")]
    )
    result = remove_duplicate_passages(
        docs, unit="paragraph", min_words=2, run_words=None, rank=col("source")
    )
    assert rows(result, "doc_id", "text", "removed_spans") == [
        (1, "é own\n\nend", [(7, 16, 2)]),
        (2, "A b c\nd\n\na b", []),
    ]


def test_detects_all_fifty_word_duplicates_within_lines(spark):
    passages = [generate_text(500 + i, 50) for i in range(100)]
    texts = [
        f"{generate_text(i, 30 + i % 9)} {passages[i % 100]} {generate_text(-i - 1_000, 30)}"
        for i in range(200)
    ]
    for doc_id, spans in rows(
        remove_duplicate_passages(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "removed_spans",
    ):
        assert len(spans) == doc_id // 100
        for start, end, first_doc_id in spans:
            assert (
                first_doc_id == doc_id - 100
                and texts[doc_id][start:end] in texts[first_doc_id]
            )


def test_removes_inline_duplicates_at_exact_passage_boundaries(either_session):
    texts, expected = [], []
    for length in range(24, 101):
        passage = generate_text(length, length)
        first_doc_id = len(texts)
        for doc_id in range(first_doc_id, first_doc_id + 3):
            prefix, suffix = (
                f"{generate_text(1_000 + doc_id, 30)} 😀{doc_id} ",
                f" #{doc_id} {generate_text(2_000 + doc_id, 30)}",
            )
            texts.append(prefix + passage + suffix)
            if length >= 25 and doc_id > first_doc_id:
                expected.append(
                    (
                        doc_id,
                        prefix + suffix,
                        [(len(prefix), len(prefix + passage), first_doc_id)],
                    )
                )
            else:
                expected.append((doc_id, texts[-1], []))
    result = remove_duplicate_passages(
        create_documents_df(either_session, enumerate(texts))
    )
    assert rows(result, "doc_id", "text", "removed_spans") == expected


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames that the operator materializes, keyed by label."""
    tables = {}

    def materialize_and_record(df, label, *options):
        tables[label] = materialize(df, label, *options)
        return tables[label]

    monkeypatch.setattr(passage_dedup, "materialize", materialize_and_record)
    return tables


def test_periodic_text_avoids_comparing_every_ngram(spark, stored):
    text = "buy now " * 2_500 + "end"
    prefix_length = len("buy now " * 12 + "buy")
    assert rows(
        remove_duplicate_passages(create_documents_df(spark, [(1, text)])),
        "removed_spans",
    ) == [([(prefix_length, len(text) - 4, 1)],)]
    assert stored["units"].count() < 50 and stored["runs"].count() < 100


def test_duplicate_passages_with_variants_avoid_comparing_every_ngram(spark, stored):
    words = [f"word{i}" for i in range(200)]
    passage = " ".join(words)
    variant = " ".join(word if i % 24 else "other" for i, word in enumerate(words))
    texts = [
        variant,
        " ".join(words[:25]),
        *(f"{passage} end{copy}" for copy in range(20)),
    ]
    result = rows(
        remove_duplicate_passages(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "removed_spans",
    )
    assert [spans for _, spans in result] == [
        [],
        [],
        [(0, len(texts[1]), 1)],
        *[[(0, len(passage), 1)]] * 19,
    ]
    assert stored["runs"].count() < 20 * len(words) / 3


def test_periodic_text_keeps_first_ngram(spark):
    [(text,)] = rows(
        remove_duplicate_passages(create_documents_df(spark, [(1, "buy " * 5_000)])),
        "text",
    )
    assert 25 <= len(text.split()) < 50


def test_query_removes_exactly_the_previously_seen_passages(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = rows(queries.passage_dedup(spark, sample_dir))
    seen = set()
    assert (
        len(result) == len(texts)
        and sum(removed_chars > 0 for *_, removed_chars in result) > 50
    )
    for doc_id, cleaned, spans, removed_chars in result:
        text, words = texts[doc_id], list(re.finditer(r"\S+", texts[doc_id]))
        duplicate_indices = set()
        expected_indices = set()
        first_occurrence_ends = {}
        for i in range(len(words) - 24):
            if (
                ngram_hash := hash(tuple(word[0].lower() for word in words[i : i + 25]))
            ) in seen:
                duplicate_indices.update(range(i, i + 25))
                expected_indices.update(
                    range(max(i, first_occurrence_ends.get(ngram_hash, 0)), i + 25)
                )
            else:
                first_occurrence_ends[ngram_hash] = i + 25
            seen.add(ngram_hash)
        i = 0
        for line in (tuple(line.lower().split()) for line in text.split("\n")):
            if line in seen:
                duplicate_indices.update(range(i, i + len(line)))
                expected_indices.update(range(i, i + len(line)))
            seen.add(line)
            i += len(line)
        for start, end, _ in reversed(spans):
            assert {
                i for i, word in enumerate(words) if start <= word.start() < end
            } <= duplicate_indices
            text = text[:start] + text[end:]
        assert (cleaned, removed_chars) == (text, len(texts[doc_id]) - len(text))
        removed_indices = {
            i
            for i, word in enumerate(words)
            if any(start <= word.start() < end for start, end, _ in spans)
        }
        assert removed_indices == expected_indices


def test_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("removed_chars", lit("mine"))
    result = remove_duplicate_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    expected = [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_ROWS[:-1]] + [
        (None, "", len(generate_text(907)))
    ]
    assert rows(result, "doc_id", "text", "removed_chars") == sort_rows(expected)


def test_empty_input(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).isEmpty()
