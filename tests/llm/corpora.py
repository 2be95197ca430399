"""Synthetic text generation, document DataFrame builders and edge-case rows for tests."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu sa vel no pri da é ßo".split()
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key content digest order name copies repeated size chance node score predicted label counts lot bytes "
    "spans units first start end sketch fingerprint length copy shard kept count capture payload checksum original"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate a deterministic single-line text of sentences built from random syllables."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


LONG_TEXT = "\n".join(generate_text(1_000_000 + line, 40) for line in range(4_000))
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\v\f", "b"),
    (903, "one", ""),
    (904, "\ufeff😀 İ\xa0ẞ \x00 \x1c ünï code", "é"),
    (905, LONG_TEXT, "a"),
    (906, "x" * 200_000, "b"),
    (907, generate_text(907), "a"),
    (907, generate_text(907), "a"),
    (908, generate_text(908), "b"),
    (908, generate_text(909), "b"),
    (None, generate_text(910), None),
    (None, generate_text(907), "a"),
]


def create_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` tuples. Omitted trailing values become null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).withColumn("dotted.name", lit(1))


def flatten_sequences(sequences) -> list[Row]:
    """Flatten packed sequence rows into one row per document chunk."""
    chunk_row = Row("sequence_id", "capacity", "doc_id", "offset", "start", "tokens")
    return [
        chunk_row(row.sequence_id, row.capacity, *values)
        for row in sequences
        for values in zip(
            row.doc_ids, row.offsets, row.starts, row.lengths, strict=True
        )
    ]


def assert_no_python_udfs(plan: str) -> None:
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "PythonUDF")
    )
