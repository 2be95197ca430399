"""Join selection decisions computed on narrow tables back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from clinlake.llm.expressions import text_or_empty
from clinlake.operators.skew import lookup_join
from clinlake.sinks.scratch import materialize

ROW_KEY = "row_key"


def row_key(*columns: str) -> Column:
    """Build a join key from the id and a hash of the text and ``columns``, so it tolerates null or duplicate ids."""
    content_hash = xxhash64(text_or_empty(), *columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias(ROW_KEY)


def split_documents(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` is in ``selected_keys`` and the rest, preserving all columns.

    If the key set is too large to broadcast, a job that uses both outputs shuffles the text only once.
    """
    lookup = materialize(
        selected_keys.select(ROW_KEY, lit(True).alias("chosen")).distinct(),
        "chosen-documents",
    )
    joined = lookup_join(docs.select(key, struct("*").alias("row")), lookup, [ROW_KEY])
    is_selected = col("chosen").isNotNull()
    return joined.filter(is_selected).select("row.*"), joined.filter(
        ~is_selected
    ).select("row.*")


def replicate_documents(
    docs: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Replicate each document by its copy count, preserving all columns.

    ``decisions`` has one row per row of ``docs``, identified by ``key``, and ``copies`` is an aggregate expression
    giving the count per key. Rows that share a key are deduplicated to the one that sorts first as a string. The
    lookup table holds only documents that change, so the text is shuffled only if it is too large to broadcast.
    """
    copy_counts = decisions.groupBy(ROW_KEY).agg(
        (count("*") > 1).alias("repeated"), copies.cast("int").alias("copies")
    )
    changes = materialize(
        copy_counts.filter(col("repeated") | (col("copies") != 1)), "changed-documents"
    )
    joined = lookup_join(docs.select(key, struct("*").alias("row")), changes, [ROW_KEY])
    unique_docs = joined.filter(~col("repeated").eqNullSafe(True)).select(
        "row", "copies"
    )
    if not changes.filter("repeated").isEmpty():
        canonical_row = min_by("row", col("row").cast("string")).alias("row")
        unique_docs = unique_docs.unionByName(
            joined.filter("repeated")
            .groupBy(ROW_KEY, "copies")
            .agg(canonical_row)
            .drop(ROW_KEY)
        )
    exploded_copies = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    return unique_docs.select("row", exploded_copies).select("row.*")
