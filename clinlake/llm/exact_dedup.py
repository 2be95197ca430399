"""Exact deduplication by a 128-bit content hash, verified by byte comparison. Uses built-in functions only.

Documents are first grouped by digest. Only those that share a digest then have their bytes compared, using a
partial aggregation that reduces each duplicate group to one row per task before the shuffle. On a hash collision,
the affected documents are regrouped by their content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    replace,
    struct,
    unhex,
    xxhash64,
)

from clinlake.llm.expressions import text_or_empty
from clinlake.llm.selection import ROW_KEY, row_key, split_documents
from clinlake.operators.dedup import top_n_per_key
from clinlake.operators.skew import lookup_join, salted_join
from clinlake.sinks.scratch import materialize

TextFunction = Callable[[Column], Column]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    for character in " \t\n\v\f\r":
        text = replace(text, lit(character))
    return text


def md5_digest(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction = lambda text: text,
    rank: Column | None = None,
    carry: Sequence[Column] = (),
    digest: TextFunction = md5_digest,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the named expressions in ``carry`` for each input row.

    Documents are duplicates if their texts are identical after ``normalise``. The document with the lowest ``rank``
    in each group is kept. On a tie, or if no rank is given, the one with the smallest id is kept.

    Null and empty texts form one group. Null ids sort last. Identical rows each count towards ``group_size`` and
    get the same result.
    """
    content = normalise(text_or_empty()).cast("binary")
    rank = lit(0) if rank is None else rank
    sort_key = struct(
        rank.alias("rank"), col("doc_id").isNull().alias("unnamed"), "doc_id"
    ).alias("order")
    group_aggs = [F.min("order").alias("best"), count("*").alias("group_size")]
    normalised = docs.select(
        sort_key,
        struct(col("doc_id"), *carry).alias("carried"),
        content.alias("content"),
    )
    normalised = normalised.withColumn("digest", digest(col("content")))

    hashed = materialize(normalised.drop("content"), "digests")
    duplicate_groups = materialize(
        hashed.groupBy("digest").agg(*group_aggs).filter("group_size > 1"),
        "copy-groups",
    )
    grouped = lookup_join(hashed, duplicate_groups, ["digest"])

    join_key = struct(col("doc_id")).alias("name")
    candidate_keys = (
        grouped.filter(col("group_size").isNotNull())
        .select("order.doc_id")
        .select(join_key)
    )
    candidates = lookup_join(
        docs.select(join_key, "text"),
        materialize(candidate_keys, "suspects"),
        ["name"],
        "left_semi",
    )
    contents = candidates.select(content.alias("content")).select(
        digest(col("content")).alias("digest"), "content"
    )
    collisions = materialize(
        contents.distinct().groupBy("digest").count().filter("count > 1"), "collisions"
    )
    if not collisions.isEmpty():
        colliding = materialize(
            lookup_join(normalised, collisions, ["digest"], "left_semi"), "colliding"
        )
        regrouped = salted_join(
            colliding, colliding.groupBy("content").agg(*group_aggs), ["content"]
        ).drop("content")
        grouped = lookup_join(grouped, collisions, ["digest"], "left_anti").unionByName(
            regrouped
        )

    keep_id = coalesce("best", "order")["doc_id"]
    return grouped.select(
        "order.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("best", "order") == col("order")).alias("kept"),
        *[
            col("carried")[field].alias(field)
            for field in hashed.schema["carried"].dataType.names[1:]
        ],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction = lambda text: text,
    rank: Column | None = None,
    digest: TextFunction = md5_digest,
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_exact_duplicates`` group. Identical rows are deduplicated too.

    Documents with a unique digest pass through unchanged. The rest are ranked within each digest and content group,
    so a single lookup of the texts both rules out hash collisions and drops the duplicates.
    """
    content = normalise(text_or_empty()).cast("binary")
    hashed = materialize(
        docs.select(row_key(), digest(content).alias("digest")), "digests"
    )
    shared_digests = materialize(
        hashed.groupBy("digest").count().filter("count > 1").drop("count"),
        "shared-digests",
    )
    candidates, unique_docs = split_documents(
        docs, row_key(), lookup_join(hashed, shared_digests, ["digest"], "left_semi")
    )

    # Hashes of the text and of the whole row are the final tiebreakers for different rows that share an id.
    row = struct("*")
    tiebreakers = [col("doc_id").isNull(), row_key(), xxhash64(row.cast("string"))]
    sort_key = struct(lit(0) if rank is None else rank, *tiebreakers)
    keyed_candidates = candidates.select(
        content.alias("content"), sort_key.alias("order"), row.alias("row")
    )
    keyed_candidates = keyed_candidates.withColumn("digest", digest(col("content")))
    return unique_docs.union(
        top_n_per_key(
            keyed_candidates, ["digest", "content"], ["order"], 1, "place"
        ).select("row.*")
    )
