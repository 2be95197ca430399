"""An exact similarity self-join on strings with an edit distance of at most 1.

Two distinct strings are one edit apart if and only if deleting a character from one gives the other, or
deleting the same position from both makes them equal. Joining on these deletion variants finds every such
pair and, barring hash collisions, no others. This avoids an all-pairs comparison within each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from clinlake.operators.skew import with_group_totals
from clinlake.session import shuffle_partitions
from clinlake.sinks.scratch import materialize

# Rows with the same text are hashed into chunks of about this size, each with its own join key.
CHUNK_SIZE = 1_000


def find_pairs_within_one_edit(
    df: DataFrame,
    id_col: str,
    block_col: str,
    text_col: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return all row pairs ``id_a < id_b`` with the same blocking key and an edit ``distance`` of 0 or 1."""
    rows = materialize(
        df.select(id_col, block_col, text_col).toDF("id", "block", "text").dropna(),
        "texts",
    )
    # Match each distinct text only once per block, represented by its minimum row ID.
    grouped = with_group_totals(
        rows, ["block", "text"], text_id=F.min("id"), holders=count("*")
    )
    with_chunk_counts = materialize(
        grouped.withColumn("lots", ceil(col("holders") / chunk_size).cast("int")),
        "holders",
    )
    distinct_texts = with_chunk_counts.filter(col("id") == col("text_id"))

    exact_matches = distinct_texts.filter(col("holders") > 1).select(
        "text_id", "lots", "text_id", "lots", lit(0)
    )
    matches = _find_pairs_one_edit_apart(distinct_texts).union(exact_matches)
    for side in "ab":
        matches = matches.withColumn(
            f"lot_{side}", explode(sequence(lit(0), col(f"lots_{side}") - 1))
        )

    chunk_members = with_chunk_counts.select(
        "id", "text_id", pmod(F.hash("id"), col("lots"))
    )
    for side in "ab":
        join_keys = [f"text_id_{side}", f"lot_{side}"]
        # Set the partition count explicitly, because a tiny input can fan out to a large output.
        repartitioned = matches.repartition(
            shuffle_partitions(df.sparkSession), *join_keys
        )
        matches = repartitioned.join(
            chunk_members.toDF(f"id_{side}", *join_keys), join_keys
        )
    return matches.filter((col("distance") == 1) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "distance",
    )


def _find_pairs_one_edit_apart(distinct_texts: DataFrame) -> DataFrame:
    text, delete_pos = col("text"), col("cut")
    variant = concat(left(text, delete_pos - 1), substr(text, delete_pos + 1))
    # Position 0 deletes nothing, so it represents the original text.
    variants = distinct_texts.withColumn(
        "cut", explode(sequence(lit(0), length(text)))
    ).select(xxhash64("block", variant).alias("variant"), "cut", "text_id")
    a, b = variants.alias("a"), variants.alias("b")
    is_one_edit = (
        (col("a.cut") == col("b.cut")) | (col("a.cut") == 0) | (col("b.cut") == 0)
    )
    candidates = (
        a.join(b.hint("merge"), "variant")
        .filter((col("a.text_id") < col("b.text_id")) & is_one_edit)
        .select(
            col("a.text_id").alias("text_id_a"), col("b.text_id").alias("text_id_b")
        )
        .distinct()
    )
    for side in "ab":
        suffixed_cols = [
            col(column).alias(f"{column}_{side}")
            for column in ("text_id", "block", "text", "lots")
        ]
        candidates = candidates.join(
            distinct_texts.select(*suffixed_cols), f"text_id_{side}"
        )
    is_match = (col("block_a") == col("block_b")) & (
        levenshtein("text_a", "text_b", 1) == 1
    )
    return candidates.filter(is_match).select(
        "text_id_a", "lots_a", "text_id_b", "lots_b", lit(1).alias("distance")
    )
