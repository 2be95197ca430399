"""Document fingerprints: bottom-k sketches of word shingles. Uses built-in functions only.

A sketch is the ascending array of the ``k`` smallest distinct 64-bit hashes of a text's shingles, which is a
uniform sample of them. Merging sketches gives the sketch of the union of their sets. Estimates are exact while the
sets have fewer than ``k`` shingles; beyond that their error scales as 1 / sqrt(k). See Broder, "On the resemblance
and containment of documents" (1997), and Beyer et al., "On synopses for distinct-value estimation" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clinlake.llm.expressions import WHITESPACE, let, text_or_empty

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares bottom-k sketches. Only sketches built with the same settings are comparable."""

    k: int = 64
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text after normalising case and whitespace.

        A text shorter than ``shingle_words`` counts as one shingle. A null, empty or blank text gives an empty sketch.
        """
        width = self.shingle_words

        def hash_shingles(word_hashes: Column) -> Column:
            starts = sequence(lit(0), size(word_hashes) - width)
            return (
                when(
                    size(word_hashes) >= width,
                    transform(
                        starts, lambda start: _hash_shingle(word_hashes, start, width)
                    ),
                )
                .when(size(word_hashes) > 0, array(xxhash64(word_hashes)))
                .otherwise(array())
            )

        words = array_remove(split(lower(coalesce(text, lit(""))), WHITESPACE), "")
        return self._smallest(
            let(transform(words, lambda word: xxhash64(word)), hash_shingles)
        )

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union of the shingle sets."""
        return self._smallest(concat(*sketches))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of the two shingle sets. Two empty sketches give 1."""
        intersection = array_intersect(left, right)
        both_exact = (size(left) < self.k) & (size(right) < self.k)
        sample = when(both_exact, array_union(left, right)).otherwise(
            self.merge(left, right)
        )
        return let(
            sample, lambda union: _overlap_ratio(union, intersection, if_empty=lit(1.0))
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles that occur in ``reference``. An empty ``query`` gives 1.

        The result is null if ``reference`` is so much larger that its sketch's range covers none of ``query``'s hashes.
        """
        hash_threshold = coalesce(get(reference, self.k - 1), lit(_MAX_HASH))
        sample = F.filter(query, lambda value: value <= hash_threshold)
        return let(
            sample,
            lambda hashes: _overlap_ratio(
                hashes, reference, if_empty=when(size(query) == 0, 1.0)
            ),
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range that the sketch covers."""
        range_fraction = get(sketch, self.k - 1).cast("double") / 2.0**64 + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), range_fraction), size(sketch).cast("double")
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)


def _hash_shingle(word_hashes: Column, start: Column, width: int) -> Column:
    return xxhash64(*[word_hashes[start + offset] for offset in range(width)])


def _overlap_ratio(sample: Column, reference: Column, if_empty: Column) -> Column:
    return coalesce(
        try_divide(size(array_intersect(sample, reference)), size(sample)), if_empty
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def with_fingerprints(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add ``sketch`` and ``distinct_shingles`` to every row, without a shuffle. Ids and duplicate rows have no effect."""
    sketched = docs.withColumn("sketch", sketcher.sketch(text_or_empty()))
    return sketched.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(col("sketch"))
    )


def merge_fingerprints(
    sketched: DataFrame,
    keys: Sequence[str],
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Merge sketches by ``keys``, for example per book or per source, returning ``keys, sketch, distinct_shingles``.

    Null is a valid key, and a null sketch is treated as empty. Each task emits at most ``k`` hashes per group, so
    groups can be of any size.
    """
    hashes = sketched.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    hash_rank = row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", hash_rank).filter(col("place") <= sketcher.k)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select(
        "key.*",
        "sketch",
        sketcher.distinct_shingles(col("sketch")).alias("distinct_shingles"),
    )
