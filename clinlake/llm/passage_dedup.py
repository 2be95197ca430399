"""Substring deduplication by hashing lines or paragraphs.

Each unit is normalised and hashed to a 128-bit digest. Digests are grouped over the whole corpus; the first
occurrence is kept, and all others are removed from their documents. Removed spans use offsets in the original text.

To catch passages embedded in the middle of a line, every word n-gram of a fixed length is also a unit. To avoid one
row per word, consecutive n-grams that share an anchor are merged into one anchored span. The anchor is a few words
selected by the n-gram's content, as in winnowing (Schleimer, Wilkerson and Aiken, 2003), so duplicate n-grams always
have the same anchor. If all spans of an anchor have the same content, they are deduplicated as whole spans. If they
differ, as at the ends of a shared passage, the first occurrence of each variant is compared n-gram by n-gram, and its
duplicates are removed whole. The result is equivalent to comparing all n-grams, and only digests and offsets are grouped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from clinlake.llm.batches import flatten_to_bytes, map_text_chunks, find_word_bounds
from clinlake.llm.expressions import merge_spans, replace_spans, with_slicer
from clinlake.llm.selection import ROW_KEY, row_key
from clinlake.operators.sieve import BloomFilter
from clinlake.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    salted_join,
    with_group_totals,
)
from clinlake.sinks.scratch import materialize

SPANS_TYPE = "array<struct<start: int, end: int, first_doc_id: bigint>>"

_LINE_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}
_UNIT_FIELDS = ["high", "low", "wording", "start", "end"]
_UNITS_TYPE = (
    "array<struct<high: bigint, low: bigint, wording: bigint, start: int, end: int>>"
)
_DIGEST_COLUMNS = ["high", "low"]
_LOCATION_COLUMNS = ["doc_id", "content", "start", "end"]
# Sentinel ``wording`` values for spans in periodic text: compare n-gram by n-gram, or treat as a duplicate.
_OVERLAPPING, _ECHO = 0, 1
_MIN_HOT_UNITS = 1000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_passages(
    docs: DataFrame,
    *,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 1,
    run_words: int | None = 25,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``removed_spans`` and ``removed_chars`` to every row.

    Lines, or paragraphs separated by blank lines, are considered if they have at least ``min_words`` words. They are
    compared ignoring case and whitespace, and removed along with their trailing whitespace. Any other duplicate passage
    of at least ``run_words`` words is also removed, from its first word to its last; ``None`` disables this. The
    occurrence to keep is chosen by lowest ``rank``, then smallest document id, then earliest position.

    Each span has ``start`` and ``end`` in code points of the original text, and ``first_doc_id``, the document in which
    its beginning is kept. Null and empty texts are returned unchanged. Null ids sort last. Identical rows are treated
    as one document and get the same result.
    """
    if unit not in _LINE_BREAKS_BETWEEN:
        raise ValueError(f"unknown unit {unit!r}")
    extract = partial(
        _extract_units,
        breaks_between=_LINE_BREAKS_BETWEEN[unit],
        min_words=min_words,
        run_words=run_words,
    )
    rank_exprs = [] if rank is None else [rank.alias("rank")]
    keyed = _with_short_keys(
        docs.select(*rank_exprs, row_key(), "text", struct("*").alias("row"))
    )
    texts = keyed.drop("row")
    # If the units were a separate column, Spark would compute them a second time just to check that there are any.
    exploded = texts.select(
        "*", f"{ROW_KEY}.*", inline(map_text_chunks(col("text"), extract, _UNITS_TYPE))
    )
    units = materialize(exploded.drop(ROW_KEY, "text"), "units", "zstd")

    rank_cols = units.columns[: len(rank_exprs)]
    sort_key = struct(*rank_cols, col("doc_id").isNull(), *_LOCATION_COLUMNS)
    is_duplicate = col("first") != sort_key
    is_same_doc = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.content") == col("content")
    )
    has_variants = col("least") != col("greatest")
    grouped = _with_first_occurrence(
        units, sort_key, least=F.min("wording"), greatest=F.max("wording")
    ).filter(is_duplicate | has_variants)
    variant = when(has_variants, struct("high", col("wording").alias("low"))).alias(
        "variant"
    )
    shared = grouped.select(
        *rank_cols,
        *_LOCATION_COLUMNS,
        when(~has_variants, col("first")).alias("first"),
        variant,
    )
    shared = materialize(shared, "shared-units", "zstd")
    duplicates = shared.filter("variant.high IS NULL").select(
        *_LOCATION_COLUMNS, "first"
    )
    if run_words:
        variants = _with_first_occurrence(
            shared.filter("variant.high IS NOT NULL").select(
                *rank_cols, *_LOCATION_COLUMNS, "variant.*"
            ),
            sort_key,
        )
        is_first = is_same_doc & (col("first.start") == col("start"))
        is_copy = (col("low") == _ECHO) | ((col("low") != _OVERLAPPING) & ~is_first)
        anchored_span = struct("start", "end", is_copy.alias("is_copy"))
        anchored_spans = materialize(
            _collect_spans_by_document(variants, anchored_span), "stretches", "zstd"
        )
        duplicate_ngrams = _with_first_occurrence(
            _expand_to_ngrams(anchored_spans, texts, run_words), sort_key
        ).filter(is_duplicate)
        # A duplicate span must begin with its first n-gram, since only that n-gram records the first occurrence.
        duplicate_spans = anchored_spans.select(f"{ROW_KEY}.*", inline("spans")).filter(
            "is_copy"
        )
        span_tails = duplicate_spans.withColumn("start", col("start") + 1).select(
            *_LOCATION_COLUMNS
        )
        duplicates = duplicates.unionByName(
            duplicate_ngrams.select(*duplicates.columns)
        ).unionByName(span_tails, allowMissingColumns=True)

    # In periodic text an n-gram can overlap its own first occurrence, which must be kept intact.
    start = greatest("start", when(is_same_doc, col("first.end")))
    span = struct(
        start.alias("start"), "end", col("first.doc_id").alias("first_doc_id")
    )
    merged = merge_spans(col("spans"), gap=2)
    removals = materialize(
        _collect_spans_by_document(
            duplicates.filter(start < col("end")), span
        ).withColumn("spans", merged),
        "repeats",
    )

    spans = coalesce("spans", array().cast(SPANS_TYPE))
    removed_chars = aggregate(spans, lit(0), lambda acc, x: acc + x["end"] - x["start"])
    row = col("row").withField(
        "text", replace_spans(col("row.text"), spans, lambda _: lit(""))
    )
    row = row.withField("removed_spans", spans).withField(
        "removed_chars", removed_chars.cast("long")
    )
    rows = keyed.select(ROW_KEY, "row")
    joined = (
        rows.join(broadcast(removals), ROW_KEY, "left")
        if fits_broadcast(removals)
        else _with_spans(rows, removals, "left")
    )
    return joined.select(row.alias("row")).select("row.*")


def _with_short_keys(keyed: DataFrame) -> DataFrame:
    """Zero the text hash in keys whose id is unique. Every unit would store the hash, and it does not compress."""
    id_cols = [f"{ROW_KEY}.doc_id"]
    flagged = BloomFilter.of_repeated(keyed, id_cols).flag(keyed, id_cols, "shares_id")
    content_hash = when(col("shares_id"), col(f"{ROW_KEY}.content")).otherwise(0)
    return flagged.withColumn(
        ROW_KEY, col(ROW_KEY).withField("content", content_hash)
    ).drop("shares_id")


def _with_first_occurrence(
    units: DataFrame, place: Column, **aggregates: Column
) -> DataFrame:
    """Add per-digest values to each unit: the minimum of the sort key ``place`` as ``first``, and any ``aggregates``."""
    hot_keys = find_hot_keys(units, _DIGEST_COLUMNS, min_rows=_MIN_HOT_UNITS)
    return with_group_totals(
        units, _DIGEST_COLUMNS, hot_keys, first=F.min(place), **aggregates
    )


def _collect_spans_by_document(units: DataFrame, span: Column) -> DataFrame:
    return units.groupBy(struct("doc_id", "content").alias(ROW_KEY)).agg(
        collect_set(span).alias("spans")
    )


def _with_spans(
    texts: DataFrame, spans: DataFrame, how: Literal["inner", "left"]
) -> DataFrame:
    """Join materialized spans to their texts. A Bloom filter keeps most texts without spans out of the shuffle."""
    candidates, unmatched = BloomFilter.of(spans, [ROW_KEY]).split(texts, [ROW_KEY])
    joined = salted_join(candidates, spans, [ROW_KEY], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _expand_to_ngrams(
    anchored_spans: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Expand anchored spans to one unit per n-gram. A duplicate span is removed whole, so it yields only its first."""

    def extract_excerpts(slicer: Callable[[Column, Column], Column]) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                span["start"], slicer(span["start"], span["end"]), span["is_copy"]
            ),
        )

    excerpt_fields = inline(with_slicer(col("text"), extract_excerpts)).alias(
        "origin", "excerpt", "is_copy"
    )
    excerpts = _with_spans(texts, anchored_spans, "inner").select("*", excerpt_fields)
    ngram_fields = inline(
        map_text_chunks(
            col("excerpt"), partial(_extract_ngrams, width=width), _UNITS_TYPE
        )
    )
    ngrams = excerpts.select("*", f"{ROW_KEY}.*", ngram_fields).filter(
        "NOT is_copy OR start = 0"
    )
    ngrams = ngrams.withColumns(
        {name: col(name) + col("origin") for name in ("start", "end")}
    )
    return materialize(
        ngrams.drop(
            ROW_KEY, "text", "spans", "origin", "excerpt", "is_copy", "wording"
        ),
        "runs",
        "zstd",
    )


class _Words(NamedTuple):
    """A tokenised batch of texts: the byte buffer, the text offsets, and each word's bounds, hash and text index."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        data, offsets = flatten_to_bytes(texts)
        starts, ends = find_word_bounds(data)
        lowercase_words = flatten_to_bytes(pc.utf8_lower(texts))[0].tobytes().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64, len(starts)
        )
        return cls(
            data,
            offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(offsets, starts, "right") - 1,
        )

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within a single text."""
        end_text_index = self.text[width - 1 :]
        return np.flatnonzero(self.text[: len(end_text_index)] == end_text_index)

    def digests(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the high and low halves of the digests of the word ranges ``[first, stop)``."""
        hashes = memoryview(self.hashes)
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in zip(first.tolist(), stop.tolist())
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2).T


class _Units(NamedTuple):
    """Each unit's first word index, end byte offset and digest.

    An anchored span uses its anchor's hash as the digest; ``wording`` holds its own content hash.
    """

    first: np.ndarray
    end: np.ndarray
    high: np.ndarray
    low: np.ndarray
    wording: np.ndarray


def _extract_units(
    texts: pa.Array, breaks_between: int, min_words: int, run_words: int | None
) -> pa.Array:
    """Extract the lines or paragraphs of each text, plus its anchored spans if ``run_words`` is set."""
    words = _Words.of(texts)
    units = _extract_lines(words, breaks_between, min_words)
    if run_words:
        units = _Units(
            *map(np.append, units, _extract_anchored_spans(words, run_words))
        )
    return _group_units_by_text(words, units)


def _extract_ngrams(texts: pa.Array, width: int) -> pa.Array:
    """Extract all n-grams of ``width`` words from each text."""
    words = _Words.of(texts)
    first = words.run_starts(width)
    stop = first + width
    return _group_units_by_text(
        words,
        _Units(
            first,
            words.ends[stop - 1],
            *words.digests(first, stop),
            np.zeros_like(first),
        ),
    )


def _extract_lines(words: _Words, breaks_between: int, min_words: int) -> _Units:
    data, offsets, starts, _, _, text_index = words
    line_index = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    first = np.flatnonzero(
        (np.diff(line_index, prepend=0) >= breaks_between)
        | (np.diff(text_index, prepend=-1) > 0)
    )
    stop = np.append(first, len(starts))[1:]
    first, stop = first[stop - first >= min_words], stop[stop - first >= min_words]
    end = np.minimum(
        np.append(starts, len(data))[stop], offsets[text_index[first] + 1] - 1
    )
    return _Units(first, end, *words.digests(first, stop), np.zeros_like(first))


def _extract_anchored_spans(words: _Words, width: int) -> _Units:
    """Merge consecutive n-grams of ``width`` words that share an anchor into spans.

    An n-gram's anchor is the window, a third of its length, with the minimum hash.
    """
    ngram_starts = words.run_starts(width)
    if not len(ngram_starts):
        return _Units(*[ngram_starts] * len(_Units._fields))
    anchor_words = max(width // 3, 1)
    columns = sliding_window_view(words.hashes, anchor_words).T
    window_hashes = reduce(
        lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash, columns
    )
    anchors = (
        ngram_starts
        + sliding_window_view(window_hashes, width - anchor_words + 1).argmin(axis=1)[
            ngram_starts
        ]
    )

    first = ngram_starts[np.diff(anchors, prepend=-1) != 0]
    stop = ngram_starts[np.diff(anchors, append=-1) != 0] + width
    anchor_hashes = window_hashes[anchors[np.searchsorted(ngram_starts, first)]].view(
        np.int64
    )
    content_hashes = words.digests(first, stop)[0].copy()

    # In periodic text, spans with the same anchor overlap. Flag them so they are compared n-gram by n-gram.
    order = np.argsort(anchor_hashes, kind="stable")
    earlier, later = order[:-1], order[1:]
    overlapping = later[
        (anchor_hashes[earlier] == anchor_hashes[later])
        & (first[later] < stop[earlier])
    ]

    # After a full period, these spans only repeat earlier ones in the same text, so consecutive repeats can be merged.
    span_keys = np.column_stack([words.text[first], anchor_hashes, content_hashes])[
        overlapping
    ]
    _, first_indices, inverse = np.unique(
        span_keys, axis=0, return_index=True, return_inverse=True
    )
    is_repeat = np.zeros(len(first), bool)
    is_repeat[overlapping] = (
        stop[overlapping[first_indices[inverse.ravel()]]] <= first[overlapping]
    )
    content_hashes[overlapping] = np.where(is_repeat[overlapping], _ECHO, _OVERLAPPING)
    is_boundary = ~(is_repeat[:-1] & is_repeat[1:])
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    first = first[is_start]
    end = words.ends[stop[is_end] - 1]
    return _Units(
        first,
        end,
        anchor_hashes[is_start],
        np.zeros_like(first),
        content_hashes[is_start],
    )


def _group_units_by_text(words: _Words, units: _Units) -> pa.Array:
    """Return one list per text with the digests and code-point offsets of its units."""
    order = np.argsort(units.first, kind="stable")
    first, end, *digests = (column[order] for column in units)
    text_index = words.text[first]
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = (words.offsets[text_index], words.starts[first], end)
    text_start, start, end = (
        offset - np.searchsorted(continuation_bytes, offset) for offset in byte_offsets
    )
    fields = [
        *digests,
        (start - text_start).astype(np.int32),
        (end - text_start).astype(np.int32),
    ]
    unit_structs = pa.StructArray.from_arrays(fields, _UNIT_FIELDS)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_index, np.arange(len(words.offsets))), unit_structs
    )
