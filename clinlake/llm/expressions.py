"""Column expressions for text and arrays. Uses built-in functions only."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

WHITESPACE = r"[\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Referenced directly in a lambda, it is evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an initial value of 0, such as a running sum or maximum.

    Elements are combined in blocks of sqrt(n) to avoid quadratic cost on long arrays.
    """

    def reduce_slice(values: Column, start: Column | int, length: Column) -> Column:
        return aggregate(
            F.slice(values, start, length),
            lit(0),
            lambda acc, value: combine(acc, value),
        )

    def scan_blocks(values: Column, width: Column) -> Column:
        def reduce_prefix(index: Column, prefixes: Column) -> Column:
            within_block = reduce_slice(
                values, index - index % width + 1, index % width + 1
            )
            return combine(prefixes[(index / width).cast("int")], within_block)

        block_totals = transform(
            sequence(lit(0), width),
            lambda block: reduce_slice(values, block * width + 1, width),
        )
        block_prefixes = let(
            block_totals,
            lambda totals: transform(
                totals, lambda _, block: reduce_slice(totals, 1, block)
            ),
        )
        return let(
            block_prefixes,
            lambda prefixes: transform(
                values, lambda _, index: reduce_prefix(index, prefixes)
            ),
        )

    return let(
        numbers,
        lambda values: let(
            sqrt(size(values)).cast("int") + 1, lambda w: scan_blocks(values, w)
        ),
    )


def group_overlapping_spans(spans: Column, gap: int = 0) -> Column:
    """Sort spans (structs whose first fields are ``start, end``) and group transitively overlapping ones into arrays.

    Spans that are fewer than ``gap`` characters apart are also grouped together.
    """

    def split_groups(ordered: Column, max_ends: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return (index == 0) | (
                ordered[index]["start"] >= get(max_ends, index - 1) + gap
            )

        def slice_group(starts: Column, group_index: Column) -> Column:
            next_start = coalesce(get(starts, group_index + 1), size(ordered))
            return F.slice(
                ordered, starts[group_index] + 1, next_start - starts[group_index]
            )

        group_starts = F.filter(
            transform(ordered, lambda _, index: index), is_group_start
        )
        return let(
            group_starts,
            lambda starts: transform(
                starts, lambda _, group_index: slice_group(starts, group_index)
            ),
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda ends: split_groups(ordered, ends),
        ),
    )


def merge_spans(spans: Column, gap: int = 0) -> Column:
    """Merge each group from ``group_overlapping_spans`` by extending its first span to the end of the group."""
    return transform(
        group_overlapping_spans(spans, gap),
        lambda group: group[0].withField("end", array_max(group["end"])),
    )


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` slices ``text`` by code point (0-based, end exclusive).

    ``substring`` scans UTF-8 from the start on every call. With a fixed-width encoding, a slice costs only its length.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to avoid losing a character of the text.
        return decode(
            concat(lit(BOM_UTF32_BE), encoded.substr(4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    return let(
        encode(text, "UTF-32"),
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. ``spans`` must be sorted, disjoint structs with ``start`` and ``end`` fields."""

    def rebuild_text(
        matches: Column, slicer: Callable[[Column, Column], Column]
    ) -> Column:
        def get_prev_end(index: Column) -> Column:
            return coalesce(get(matches, index - 1)["end"], lit(0))

        segments = transform(
            matches,
            lambda span, i: concat(
                slicer(get_prev_end(i), span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(segments, ""),
            slicer(get_prev_end(size(matches)), F.length(text)),
        )

    return let(
        spans,
        lambda matches: when(
            size(matches) > 0,
            with_slicer(text, lambda slicer: rebuild_text(matches, slicer)),
        ).otherwise(text),
    )
