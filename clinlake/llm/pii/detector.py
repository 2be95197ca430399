"""Choosing and redacting spans of personal data. Built-in functions only, and no shuffle.

Matches of the certain formats always stay. Every other candidate is scored by boosted trees, and is added if it
reaches the threshold of its kind and overlaps neither a certain span nor a better candidate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    flatten,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    upper,
)

from clinlake.llm.expressions import (
    merge_spans,
    group_overlapping_spans,
    replace_spans,
    text_or_empty,
)
from clinlake.llm.pii.candidates import (
    STRICT_GENERATORS,
    PII_KINDS,
    featurize_candidates,
    generate_candidates,
)

_TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """An oblivious tree: each level asks whether one feature exceeds one cut, and the answers spell a leaf's number."""

    features: Sequence[int]
    cuts: Sequence[int]
    leaves: Sequence[float]


@dataclass(frozen=True)
class Detector:
    """Trees of one depth, and the probability that a candidate of each kind must reach. Other kinds add no spans."""

    trees: Sequence[Tree]
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        depth = len(self.trees[0].features) if self.trees else 0

        def add_leaf(log_odds: Column, tree: Column) -> Column:
            leaf = lit(0)
            for level in range(depth):
                leaf = 2 * leaf + (
                    features[tree["features"][level]] > tree["cuts"][level]
                ).cast("int")
            return log_odds + tree["leaves"][leaf]

        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_TYPE
        )
        return 1 / (1 + exp(-aggregate(trees, lit(0.0), add_leaf)))

    def spans(self, text: Column) -> Column:
        """Structs of ``start, end, kind, certain, score`` by start; code points from 0, the end exclusive."""
        thresholds = from_json(
            lit(json.dumps(dict(self.thresholds))), "map<string, double>"
        )

        def judged(span: Column, certain: bool, score: Column) -> Column:
            fields = [span[name].alias(name) for name in ("start", "end", "kind")]
            return struct(*fields, lit(certain).alias("certain"), score.alias("score"))

        def scored(span: Column) -> Column:
            return judged(span, False, self.probability(span["features"]))

        certain = transform(
            generate_candidates(text, STRICT_GENERATORS),
            lambda span: judged(span, True, lit(1.0)),
        )
        candidates = transform(featurize_candidates(text), scored)
        likely = F.filter(
            candidates, lambda span: span["score"] >= thresholds[span["kind"]]
        )
        return flatten(
            transform(
                group_overlapping_spans(concat(certain, likely)), _resolve_overlaps
            )
        )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans``, as ``Detector.spans`` gives them, to every row.

    Only the text counts, so null ids and repeated rows are searched like others. A null or empty text has no spans.
    Of overlapping candidates with equal scores the longer wins, then the earlier.
    """
    return docs.withColumn("spans", detector.spans(text_or_empty()))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """As ``find_personal_data``, with each span of ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one mark, of the first one's kind. A null text stays null.
    """
    merged = merge_spans(col("spans"))
    marked = replace_spans(
        col("text"),
        merged,
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return detect_pii(docs, detector).withColumn("text", marked)


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, comma-joined, in the order of ``KINDS`` and then by start."""

    def entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(
            array_position(lit(list(PII_KINDS)), span["kind"]), span["start"], label
        )

    return array_join(sort_array(transform(spans, entry))["label"], ",")


def _resolve_overlaps(run: Column) -> Column:
    """The spans of a sorted run that are certain or overlap no better one, each once."""

    def merit(span: Column) -> Column:
        return struct(
            span["certain"],
            span["score"],
            span["end"] - span["start"],
            -span["start"],
            span["kind"],
        )

    def displaces(rival: Column, span: Column) -> Column:
        return (
            (rival["start"] < span["end"])
            & (span["start"] < rival["end"])
            & (merit(rival) > merit(span))
        )

    def wins(span: Column, index: Column) -> Column:
        is_unrivalled = span["certain"] | ~exists(
            run, lambda rival: displaces(rival, span)
        )
        return is_unrivalled & ~span.eqNullSafe(get(run, index - 1))

    return F.filter(run, wins)
