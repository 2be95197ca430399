"""The patterns that propose spans of personal data, and the features of a proposal. Built-in functions only.

Every pattern runs in linear time and without recursion, however long a text or a run of digits is.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clinlake.llm.expressions import let, prefix_scan, with_slicer

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost non-overlapping matches of ``pattern`` that ``accepts`` lets through.

    A text without ``marker``, which every match contains, is not searched.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda _: lit(True)
    marker: str = ""

    def spans(self, text: Column) -> Column:
        """Structs of ``start, end, kind``. A match ends where the matches and gaps up to it add up to."""

        def located(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            ends = prefix_scan(
                zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
                operator.add,
            )
            return array_compact(zip_with(matches, ends, span))

        def span(match: Column, end: Column) -> Column:
            fields = [
                (end - length(match)).alias("start"),
                end.alias("end"),
                lit(self.kind).alias("kind"),
            ]
            return when(self.accepts(match), struct(*fields))

        matches = when(
            text.contains(self.marker), regexp_extract_all(text, lit(self.pattern), 0)
        )
        return let(
            matches,
            lambda found: when(size(found) > 0, located(found)).otherwise(array()),
        )


def _keep_characters(characters: str, value: Column) -> Column:
    return regexp_replace(value, f"[^{characters}]", "")


def _digit_count(value: Column) -> Column:
    return length(_keep_characters("0-9", value))


def _passes_luhn(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_keep_characters("0-9", value)), ""), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


# Formats that are personal data wherever they stand.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda match: forall(
            split(match, r"\."), lambda part: part.cast("double") <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: when(_digit_count(match).between(16, 19), _passes_luhn(match)),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _digit_count(match).between(8, 15),
        marker="+",
    ),
)

# Formats that harmless text has too: spelt-out addresses, IPv6 and defanged IPv4, other cards, national phone
# numbers, social security numbers, long tokens and assigned values.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| (?:at|AT|@) )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| (?:dot|DOT) |\.)[\w-]{1,63}+){1,5}+",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        marker=":",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\[\.\]|\.)[0-9]{1,3}+){3}",
        marker="[.]",
    ),
    CandidateGenerator("card", r"[0-9](?<![0-9]{2})(?:[\x20.-]?[0-9]){12,18}(?![0-9])"),
    CandidateGenerator(
        "phone", r"[(0-9](?<![0-9]{2})[0-9][\x20().0-9/-]{4,16}[0-9](?![0-9])"
    ),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?![a-z]*+(?![\w+/-]))[\w+/-]{16,}+"),
    CandidateGenerator("secret", r"""(?<=[=:][\x20"']?["']?)[^\s"'=:,;]{6,}+"""),
)

# Words that announce personal data of each kind, and words that announce or follow other numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|address|from",
    "card": "card|visa|amex|mastercard|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "secret": "password|passwd|pwd|passphrase|secret|token|api.?key|access.?key|bearer|passwort|contraseña",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|sku|ref|tracking|version|build|commit|sha[0-9]*|md5|checksum|total|id|no"
_UNIT_KEYWORDS = "usd|eur|dollars|bytes|km|kg|ms|people|units|times|views"
# Shapes that tell formats apart.
_FORMAT_PATTERNS = (
    r"^\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2})",
    r"^[0-9]{1,3}(?:[ .][0-9]{3}){1,6}$",
    r"^[0-9]++\.[0-9]++$",
    r"^[0-9a-f]++$",
    r"^(?:AKIA[A-Z0-9]{16}$|gh[pousr]_|sk[-_]|xox[abp]-)",
    r"[\[(](?:at|dot|\.)[\])]",
    r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"(?i) dot ",
    r"::",
)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """The spans of all the generators, which may overlap."""
    return concat(*[generator.spans(text) for generator in generators])


def featurize_candidates(text: Column) -> Column:
    """The spans that ``POSSIBLE`` proposes, each with an array of ``features`` of its format and its context."""

    def described(span: Column, cut: Callable[[Column, Column], Column]) -> Column:
        start, end = span["start"], span["end"]
        before = cut(greatest(start - CONTEXT_CHARS, lit(0)), start)
        after = cut(end, end + CONTEXT_CHARS)
        parts = array(before, cut(start, end), after)
        return span.withField(
            "features",
            let(
                parts,
                lambda part: _extract_features(span["kind"], part[0], part[1], part[2]),
            ),
        )

    def all_described(spans: Column) -> Column:
        with_features = with_slicer(
            text, lambda cut: transform(spans, lambda span: described(span, cut))
        )
        return when(size(spans) > 0, with_features).otherwise(array())

    return let(generate_candidates(text, LOOSE_GENERATORS), all_described)


def _extract_features(
    kind: Column, before: Column, value: Column, after: Column
) -> Column:
    def announced_by(words: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{words})(?:\W+(?:number|no|is|me|us|on|at|to))*\W*$"
        )

    format_features = [
        length(value),
        *[
            length(_keep_characters(characters, value))
            for characters in ("0-9", "a-z", "A-Z", " ", ":", r"\W")
        ],
        F.ascii(value),
        when(_digit_count(value).between(13, 19), _passes_luhn(value)).otherwise(False),
        *[value.rlike(shape) for shape in _FORMAT_PATTERNS],
    ]
    context_features = [
        coalesce(
            *[
                when(kind == name, announced_by(words))
                for name, words in _CONTEXT_KEYWORDS.items()
            ]
        ),
        announced_by(_NON_PII_KEYWORDS),
        before.rlike(r"(?:[\w$#/]|[0-9][ .-])$"),
        after.rlike(r"^(?:[\w%/]|[ .:-][0-9])"),
        after.rlike(rf"(?i)^ ?(?:{_UNIT_KEYWORDS})\b"),
    ]
    features = [
        *[kind == name for name in PII_KINDS],
        *format_features,
        *context_features,
    ]
    return array(*[feature.cast("int") for feature in features])
