"""Masking and hashing of protected identifiers, and their detection and redaction in free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

from clinlake.contracts import Entity
from clinlake.functions import privacy
from clinlake.functions.text import evaluate_once

# (count column, character required in every match, pattern, mask), applied in this order.
REDACTIONS = (
    ("emails", "@", privacy.EMAIL_IN_TEXT, privacy.EMAIL_MASK),
    ("ssns", "-", privacy.SSN_IN_TEXT, privacy.SSN_MASK),
    ("phones", "-", privacy.PHONE_IN_TEXT, privacy.PHONE_MASK),
)
REDACTION_COUNTS = [name for name, *_ in REDACTIONS]

_MASKED_COLUMN_TEMPLATE = "masked_{}"
_HASH_COLUMN_TEMPLATE = "{}_hash"


def mask_and_hash(
    df: DataFrame, columns: Sequence[str], record_id_col: str, salt: str
) -> DataFrame:
    """Replace each of ``columns`` present in ``df`` with ``masked_<column>`` and ``<column>_hash``."""
    replacements = {}
    for column in columns:
        if column in df.columns:
            value = col(column).cast("string")
            replacements[_MASKED_COLUMN_TEMPLATE.format(column)] = privacy.mask_tail(
                value
            )
            replacements[_HASH_COLUMN_TEMPLATE.format(column)] = privacy.record_hash(
                col(record_id_col), value, salt
            )
    return df.withColumns(replacements).drop(*columns)


def mask_and_hash_entity(df: DataFrame, entity: Entity, salt: str) -> DataFrame:
    """Mask and hash the entity's protected columns, including the first business key in each hash."""
    return mask_and_hash(df, entity.protected, entity.keys[0], salt)


def get_columns_after_masking(entity: Entity) -> list[str]:
    """Return the entity's column names after :func:`mask_and_hash_entity` is applied."""
    replacements = [
        template.format(column)
        for column in entity.protected
        for template in (_MASKED_COLUMN_TEMPLATE, _HASH_COLUMN_TEMPLATE)
    ]
    return [
        column for column in entity.columns if column not in entity.protected
    ] + replacements


def mask_for_display(df: DataFrame) -> DataFrame:
    """Replace SSNs, emails and phone numbers with format-preserving ``masked_`` columns."""
    masked_cols = {
        _MASKED_COLUMN_TEMPLATE.format(c): mask(col(c))
        for c, mask in privacy.MASK_FUNCTIONS.items()
        if c in df.columns
    }
    return df.withColumns(masked_cols).drop(*privacy.MASK_FUNCTIONS)


def extract_identifiers(
    df: DataFrame, owner_col: str, id_types: Sequence[str] = tuple(privacy.NORMALIZERS)
) -> DataFrame:
    """Return one row per owner and well-formed identifier, with ``identifier_type`` and the normalized ``identifier``."""
    entries = [
        part
        for id_type in id_types
        for part in (lit(id_type), privacy.NORMALIZERS[id_type](col(id_type)))
    ]
    return df.select(
        owner_col, explode(create_map(*entries)).alias("identifier_type", "identifier")
    ).dropna()


def redact(df: DataFrame, column: str) -> DataFrame:
    """Mask emails, SSNs and phone numbers in one text column, keeping all rows and columns.

    The new columns ``emails``, ``ssns`` and ``phones`` count the replacements in each row.
    """
    for count_col, required_char, pattern, mask in REDACTIONS:
        text = col(column)
        match_count = when(
            text.contains(required_char), regexp_count(text, lit(pattern))
        ).otherwise(0)
        masked = when(
            col(count_col) > 0, regexp_replace(text, pattern, mask + "$1")
        ).otherwise(text)
        df = df.withColumn(count_col, evaluate_once(match_count)).withColumn(
            column, masked
        )
    return df


def extract_identifiers_from_text(df: DataFrame, column: str) -> DataFrame:
    """Return one row per SSN or email in a text column, replacing it with ``identifier_type`` and ``identifier``."""
    text = col(column)
    identifier = col("identifier")

    def extract_matches(required_char: str, pattern: str) -> Column:
        return when(
            text.contains(required_char), regexp_extract_all(text, lit(pattern), 0)
        ).otherwise(array())

    matches = concat(
        extract_matches("-", privacy.SSN_IN_TEXT),
        extract_matches("@", privacy.EMAIL_IN_TEXT),
    )
    is_email = identifier.contains("@")
    return (
        df.withColumn("identifier", explode(matches))
        .withColumn("identifier_type", when(is_email, "email").otherwise("ssn"))
        .withColumn(
            "identifier",
            when(is_email, lower(identifier)).otherwise(
                privacy.normalize_ssn(identifier)
            ),
        )
        .drop(column)
    )
