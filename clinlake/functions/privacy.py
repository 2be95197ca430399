"""Masking, hashing and tokenization of protected health information (PHI).

These functions pseudonymize data. They do not guarantee regulatory compliance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    right,
    sha2,
    substring_index,
    trim,
    when,
)

from clinlake.functions.text import extract_digits

SEPARATOR = "::"

# Placeholders for the masked part of each identifier type.
REDACTED = "***"
SSN_MASK = "***-**-"
PHONE_MASK = "***-***-"
EMAIL_MASK = "***@"

# Patterns for identifiers in free text. Group 1 captures the part that may stay unmasked. To keep the scan linear,
# an email match can only begin at the start of a run of address characters or at the end of the previous match.
EMAIL_IN_TEXT = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
SSN_IN_TEXT = r"(?<![0-9])[0-9]{3}-[0-9]{2}-([0-9]{4})(?![0-9])"
PHONE_IN_TEXT = r"(?<![0-9])(?:[0-9]{3}-|\([0-9]{3}\) )[0-9]{3}-([0-9]{4})(?![0-9])"


def _salt_literal(salt: str) -> Column:
    if not salt:
        raise ValueError("hashing needs a non-empty salt")
    return lit(salt)


def _prefix_last_four(prefix: str, value: Column) -> Column:
    return concat(lit(prefix), right(value, lit(4)))


def mask_tail(value: Column) -> Column:
    """Mask a value as ``***-`` followed by its last four characters. Nulls are preserved."""
    return _prefix_last_four(REDACTED + "-", value)


def record_hash(record_id: Column, value: Column, salt: str) -> Column:
    """Return the SHA-256 of ``id::value::salt``, skipping nulls. Supports change detection but not record linkage."""
    return sha2(concat_ws(SEPARATOR, record_id, value, _salt_literal(salt)), 256)


def link_token(value: Column, salt: str) -> Column:
    """Return the SHA-256 of ``value::salt`` as a deterministic token for record linkage. Nulls are preserved."""
    return sha2(concat(value, lit(SEPARATOR), _salt_literal(salt)), 256)


def normalize_ssn(value: Column) -> Column:
    """Strip the formatting from an SSN. Return null unless it has exactly nine digits."""
    return when(length(extract_digits(value)) == 9, extract_digits(value))


def normalize_phone(value: Column) -> Column:
    """Return the last ten digits of a phone number, dropping any country code, or null if there are fewer."""
    return when(
        length(extract_digits(value)) >= 10, right(extract_digits(value), lit(10))
    )


def normalize_email(value: Column) -> Column:
    """Trim and lowercase an email address. Return null unless it has exactly one ``@`` with text on both sides."""
    return when(trim(value).rlike(r"\A[^@]++@[^@]++\z"), lower(trim(value)))


def email_domain(value: Column) -> Column:
    return substring_index(normalize_email(value), "@", -1)


def mask_ssn(value: Column, malformed: str | None = REDACTED) -> Column:
    """Mask an SSN as ``***-**-1234``, or return ``malformed`` if it is invalid. Nulls are preserved."""
    return _with_malformed_fallback(
        _prefix_last_four(SSN_MASK, normalize_ssn(value)), value, malformed
    )


def mask_phone(value: Column, malformed: str | None = REDACTED) -> Column:
    """Mask a phone number as ``***-***-1234``, or return ``malformed`` if under seven digits. Nulls are preserved."""
    return _with_malformed_fallback(
        when(
            length(extract_digits(value)) >= 7,
            _prefix_last_four(PHONE_MASK, extract_digits(value)),
        ),
        value,
        malformed,
    )


def mask_email(value: Column, malformed: str | None = REDACTED) -> Column:
    """Mask an email address as ``***@domain``, or return ``malformed`` if it is invalid. Nulls are preserved."""
    return _with_malformed_fallback(
        concat(lit(EMAIL_MASK), email_domain(value)), value, malformed
    )


def _with_malformed_fallback(
    masked: Column, value: Column, malformed: str | None
) -> Column:
    return coalesce(masked, when(value.isNotNull(), malformed))


NORMALIZERS = {
    "ssn": normalize_ssn,
    "email": normalize_email,
    "phone_number": normalize_phone,
}
MASK_FUNCTIONS = {"ssn": mask_ssn, "email": mask_email, "phone_number": mask_phone}
