"""String predicates and normalisation helpers."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    translate,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType, TimestampType

# Format checks for email and dotted IPv4 addresses. Octets above 255 are not rejected.
EMAIL_PATTERN = r"[\w.%+-]+@[\w.-]+\.[A-Za-z]{2,}"
IPV4_PATTERN = r"[0-9]{1,3}(\.[0-9]{1,3}){3}"


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to the whole string. Unlike ``$``, this allows no trailing line feed."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(anchor_pattern(pattern))


def is_non_empty(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(" \t\r\n"))


def is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated)


def canonical_email(address: Column) -> Column:
    """Trim and ASCII-lowercase an email address for comparison, preserving dots and plus tags."""
    return ascii_lower(strip(address))


def shape_of(text: Column) -> Column:
    """Mask a value but preserve its format: ASCII digits become ``9`` and ASCII letters ``a``."""
    replacements = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, replacements)


def row_digest(schema: StructType, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of ``columns``, to shuffle or store instead of wide rows.

    Values are length-prefixed to distinguish nulls, empty strings and shifted column boundaries.
    """
    parts = []
    for name in columns:
        is_timestamp = isinstance(schema[name].dataType, TimestampType)
        value = (unix_micros(name) if is_timestamp else col(name)).cast("string")
        parts += [coalesce(octet_length(value), lit(-1)).cast("string"), value]
    return unhex(sha2(concat_ws(":", *parts), 256))
