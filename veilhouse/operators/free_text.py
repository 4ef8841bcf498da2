"""Detect and redact PII in public review text, which column-level masking does not cover."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    upper,
    when,
)

from veilhouse.functions.masks import REDACTED
from veilhouse.functions.text import IPV4_PATTERN, strip

PUBLIC_TEXT_COLUMNS = ("review_title", "review_content")

# PII columns whose values a reviewer may repeat in the public text.
REVIEWER_PII_COLUMNS = {
    "name": "reviewer_name",
    "email": "email_address",
    "ip": "review_ip_address",
}

# Shorter values, such as initials, cause false positives in ordinary text.
_MIN_LEAK_LENGTH = 5

_ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
_LOCAL_PART_CHAR = rf"[{_ALPHANUMERIC_CHARS}_.%+-]"
# Anchoring at the start of a word keeps matching linear, regardless of word length.
_EMAIL_PATTERN = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[{_ALPHANUMERIC_CHARS}_.-]+\.[\p{{L}}\p{{M}}]{{2,}}"

# Require all eight groups, or "::" with groups on at least one side, to avoid matching times.
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV6_GROUPS = rf"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,6}}"
_IPV6_PATTERN = rf"\b{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}\b|\b{_IPV6_GROUPS}::(?:{_IPV6_GROUPS}\b|\B)|\B::{_IPV6_GROUPS}\b"

# Split a name at its comma or, if it has none, before its last word.
_TWO_PART_NAME_PATTERN = r"\A([^,]*[^,\s])(?:\s*+,\s*+|\s++)([^,]+)\z"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}]"
)


def contains_column_value(
    text: Column, column: str, fold_case: Callable[[Column], Column]
) -> Column:
    """Check whether ``text`` contains the trimmed value of ``column`` after case-folding both."""
    value = strip(col(column))
    is_match = (length(value) >= _MIN_LEAK_LENGTH) & fold_case(text).contains(
        fold_case(value)
    )
    return is_match.eqNullSafe(True)


def extract_emails(text: Column) -> Column:
    """Extract all substrings of ``text`` that match the email address pattern."""
    return regexp_extract_all(text, lit(_EMAIL_PATTERN), 0)


def _escape_regex(value: Column) -> Column:
    return regexp_replace(value, r"\p{Punct}", r"\\$0")


def _redact_row_pattern(
    text: Column, substring: Column, *pattern: Column | str
) -> Column:
    """Redact matches of a per-row regex, compiling it only if ``text`` contains ``substring``."""
    parts = [
        lit(part) if isinstance(part, str) else part for part in ("(?iu)", *pattern)
    ]
    redacted = regexp_replace(text, concat(*parts), lit(REDACTED))
    return when(upper(text).contains(upper(substring)), redacted).otherwise(text)


def _redact_reviewer_address(
    text: Column, column: str, before: str = "", after: str = ""
) -> Column:
    value = strip(col(column))
    substring = when(length(value) >= _MIN_LEAK_LENGTH, value)
    return _redact_row_pattern(text, substring, before, _escape_regex(value), after)


def _redact_reviewer_name(text: Column) -> Column:
    name = strip(col(REVIEWER_PII_COLUMNS["name"]))
    first, last = (
        regexp_extract(name, _TWO_PART_NAME_PATTERN, group) for group in (1, 2)
    )
    either_order = format_string(
        r"%1$s[\s,]+%2$s|%2$s[\s,]+%1$s", _escape_regex(first), _escape_regex(last)
    )
    pattern = when(last != "", either_order).otherwise(_escape_regex(name))
    # Match short names only as whole words, except in scripts without word separators.
    needs_boundaries = (length(name) < _MIN_LEAK_LENGTH) & ~name.rlike(
        _UNSPACED_SCRIPT_PATTERN
    )
    whole_word_pattern = format_string(
        rf"(?<![{_ALPHANUMERIC_CHARS}])(?:%s)(?![{_ALPHANUMERIC_CHARS}])", pattern
    )
    substring = when(last != "", last).when(length(name) > 1, name)
    return _redact_row_pattern(
        text, substring, when(needs_boundaries, whole_word_pattern).otherwise(pattern)
    )


def _redact_static_pattern(text: Column, sign: str, shape: str) -> Column:
    return when(text.contains(sign), regexp_replace(text, shape, REDACTED)).otherwise(
        text
    )


def scrub_texts(df: DataFrame) -> DataFrame:
    """Redact PII in the public text columns. Run before masking, as this needs the raw values.

    Redacts, in order: the reviewer's email address, even if malformed, unless it is part of a
    longer one; any email, IPv4 or IPv6 address; and remaining occurrences of the reviewer's
    addresses and name (case-insensitive, name parts in either order). Other names are not redacted.
    """
    email_col = REVIEWER_PII_COLUMNS["email"]
    ip_col = REVIEWER_PII_COLUMNS["ip"]
    email_boundaries = {
        "before": f"(?<!{_LOCAL_PART_CHAR})",
        "after": rf"(?![.-]?[{_ALPHANUMERIC_CHARS}])",
    }
    steps = (
        partial(_redact_reviewer_address, column=email_col, **email_boundaries),
        partial(_redact_static_pattern, sign="@", shape=_EMAIL_PATTERN),
        partial(_redact_static_pattern, sign=".", shape=IPV4_PATTERN),
        partial(_redact_static_pattern, sign=":", shape=_IPV6_PATTERN),
        partial(_redact_reviewer_address, column=email_col),
        partial(_redact_reviewer_address, column=ip_col),
        _redact_reviewer_name,
    )
    for step in steps:
        df = df.withColumns(
            {column: step(col(column)) for column in PUBLIC_TEXT_COLUMNS}
        )
    return df
