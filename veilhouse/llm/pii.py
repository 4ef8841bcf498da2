"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The same detectors scan both the original text and a normalised copy with obfuscation removed.
Matches found only in the copy are mapped back, so spans always refer to the original text.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from veilhouse.llm.batches import apply_kernel
from veilhouse.llm.disguises import normalise

PII_TYPES = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear on long runs of digits.
_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``pii`` array of `Span` values, sorted by start offset and then in `PII_TYPES` order.

    Unobfuscated spans of the same type never overlap, but others may. Null or empty text yields
    no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [find_pii_spans(text or "") for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "pii", apply_kernel(make_valid_utf8(text_column), detect_batch, _SPANS_SCHEMA)
    )


def redact_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII match with a type placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and use the type of the first span.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        text_column, apply_kernel(make_valid_utf8(text_column), redact_batch, "string")
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return plain PII spans, plus obfuscated ones not covered by a plain span of the same type."""
    normalised, spans = normalise(text), []
    for pii_type in PII_TYPES:
        plain_spans = list(_find_valid_matches(pii_type, text))
        spans += [Span(pii_type, *span) for span in plain_spans]
        for span in _find_valid_matches(pii_type, normalised.text):
            start, end = normalised.source_span(*span)
            n_preceding = bisect_right(plain_spans, (start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                spans.append(Span(pii_type, start, end, disguised=True))
    return sorted(spans, key=lambda span: span.start)


def redact_text(text: str) -> str:
    chunks, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            chunks += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*chunks, text[cursor:]])


def _find_valid_matches(pii_type: str, text: str) -> Iterator[tuple[int, int]]:
    """Return the leftmost non-overlapping matches that pass validation for the PII type."""
    if pii_type == "email":
        return _find_email_spans(text)
    pattern, is_valid = {
        "ip": (_IP_PATTERN, _is_ip),
        "card": (_CARD_PATTERN, _is_card),
        "phone": (_PHONE_PATTERN, _is_phone),
    }[pii_type]
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    # Scan backwards from each "@" to avoid trying to match a local part at every character.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        local_part_len = _LOCAL_PART_PATTERN.match(
            text[min_start : domain.start()][::-1]
        ).end()
        min_start = domain.end() if local_part_len else domain.start()
        if local_part_len:
            yield domain.start() - local_part_len, domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    luhn_terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
