"""Match values against user-supplied regular expressions."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from veilhouse.functions.text import anchor_pattern

_LITERAL = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]", re.DOTALL)
_OFTEN_REPEATED_GROUP = re.compile(r"\)(?:[*+]|\{[0-9]*,\}|\{(?:[0-9]*,)?[0-9]{3,}\})")


def try_full_match(text: Column, pattern: str) -> Column | None:
    """Return whether ``text`` fully matches ``pattern``, or None if the pattern is unsupported.

    Character classes are ASCII-only, and a dot matches anything but a line feed. Java matches
    repeated groups recursively, so a long value would overflow the stack and crash the executor.
    Such patterns use RE2, or Python's ``re`` if they contain lookarounds or backreferences;
    neither engine relies on the call stack.
    """
    if not (
        _is_valid_java_regex(pattern) and _is_valid_java_regex(anchor_pattern(pattern))
    ):
        return None
    if not _OFTEN_REPEATED_GROUP.search(_LITERAL.sub("x", pattern)):
        return text.rlike(f"(?d){anchor_pattern(pattern)}")
    anchored_pattern = anchor_pattern(pattern)

    def match_with_re2(values: pa.Array) -> pa.Array:
        return pc.match_substring_regex(values, anchored_pattern)

    def match_with_python_re(values: pa.Array) -> pa.Array:
        fullmatch = re.compile(pattern, re.ASCII).fullmatch
        results = [
            None if value is None else bool(fullmatch(value))
            for value in values.to_pylist()
        ]
        return pa.array(results, pa.bool_())

    for matcher in (match_with_re2, match_with_python_re):
        try:
            matcher(pa.array([""]))
        except (pa.ArrowInvalid, re.error):
            continue
        return arrow_udf(matcher, "boolean")(make_valid_utf8(text))
    return None


def _is_valid_java_regex(pattern: str) -> bool:
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException:
        return False
    return True
