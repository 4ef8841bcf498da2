"""Parse raw strings into typed columns, ignoring surrounding spaces. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, octet_length, substring_index, trim, when
from pyspark.sql.types import DataType, IntegerType, StringType, TimestampType

from veilhouse.functions.text import matches

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?[0-9]+(\.[0-9]*)? *"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})?)?"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?)?)?"
)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; ``4.5`` returns null."""
    return when(matches(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_whole_part(text: Column) -> Column:
    """Like `parse_integer`, but truncate decimals: ``4.5`` becomes 4 and ``-2.9`` becomes -2."""
    return when(
        matches(text, _DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_instant(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with an optional time and offset, defaulting to UTC."""
    trimmed = trim(text)
    suffix = (
        when(octet_length(trimmed) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(octet_length(trimmed) == len("yyyy-MM-dd HH:mm:ss"), "Z")
        .otherwise("")
    )
    with_offset = concat(trimmed, suffix)
    return when(
        matches(trimmed, _TIMESTAMP_PATTERN), with_offset.try_cast(TimestampType())
    )


def parse_lenient_instant(text: Column) -> Column:
    """Like `parse_instant`, but allow missing or fractional seconds (truncated to microseconds)."""
    trimmed = trim(text)
    suffix = (
        when(octet_length(trimmed) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(octet_length(trimmed) == len("yyyy-MM-dd HH:mm"), ":00Z")
        .when(trimmed.rlike(r"\A.{19}[.0-9]*+\z"), "Z")
        .otherwise("")
    )
    with_offset = concat(trimmed, suffix)
    return when(
        matches(trimmed, _LENIENT_TIMESTAMP_PATTERN),
        with_offset.try_cast(TimestampType()),
    )


def parse_as(text: Column, data_type: DataType, lenient: bool = False) -> Column:
    """Parse ``text`` as ``data_type``, using the same rules as for stored columns."""
    match data_type:
        case StringType():
            return text
        case IntegerType():
            return parse_whole_part(text)
        case TimestampType():
            return parse_lenient_instant(text) if lenient else parse_instant(text)
        case _:
            return text.try_cast(data_type)
