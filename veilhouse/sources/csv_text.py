"""Parse records and fields from CSV files stored whole in the ``csv_text`` string column.

Spark's CSV reader pads short records, drops extra fields and hides each file's header. Audits
need those details, so this module parses the text per RFC 4180 using built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    when,
)

from veilhouse.concurrency import is_scan_skewed, repartition_across_cores
from veilhouse.dataset import Dataset
from veilhouse.functions.text import matches, null_if_empty

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_TYPICAL_RECORD_BYTES = 300

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"(?<![^,\r\n]"){_QUOTED_CONTENT}"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_FIELD}|")++'
_UNCLOSED_QUOTE_LINE = (
    rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED_CONTENT}'
)
_FIELD = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'
_WELL_QUOTED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_WELL_QUOTED_RECORD = rf"{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD})*+"


def extract_bom(text: Column) -> Column:
    """Return a file's byte order mark (BOM), or an empty string if it has none."""
    return when(text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK).otherwise("")


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_records(lines: Column) -> Column:
    """Extract records from lines ending in LF, CRLF or CR, skipping empty lines."""
    return regexp_extract_all(lines, lit(_RECORD), 0)


def split_records(text: Column) -> Column:
    """Split a file into records, header first, dropping line endings, empty lines and the BOM."""
    return extract_records(_strip_bom(text))


def split_verbatim(text: Column) -> Column:
    """Split the text after the BOM (see `extract_bom`) into records, keeping line endings and empty lines."""
    return regexp_extract_all(_strip_bom(text), lit(rf"{_RECORD}\r?+\n?+|[\r\n]++"), 0)


def ends_in_quotes(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & matches(line, _UNCLOSED_QUOTE_LINE)


def is_well_quoted(record: Column) -> Column:
    """Check whether every field that starts with a quote ends with a closing quote."""
    return ~record.contains('"') | matches(record, _WELL_QUOTED_RECORD)


def take_first_fields(record: Column, n_fields: int) -> Column:
    """Truncate a correctly quoted record to its first ``n_fields`` fields."""
    prefix_pattern = (
        rf"\A{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD}){{0,{n_fields - 1}}}+"
    )
    may_have_extra_fields = octet_length(record) >= n_fields
    return when(
        may_have_extra_fields, regexp_extract(record, prefix_pattern, 0)
    ).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record into fields. Use `field_value` to unescape the ones you need."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD), 1)


def field_value(field: Column) -> Column:
    """Unescape a field's doubled quotes, returning null if it is empty."""
    return null_if_empty(replace(field, lit('""'), lit('"')))


def escape_malformed_quotes(record: Column) -> Column:
    """Escape a record's quotes as literal text if its quoting is malformed, else return it as is.

    This prevents an unclosed quote from consuming the records written after it.
    """
    quote = lit('"')
    escaped = replace(record, quote, lit('""'))
    requoted = concat(quote, replace(escaped, lit(","), lit('","')), quote)
    return when(is_well_quoted(record), record).otherwise(requoted)


def _with_records(archive_df: DataFrame) -> DataFrame:
    return archive_df.withColumn("records", split_records(col("csv_text")))


def _explode_records(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    # posexplode_outer stops Spark from splitting each file again just to check for an empty array.
    exploded_df = files_df.select(
        *passthrough_columns, posexplode_outer("records").alias("record_no", "record")
    )
    records_df = exploded_df.where(col("record_no") > 0)
    # Strings are limited to 2 GB, so a single file can only cause skew in a small archive.
    if is_scan_skewed(files_df, octet_length("csv_text") / _TYPICAL_RECORD_BYTES):
        records_df = repartition_across_cores(records_df)
    return records_df.select(
        *passthrough_columns, col("record_no").cast("long"), "record"
    )


def explode_data_records(archive_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per non-header record, with a 1-based ``record_no`` and the raw ``record``."""
    return _explode_records(_with_records(archive_df), *passthrough_columns)


def parse_values_by_position(archive_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no``, 1-based ``field_no`` and ``value`` per non-empty field."""
    fields_df = explode_data_records(archive_df, "file_id").select(
        "file_id", "record_no", posexplode_outer(split_fields(col("record")))
    )
    return fields_df.where(col("col") != "").select(
        "file_id",
        "record_no",
        (col("pos") + 1).alias("field_no"),
        field_value(col("col")).alias("value"),
    )


def parse_records_by_header(archive_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each record into a row, matching the columns' display names against the file's header.

    Columns missing from the header are null, duplicate headers use the first occurrence, and
    unknown headers are dropped. A reordered file therefore cannot leak PII into a public column.
    """
    files_df = _with_records(archive_df).withColumn(
        "header", split_fields(get("records", 0))
    )
    positions = [
        array_position("header", name).cast("int") - 1 for name in dataset.headers
    ]
    indexed_df = files_df.withColumn("positions", array(*positions))
    columns = [
        field_value(get("fields", col("positions")[index])).alias(name)
        for index, name in enumerate(dataset.columns)
    ]
    return (
        _explode_records(indexed_df, "file_id", "positions")
        .withColumn("fields", split_fields(col("record")))
        .select("file_id", "record_no", *columns)
    )
