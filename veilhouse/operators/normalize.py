"""Convert raw string input to typed rows. Steps skip columns that are missing from the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, TimestampType

from veilhouse.dataset import DAY, LOADED_AT, Dataset
from veilhouse.functions.logic import all_of
from veilhouse.functions.parsing import parse_as
from veilhouse.functions.times import utc_day


def rename_headers(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename source headers to column names, preserving column order and all other columns."""
    return df.withColumnsRenamed(dict(zip(dataset.headers, dataset.columns)))


def apply_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse string columns to their declared types. Malformed values become null; rows are kept."""
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    fields = [field for field in dataset.fields if field.name in string_cols]
    return df.withColumns(
        {f.name: parse_as(col(f.name), f.type, f.lenient) for f in fields}
    )


def normalize(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename the headers of source or raw rows and apply the declared types."""
    return apply_types(rename_headers(df, dataset), dataset)


def with_day(df: DataFrame) -> DataFrame:
    """Set the partition column to the UTC load date."""
    return df.withColumn(DAY, utc_day(LOADED_AT))


def to_stored(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Conform raw rows to the stored table's schema."""
    return with_day(apply_types(df, dataset)).select(*dataset.stored_schema.names)


def has_key(dataset: Dataset) -> Column:
    """Return whether all of a row's key columns are non-null."""
    return all_of(col(name).isNotNull() for name in dataset.key)


def to_curated(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows with non-null keys, in schema column order, with timestamps as UTC dates."""
    columns = [
        (
            utc_day(f.name).alias(f.name)
            if isinstance(f.dataType, TimestampType)
            else f.name
        )
        for f in dataset.staged_schema
    ]
    return df.where(has_key(dataset)).select(*columns)
