"""Read and restore folders of delivered CSV files.

Fields map to the declared schema by position: extra fields are dropped, and empty or missing
ones are null. Lines may end in CRLF, LF or CR, and quoted fields may contain line breaks.

Millions of small delivery files would cost more to list and open than to read, so archived
deliveries are compacted on restore into *bundles*: large headerless CSV files in which each record
is prefixed with its arrival timestamp. A marker file tells readers which layout a folder uses,
because reading the wrong layout would shift personal data by one column.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from veilhouse.dataset import LOADED_AT, Dataset
from veilhouse.operators.normalize import rename_headers
from veilhouse.sources import files
from veilhouse.sources.csv_files import read_lines, assemble_records
from veilhouse.sources.csv_text import (
    explode_data_records,
    field_value,
    take_first_fields,
    escape_malformed_quotes,
    split_fields,
)
from veilhouse.sources.scratch import materialize_and_count

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"escape": '"', "recursiveFileLookup": "true"}

# Column metadata key indicating that all rows have the same load timestamp.
_SINGLE_LOAD_KEY = "one_load"

_BUNDLE_MARKER = "_BUNDLES"
_ARRIVAL_FIELD = StructField("arrived_us", LongType())
# Multiline CSV is not splittable, so one task reads each bundle. This keeps task sizes typical.
_RECORDS_PER_BUNDLE = 100_000
# Spark's CSV reader fails on wider records. Fields beyond the dataset schema are dropped anyway.
_FIELDS_PER_RECORD = 20_000


def _is_bundle_folder(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_BUNDLE_MARKER}")


class DeliveryStream(NamedTuple):
    """An input stream and the function that converts each micro-batch to raw rows."""

    stream: DataFrame
    to_raw: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def _parse_bundled_rows(
    reader: DataFrameReader | DataStreamReader, path: str, dataset: Dataset
) -> DataFrame:
    schema = StructType([_ARRIVAL_FIELD, *dataset.delivered_schema])
    bundles_df = reader.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n"
    )
    loaded_at = timestamp_micros(_ARRIVAL_FIELD.name).alias(LOADED_AT)
    return rename_headers(bundles_df, dataset).select(*dataset.columns, loaded_at)


def _parse_csv_rows(
    lines_df: DataFrame,
    dataset: Dataset,
    loaded_at: datetime,
    check_header: bool = False,
) -> DataFrame:
    records_df = assemble_records(lines_df).withColumn(
        "fields", split_fields(col("record"))
    )
    is_data = ~col("is_header")
    if check_header:
        is_invalid_header = col("is_header") & (col("fields") != lit(dataset.headers))
        error_message = concat(
            lit("the header does not conform to the dataset in "), "file"
        )
        is_data = when(is_invalid_header, raise_error(error_message)).otherwise(is_data)
    return records_df.where(is_data).select(
        *[
            field_value(get("fields", i)).alias(name)
            for i, name in enumerate(dataset.columns)
        ],
        lit(loaded_at).alias(LOADED_AT, metadata={_SINGLE_LOAD_KEY: True}),
    )


def is_single_load(raw_df: DataFrame) -> bool:
    """Return whether column metadata alone shows that all rows share one load timestamp."""
    return raw_df.schema[LOADED_AT].metadata.get(_SINGLE_LOAD_KEY, False)


def read_deliveries(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    loaded_at: datetime | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as raw rows.

    Large files are split across tasks. ``loaded_at`` defaults to the current time and is evaluated
    once, so it is the same in every output of a run. With ``check_header``, the read fails if a
    file's header does not match the dataset.
    """
    if not _is_bundle_folder(spark, path):
        lines_df = read_lines(spark.read, path)
        return _parse_csv_rows(
            lines_df, dataset, loaded_at or datetime.now(UTC), check_header
        )
    if loaded_at or check_header:
        raise ValueError(
            f"{path} holds bundles, which have their own times and no header"
        )
    return _parse_bundled_rows(spark.read, path, dataset)


def materialize_deliveries(
    spark: SparkSession, path: str, dataset: Dataset
) -> DataFrame:
    """Materialize the output of `read_deliveries` in scratch storage and log the row count."""
    raw_df, row_count = materialize_and_count(read_deliveries(spark, path, dataset))
    log.info("read %d rows", row_count)
    return raw_df


def read_delivery_stream(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int = 100_000
) -> DeliveryStream:
    """Stream CSV files as they arrive under a folder, parsing them like `read_deliveries`."""
    reader = files.build_stream_reader(spark, files_per_batch)
    if _is_bundle_folder(spark, path):
        return DeliveryStream(_parse_bundled_rows(reader, path, dataset))
    return DeliveryStream(
        read_lines(reader, path),
        lambda df: _parse_csv_rows(df, dataset, datetime.now(UTC)),
    )


def init_bundle_folder(spark: SparkSession, path: str) -> None:
    """Mark a new or empty folder as a bundle folder. Call this before streaming from it."""
    if _is_bundle_folder(spark, path):
        return
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} holds other files, so it cannot take bundles")
    files.write_text(spark, f"{path}/{_BUNDLE_MARKER}")


def restore_deliveries(archive_df: DataFrame, path: str) -> None:
    """Append archived deliveries (``arrived_at``, ``csv_text``) to a bundle folder.

    Small deliveries are compacted into shared bundles; large ones are split across several.
    """
    init_bundle_folder(archive_df.sparkSession, path)
    record = col("record")
    records_df = explode_data_records(archive_df, "arrived_at").withColumn(
        "record", escape_malformed_quotes(record)
    )
    lines_df = records_df.select(
        concat_ws(
            ",",
            unix_micros("arrived_at"),
            take_first_fields(record, _FIELDS_PER_RECORD),
        )
    )
    lines_df.write.option("maxRecordsPerFile", _RECORDS_PER_BUNDLE).mode("append").text(
        path
    )
