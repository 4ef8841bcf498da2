"""CSV exports. An export is a folder of part files, each with a header."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from veilhouse.session import RECOMMENDED_SPARK_CONF
from veilhouse.sources import files
from veilhouse.sources.joined_file import PIECES, can_join, joined_file
from veilhouse.sources.packed_text import gather_to_single_partition
from veilhouse.sources.parquet import create_empty_df

# RFC 4180 with no trimming or rounding, so values round-trip unchanged.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_ROLE = "role_name"
_EXPORT_ENTRY = re.compile(
    rf"part-.*\.csv(\.gz)?|{_ROLE}=.*|_SUCCESS|_temporary|{PIECES}[0-9a-f]{{32}}|\..*\.crc"
)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains non-export files, so a typo cannot overwrite unrelated data."""
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not _EXPORT_ENTRY.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(f"{path} is not an export: it holds {unexpected[0]}")


def _build_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    require_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite").options(
        **_DIALECT, partitionOverwriteMode="static"
    )


def write_csv_parts(rows: DataFrame, path: str) -> None:
    """Export ``rows`` in parallel, one file per task, overwriting any previous export."""
    _build_overwrite_writer(rows, path).csv(path)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Export ``rows`` as a single CSV file of any size. Empty input produces a header-only file.

    Scanning, masking and formatting run in parallel. Writing is also parallel on local or mounted
    disks and on file systems that support concatenation, such as HDFS. Elsewhere a file can have
    only one writer, so the formatted fields are compressed and shuffled to one task for writing.
    """
    spark = rows.sparkSession
    header = _to_csv_line(*map(lit, rows.columns))
    write = _write_in_parallel if can_join(spark, path) else _write_in_single_task
    if not files.size(spark, write(header, rows, path)):
        write_csv_parts(create_empty_df(spark, rows.schema), path)


def _to_csv_line(*values: Column | str) -> Column:
    return to_csv(struct(*values), {**_DIALECT, "header": "false"})


def _to_csv_columns(rows: DataFrame) -> DataFrame:
    """Format ``rows`` as string columns that exactly match `_to_csv_line` when joined by commas."""
    names = [f"field_{index}" for index in range(len(rows.columns))]
    # Spark formats a field differently if it is the first or only one on a line. Format the first
    # two together, and each remaining field with a dummy "0," prefix that is then stripped.
    remaining = [
        substr(_to_csv_line(lit(0), name), lit(3)).alias(name) for name in names[2:]
    ]
    return rows.toDF(*names).select(_to_csv_line(*names[:2]).alias("start"), *remaining)


def _write_in_parallel(header: Column, rows: DataFrame, path: str) -> str:
    spark = rows.sparkSession
    file_name = f"part-00000-{uuid.uuid4()}-c000.csv"
    lines_df = rows.select(_to_csv_line("*").alias("line"))
    # A partitioned write of an empty DataFrame replaces the previous export with an empty folder.
    empty_writer = _build_overwrite_writer(
        create_empty_df(spark, lines_df.schema).withColumn(_ROLE, lit("")), path
    )
    empty_writer.option(_MARK_SUCCESS, "false").partitionBy(_ROLE).text(path)

    (header_line,) = spark.range(1, numPartitions=1).select(header).first()
    with joined_file(spark, path, file_name) as parts_path:
        files.write_text(spark, f"{parts_path}/0-header", f"{header_line}\n")
        lines_df.write.option("maxRecordsPerFile", 0).mode("append").text(
            parts_path, compression="none"
        )
    files.write_text(spark, f"{path}/_SUCCESS")
    return f"{path}/{file_name}"


def _write_in_single_task(header: Column, rows: DataFrame, path: str) -> str:
    spark = rows.sparkSession
    fields_df = gather_to_single_partition(_to_csv_columns(rows))
    line = concat_ws(",", *fields_df.columns)
    text = concat_ws("\n", when(monotonically_increasing_id() == 0, header), line)
    _build_overwrite_writer(fields_df.select(text), path).option(
        "maxRecordsPerFile", 0
    ).text(path)

    (part_file,) = (
        name for name in files.list_names(spark, path) if name.startswith("part-")
    )
    csv_path = f"{path}/{part_file.removesuffix('.txt')}.csv"
    files.move(spark, f"{path}/{part_file}", csv_path)
    return csv_path


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers to avoid the default sort by role and its disk spill."""
    if int(spark.conf.get(_OPEN_FILES)):
        yield
        return
    spark.conf.set(_OPEN_FILES, RECOMMENDED_SPARK_CONF[_OPEN_FILES])
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, "0")


def write_role_folders(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Export each role's rows to ``path/role_name=<role>``, overwriting any previous export.

    If ``compressed``, the files are ``.csv.gz``.
    """
    writer = _build_overwrite_writer(rows, path).options(**_GZIP if compressed else {})
    with _use_concurrent_writers(rows.sparkSession):
        writer.partitionBy(_ROLE).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export. Empty strings become null; all other values round-trip unchanged."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names)
