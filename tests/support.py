"""Helpers for building small DataFrames and inspecting results. All people and texts are fictional."""

import csv
import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilhouse.plans.tables import SCHEMAS
from veilhouse.presets import REVIEWS

# Force small inputs through the code paths intended for very large tables.
LARGE_TABLE_CONF = {
    "spark.veilhouse.hotKeyRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Session settings that must not affect any result.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "INT96",
}


def session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def raw_review(review_id: str | None = "r1", **changes) -> dict:
    """Build a raw review that passes every validation rule."""
    return {
        "review_id": review_id,
        "reviewer_name": "Ada Quill",
        "review_title": "Fine",
        "review_rating": "4",
        "review_content": "It all went well.",
        "review_ip_address": "10.1.2.3",
        "business_id": "b1",
        "business_name": "Quill Bakery",
        "reviewer_id": "u1",
        "email_address": "ada@post.example",
        "reviewer_country": "Velkland",
        "review_date": "2025-03-01 09:00:00",
        "last_updated": at("2025-03-10 12:00"),
        **changes,
    }


def review(review_id: str | None = "r1", **changes) -> dict:
    """Build the same review as ``raw_review``, in the stored schema."""
    row = (
        raw_review(review_id, review_rating=4, review_date=at("2025-03-01 09:00"))
        | changes
    )
    return {**row, "ingestion_date": row["last_updated"].date(), **changes}


def make_access_request(
    request_id: int, role_name: str | None = "legal", **changes
) -> dict:
    """Build an access request with no filters by default."""
    return {
        "request_id": request_id,
        "requested_at": at("2025-03-20 12:00"),
        "client_ip": "192.0.2.1",
        "role_name": role_name,
        **changes,
    }


def make_erasure_request(
    erasure_id: int, reviewer_id: str | None = None, email: str | None = None
) -> dict:
    return {
        "erasure_id": erasure_id,
        "received_at": at("2025-03-25 12:00"),
        "reviewer_id": reviewer_id,
        "email_address": email,
    }


def delivery(
    file_id: int, text: str, arrived_at: datetime = at("2025-03-10 12:00")
) -> dict:
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "arrived_at": arrived_at,
        "csv_text": text,
    }


def csv_text(
    rows: Iterable[Mapping], columns: Sequence[str] = REVIEWS.columns, **dialect
) -> str:
    """Format raw reviews as a CSV delivery, with column display names in the header."""
    headers = dict(zip(REVIEWS.columns, REVIEWS.headers))
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow([headers.get(name, name) for name in columns])
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_arrow_table(
    rows: Iterable[Mapping | tuple], schema: StructType | str
) -> pa.Table:
    struct = to_struct_type(schema)
    row_dicts = [
        dict(zip(struct.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), to_struct_type(schema)
    )


def create_stored_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, rows, REVIEWS.stored_schema)


def create_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, rows, REVIEWS.raw_schema)


def create_request_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["access_requests"])


def create_erasure_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["erasure_requests"])


def create_archive_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["review_files"])


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def row_multiset(rows: DataFrame | Iterable[Mapping], *columns: str) -> Counter:
    """Count the occurrences of each row, or of each combination of values in ``columns``."""
    row_dicts = records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(row[name] for name in columns or sorted(row)) for row in row_dicts
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows, or just ``columns``, as tuples in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in records(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in sorted_tuples(df, column)]


def evaluate_column_function(
    spark: SparkSession, function, inputs: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    result: Column = function(col("value"))
    return {
        row["value"]: row["result"] for row in records(df.withColumn("result", result))
    }


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def plans_written(file_format: str) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame that the block writes in ``file_format``."""
    plans = []
    original_write = getattr(DataFrameWriter, file_format)

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, file_format, capture_plan_and_write)
        yield plans


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs the block started."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def session_with_mount_table(
    spark: SparkSession, directory: Path
) -> tuple[SparkSession, str]:
    """Return a session with ``directory`` in a Hadoop ViewFS mount table, and the mount URI."""
    mount_table = f"mounts{uuid.uuid4().hex}"
    session = session_with_conf(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": directory.as_uri()}
    )
    return session, f"viewfs://{mount_table}/data"


def list_data_files(directory: Path | str, suffix: str = "parquet") -> list[Path]:
    return sorted(Path(directory).rglob(f"part-*.{suffix}"))


def read_csv_export(directory: Path | str) -> list[dict]:
    """Read a CSV export with Python's ``csv`` module, independently of Spark."""
    rows = []
    for path in list_data_files(directory, "csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@contextmanager
def unreadable(*paths: Path) -> Iterator[None]:
    """Temporarily corrupt data files to verify that the block neither reads nor replaces them."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def crash_in(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``owner.name`` to crash after ``after_calls`` calls, and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, call_or_crash)
        yield
