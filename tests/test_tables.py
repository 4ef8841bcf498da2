"""Tests for day-partitioned tables, snapshot tables and scratch storage."""

from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, date_add, lit, raise_error

from tests.support import (
    at,
    row_multiset,
    crash_in,
    list_data_files,
    review,
    session_with_conf,
    create_stored_df,
)
from veilhouse.concurrency import run_in_parallel
from veilhouse.presets import REVIEWS
from veilhouse.sources import files
from veilhouse.sources.config_tables import MAX_CONFIG_ROWS, collect_config_rows
from veilhouse.sources.day_table import DayPartitionedTable, SchemaMismatch
from veilhouse.sources.scratch import materialize, scratch_scope
from veilhouse.sources.snapshot_table import SnapshotTable

MONDAY_ROWS = [review("a"), review("a"), review(None)]
TUESDAY_ROWS = [review("a", last_updated=at("2025-03-11"))]
NEW_TUESDAY_ROWS = [review("b", last_updated=at("2025-03-11 18:00"))]
WEDNESDAY_ROWS = [review("c", last_updated=at("2025-03-12"))]


def test_replace_days_overwrites_only_partitions_in_batch(spark, store):
    store.table.replace_days(create_stored_df(spark, *MONDAY_ROWS, *TUESDAY_ROWS))
    monday_files = list_data_files(store.table.folder(date(2025, 3, 10)))

    for _ in range(2):
        result = store.table.replace_days(
            create_stored_df(spark, *NEW_TUESDAY_ROWS, *WEDNESDAY_ROWS)
        )
        assert result == ([date(2025, 3, 11), date(2025, 3, 12)], 2)
        assert row_multiset(store.rows()) == row_multiset(
            MONDAY_ROWS + NEW_TUESDAY_ROWS + WEDNESDAY_ROWS
        )
    assert monday_files == list_data_files(store.table.folder(date(2025, 3, 10))) != []


def test_empty_batch_creates_table_and_preserves_existing_rows(spark, store):
    store.table.replace_days(create_stored_df(spark))
    assert store.rows().count() == 0
    store.table.replace_days(create_stored_df(spark, *MONDAY_ROWS))
    store.table.replace_days(create_stored_df(spark))
    assert row_multiset(store.rows()) == row_multiset(MONDAY_ROWS)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.table.replace_days(create_stored_df(spark, *MONDAY_ROWS))
    failing_df = store.rows().withColumn(
        "review_title", raise_error("lost task").cast("string")
    )
    with pytest.raises(Exception, match="lost task"):
        store.table.replace_days(failing_df, regroup=False)
    assert row_multiset(store.rows()) == row_multiset(MONDAY_ROWS)


def test_rejects_batch_with_mismatched_schema(spark, store):
    df = create_stored_df(spark, *MONDAY_ROWS)
    wrong_type_df = df.withColumn("review_rating", col("review_rating").cast("long"))
    for batch_df in (
        wrong_type_df,
        df.drop("review_title"),
        df.withColumn("extra", lit(1)),
    ):
        with pytest.raises(SchemaMismatch):
            store.table.replace_days(batch_df)
    assert not store.table.exists()


def test_rejects_write_to_table_with_mismatched_schema(spark, store):
    df = create_stored_df(spark, *MONDAY_ROWS)
    df.drop("review_title").write.partitionBy("ingestion_date").parquet(store.path)
    with pytest.raises(SchemaMismatch, match="review_title"):
        store.table.replace_days(df)


def test_empty_partition_dir_from_crash_does_not_block_writes(spark, store):
    Path(store.table.folder(date(2025, 3, 9))).mkdir(parents=True)
    store.table.replace_days(create_stored_df(spark, *MONDAY_ROWS))
    assert row_multiset(store.rows()) == row_multiset(MONDAY_ROWS)


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = session_with_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    )
    partition_date = date_add(lit(date(2025, 3, 10)), (col("id") < 10).cast("int"))
    df = session.range(200_000, numPartitions=8).withColumn(
        "ingestion_date", partition_date
    )
    table = DayPartitionedTable(session, str(tmp_path), df.schema)
    table.replace_days(df)
    assert len(list_data_files(table.folder(date(2025, 3, 10)))) >= 4
    assert len(list_data_files(table.folder(date(2025, 3, 11)))) == 1


def test_writes_bloom_filters_for_reviewer_id_and_email(spark, store):
    rows = [
        review(reviewer_id=f"u{n}", email_address=f"u{n}") for n in range(0, 2000, 2)
    ]
    store.table.replace_days(create_stored_df(spark, *rows))
    (part_file,) = list_data_files(store.path)
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, ?, ?)"
    for column in ("reviewer_id", "email_address"):
        assert duckdb.execute(
            probe_sql, [str(part_file), column, "u500"]
        ).fetchall() == [(False,)]
        assert duckdb.execute(
            probe_sql, [str(part_file), column, "u501"]
        ).fetchall() == [(True,)]


def test_interrupted_append_recovers_without_duplicates(spark, store):
    store.table.replace_days(create_stored_df(spark, *MONDAY_ROWS, *TUESDAY_ROWS))
    batch_df = create_stored_df(spark, *NEW_TUESDAY_ROWS, *WEDNESDAY_ROWS)
    with crash_in(files, "_rename", after_calls=1):
        store.table.append_once(batch_df, "batch-1")
    for _ in range(2):
        store.table.append_once(batch_df, "batch-1")
    assert row_multiset(store.rows()) == row_multiset(
        MONDAY_ROWS + TUESDAY_ROWS + NEW_TUESDAY_ROWS + WEDNESDAY_ROWS
    )


@pytest.fixture
def snapshots(spark, tmp_path) -> SnapshotTable:
    table = SnapshotTable(spark, str(tmp_path), REVIEWS.stored_schema)
    table.replace_days(create_stored_df(spark, *MONDAY_ROWS, *TUESDAY_ROWS))
    return table


def test_readers_have_snapshot_isolation(spark, snapshots):
    before_df = snapshots.read()
    version = snapshots.replace_days(
        create_stored_df(spark, *NEW_TUESDAY_ROWS, *WEDNESDAY_ROWS)
    )
    assert row_multiset(before_df) == row_multiset(MONDAY_ROWS + TUESDAY_ROWS)
    assert row_multiset(snapshots.read()) == row_multiset(
        MONDAY_ROWS + NEW_TUESDAY_ROWS + WEDNESDAY_ROWS
    )
    (superseded_dir,) = snapshots.superseded_folders(version)
    assert superseded_dir.endswith("version=0/ingestion_date=2025-03-11")


def test_uncommitted_write_is_never_visible(spark, snapshots):
    with crash_in(files, "move"):
        snapshots.replace_days(create_stored_df(spark, *NEW_TUESDAY_ROWS))
    assert row_multiset(snapshots.read()) == row_multiset(MONDAY_ROWS + TUESDAY_ROWS)
    for _ in range(2):
        assert (
            snapshots.replace_days(
                create_stored_df(spark, *WEDNESDAY_ROWS), token="batch-1"
            )
            == 1
        )
    assert row_multiset(snapshots.read()) == row_multiset(
        MONDAY_ROWS + TUESDAY_ROWS + WEDNESDAY_ROWS
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    def create_scratch_dir() -> Path:
        part_file = materialize(spark.range(3)).inputFiles()[0]
        return Path(part_file.removeprefix("file://")).parent

    outer_dir = create_scratch_dir()
    with scratch_scope():
        inner_dirs = [create_scratch_dir(), *run_in_parallel(spark, create_scratch_dir)]
        assert all(path.exists() for path in inner_dirs)
    assert outer_dir.exists()
    assert not any(path.exists() for path in inner_dirs)
    assert str(outer_dir.parent) in spark.sparkContext.getCheckpointDir()


def test_rejects_config_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1))


def test_duplicates_do_not_count_towards_config_row_limit(spark):
    assert (
        len(
            collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1).select(col("id") % 17))
        )
        == 17
    )
