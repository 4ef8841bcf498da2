"""Tests that a merge compares stored rows by timestamp, and by content only when necessary."""

import re

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    at,
    row_multiset,
    list_data_files,
    jobs_started,
    plans_written,
    review,
    session_with_conf,
    create_stored_df,
    sorted_tuples,
)
from veilhouse import Store, merge_latest
from veilhouse.jobs import upsert
from veilhouse.operators.joins import measure_broadcast_bytes
from veilhouse.operators.places import scan_join

EARLY, LATE = at("2025-03-10"), at("2025-03-20")


@pytest.fixture(params=[{}, LARGE_TABLE_CONF], ids=["small", "large"])
def store(spark, tmp_path, request) -> Store:
    return Store(session_with_conf(spark, request.param), f"{tmp_path}/table")


def merge(store: Store, stored: list[dict], batch: list[dict]) -> list[tuple]:
    """Merge ``batch`` into a table seeded with the ``stored`` rows and return the change log."""
    store.table.replace_days(create_stored_df(store.spark, *stored))
    n_bytes = merge_latest(
        store, create_stored_df(store.spark, *batch), f"{store.path}_log"
    )
    change_log_df = store.spark.read.parquet(f"{store.path}_log")
    assert n_bytes == measure_broadcast_bytes(change_log_df)
    return sorted_tuples(change_log_df)


def test_merge_finds_latest_rows_in_one_column_pruned_scan_of_older_partitions(
    store, monkeypatch
):
    scanned_files = []
    original_days_of = upsert.days_of

    def spy_days_of(df):
        scanned_files.extend(df.inputFiles())
        return original_days_of(df)

    monkeypatch.setattr(upsert, "days_of", spy_days_of)
    stored = [review(key, last_updated=EARLY) for key in ("edited", "kept")]
    update = review("edited", last_updated=LATE)
    stale = review("kept", last_updated=LATE, review_date=at("2025-02-01"))
    with plans_written("parquet") as plans:
        assert merge(store, stored, [update, stale]) == [("edited", "updated")]

    assert row_multiset(store.rows()) == row_multiset([update, stored[1]])
    assert not [path for path in scanned_files if store.path in path]
    (comparison_plan,) = [plan for plan in plans if "is_held" in plan]
    scans = re.findall("ReadSchema: (.*)", comparison_plan)
    columns_read = [
        [name for name in store.table.schema.names if name in scan] for scan in scans
    ]
    assert ["review_id", "review_date", "last_updated"] in columns_read


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"ingestion_date": EARLY.date()},
        {"ingestion_date": EARLY.date(), "last_updated": None},
    ],
    ids=["on the day of the load", "on another day", "without a load time"],
)
def test_merge_breaks_timestamp_ties_by_content(store, changes):
    titles = {"greater": "Good", "less": "Bad", "untitled": None}
    stored = [review(key, last_updated=LATE) | changes for key in titles]
    batch = [
        row | {"review_title": title, "ingestion_date": LATE.date()}
        for row, title in zip(stored, titles.values())
    ]
    assert merge(store, stored, batch) == [("greater", "updated")]
    assert row_multiset(store.rows()) == row_multiset([batch[0], *stored[1:]])


def test_merge_deduplicates_to_latest_row_and_preserves_stored_null_keys(store):
    latest = review(
        last_updated=at("2025-03-11"), review_date=None, review_content=None
    )
    unaffected = [review(None), review("twice")] * 2
    new_row = review("", last_updated=LATE)
    batch = [review(last_updated=LATE), review(None, last_updated=LATE), new_row] * 2

    change_log = merge(store, [review(), latest, latest, *unaffected], batch)
    assert change_log == [("", "inserted"), ("r1", "updated")]
    assert row_multiset(store.rows()) == row_multiset([latest, new_row, *unaffected])


@pytest.mark.parametrize("batch", [[], [review(None)]], ids=["empty", "without keys"])
def test_empty_or_null_key_batch_rewrites_no_files(store, tmp_path, batch):
    store.table.replace_days(create_stored_df(store.spark, review(), review()))
    create_stored_df(store.spark, *batch).write.parquet(f"{tmp_path}/batch")
    files_before = list_data_files(store.path)
    assert merge_latest(store, store.spark.read.parquet(f"{tmp_path}/batch")) == 0
    assert list_data_files(store.path) == files_before


def test_scan_join_skips_hot_key_detection_for_unique_keys(spark, tmp_path):
    session = session_with_conf(spark, LARGE_TABLE_CONF)
    session.range(10).write.mode("append").parquet(str(tmp_path))
    scan_df = session.read.parquet(str(tmp_path))
    other_df = session.range(2)

    with jobs_started(spark) as jobs_without_hint:
        scan_join(scan_df, other_df, ["id"], "left_semi", 80)
    with jobs_started(spark) as jobs_with_hint:
        joined_df = scan_join(scan_df, other_df, ["id"], "left_semi", 80, n_rows=1)
    assert len(jobs_with_hint) < len(jobs_without_hint)
    assert sorted_tuples(joined_df) == [(0,), (1,)]
