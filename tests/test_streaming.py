"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import (
    to_struct_type,
    at,
    row_multiset,
    csv_text,
    list_data_files,
    make_erasure_request,
    create_erasure_df,
    create_df,
    raw_review,
    review,
    create_stored_df,
    sorted_tuples,
    unreadable,
    values,
)
from veilhouse.plans.tables import SCHEMAS
from veilhouse.presets import REVIEW_POLICY, REVIEW_RULES, REVIEWS
from veilhouse.sources.deliveries import read_delivery_stream
from veilhouse.streaming import reviews as review_streams
from veilhouse.streaming.runner import StreamJob, read_parquet_stream


@dataclass
class Inbox:
    spark: SparkSession
    path: Path
    table: str

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, str(self.path), to_struct_type(SCHEMAS[self.table])
        )

    def deliver(self, *rows: dict) -> None:
        create_df(self.spark, rows, SCHEMAS[self.table]).write.mode("append").parquet(
            str(self.path)
        )


@pytest.fixture
def reviews(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "reviews", "raw_reviews")


@pytest.fixture
def calls(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "calls", "access_requests")


@pytest.fixture
def run_twice(tmp_path):
    """Process available data, then rerun as if the job crashed before committing its last batch."""

    def run(job: StreamJob) -> DataFrame:
        checkpoint = tmp_path / "checkpoint"
        job.catch_up(str(checkpoint))
        last_commit = max(
            (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        job.catch_up(str(checkpoint))
        assert last_commit.exists()
        return job.output()

    return run


def test_same_day_files_are_appended_exactly_once(spark, store, tmp_path, run_twice):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = review_streams.append_valid(
        read_delivery_stream(spark, str(input_dir), REVIEWS), store
    )
    for name, mtime in (
        ("first.csv", at("2025-03-10")),
        ("second.csv", at("2020-01-01")),
    ):
        (input_dir / name).write_text(
            csv_text([raw_review("a"), raw_review(name), raw_review(None)])
        )
        os.utime(input_dir / name, (mtime.timestamp(), mtime.timestamp()))
        run_twice(job)
    assert values(store.rows(), "review_id") == ["a", "a", "first.csv", "second.csv"]
    assert values(store.quarantine.read(), "failed_rules") == ["id_present"] * 2


def test_upsert_ignores_late_arriving_older_version(store, reviews, run_twice):
    job = review_streams.upsert_latest(reviews.stream(), store)
    reviews.deliver(raw_review("a"), raw_review("b"), raw_review(None))
    run_twice(job)
    late_ts = at("2025-03-20")
    reviews.deliver(
        raw_review("a", review_date="2025-02-01", last_updated=late_ts),
        raw_review("b", review_rating="1", last_updated=late_ts),
    )
    expected = [review("a"), review("b", review_rating=1, last_updated=late_ts)]
    assert row_multiset(run_twice(job)) == row_multiset(expected)


def test_drops_duplicates_regardless_of_lateness(reviews, tmp_path, run_twice):
    job = review_streams.append_deduplicated(
        reviews.stream(), REVIEWS, str(tmp_path / "out")
    )
    reviews.deliver(*[raw_review(None)] * 50)
    run_twice(job)
    reviews.deliver(raw_review(None, last_updated=at("2035-01-01")), raw_review(""))
    assert values(run_twice(job), "review_id") == [None, ""]


def test_masked_stream_applies_new_erasure_requests(
    spark, reviews, tmp_path, run_twice
):
    erasures = []
    job = review_streams.append_masked(
        reviews.stream(),
        lambda: create_erasure_df(spark, *erasures),
        REVIEWS,
        REVIEW_POLICY,
        "analytics",
        str(tmp_path / "feed"),
    )
    reviews.deliver(raw_review("before"))
    run_twice(job)
    erasures.append(make_erasure_request(1, email=" ADA@post.example"))
    reviews.deliver(raw_review("after"), raw_review("other", email_address=None))
    assert sorted_tuples(run_twice(job), "review_id", "reviewer_name") == [
        ("before", "[REDACTED]"),
        ("other", "[REDACTED]"),
    ]


def test_late_row_updates_window_aggregates(reviews, tmp_path, run_twice):
    job = review_streams.monitor_quality(
        reviews.stream(), REVIEW_RULES, str(tmp_path / "out")
    )
    future_row = raw_review(last_updated=at("2026-01-01"))
    reviews.deliver(*map(raw_review, ["a", "a", "b", None]), future_row)
    assert values(run_twice(job), "alert") == [False] * 4
    reviews.deliver(raw_review(None, last_updated=at("2025-03-10 15:00")))
    assert sorted_tuples(run_twice(job))[:3] == [
        (at("2025-03-10 09:00"), 4, 1, False),
        (at("2025-03-10 12:00"), 5, 2, True),
        (at("2025-03-10 15:00"), 1, 1, True),
    ]


def test_upsert_defers_table_merge_until_batch_threshold(
    spark, store, reviews, run_twice
):
    other_rows = [
        review(f"r{day}", last_updated=at(f"2025-03-{day}")) for day in (11, 12)
    ]
    store.table.replace_days(create_stored_df(spark, review("a"), *other_rows))
    first_file, *other_files = list_data_files(store.path)
    job = review_streams.upsert_latest(reviews.stream(), store, settle_every=2)
    update = {"review_title": "Edited", "last_updated": at("2025-03-20")}

    reviews.deliver(raw_review("a", **update))
    with unreadable(first_file, *other_files):
        run_twice(job)
    assert row_multiset(job.output()) == row_multiset(
        [review("a", **update), *other_rows]
    )

    reviews.deliver(raw_review("a", **update))
    assert (
        row_multiset(run_twice(job))
        == row_multiset(store.rows())
        == row_multiset([review("a", **update), *other_rows])
    )
    assert list_data_files(store.path)[:2] == other_files
