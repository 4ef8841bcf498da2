"""Tests for batch validation, quality gates and quarantine replay. Invalid rows are synthetic."""

from datetime import date

from tests.support import (
    at,
    row_multiset,
    crash_in,
    create_raw_df,
    raw_review,
    review,
    create_stored_df,
    sorted_tuples,
)
from veilhouse.jobs.ingest import load_batch
from veilhouse.jobs.quality import publish_if_clean, replay_quarantine, validate_batch
from veilhouse.sources.day_table import DayPartitionedTable

MISFORMATTED_REVIEW = raw_review(
    "slipped", email_address=" ada@post.example\n", review_date=" 01/03/2025"
)
REPAIRED_REVIEW = review("slipped", review_date=at("2025-03-01"))


def test_every_row_is_either_passed_or_quarantined(spark, store, tmp_path):
    raw_df = create_raw_df(spark, *map(raw_review, ["a", "b", "b", None]))
    assert validate_batch(store, raw_df, str(tmp_path / "passed")).count() == 4
    assert sorted_tuples(spark.read.parquet(str(tmp_path / "passed")), "review_id") == [
        ("a",)
    ]
    assert row_multiset(store.quarantine.read(), "failed_rules") == {
        ("id_unique",): 2,
        ("id_present",): 1,
    }


def test_partition_failing_quality_gate_does_not_overwrite_existing_data(spark, store):
    load_times = [at(f"2025-03-1{n}") for n in range(3)]
    store.table.replace_days(
        create_stored_df(spark, *[review("old", last_updated=t) for t in load_times])
    )
    one_quarter_invalid = [
        raw_review(key, last_updated=load_times[0]) for key in ("a", "a", "b", None)
    ]
    one_third_invalid = [
        raw_review(key, last_updated=load_times[1]) for key in ("c", "d", None)
    ]

    assert sorted_tuples(
        publish_if_clean(
            store, create_raw_df(spark, *one_quarter_invalid, *one_third_invalid)
        )
    ) == [
        (date(2025, 3, 10), "published", 4, 1, 3),
        (date(2025, 3, 11), "held", 3, 1, 1),
        (date(2025, 3, 12), "untouched", 0, 0, 1),
    ]
    replay_quarantine(store)
    assert row_multiset(store.rows(), "review_id") == {
        ("a",): 2,
        ("b",): 1,
        ("old",): 2,
    }
    assert row_multiset(store.quarantine.read(), "failed_rules") == {
        ("id_present",): 2,
        ("day_held",): 2,
    }


def test_replay_loads_repaired_rows_and_leaves_unrepairable_rows_unchanged(
    spark, store
):
    unrepairable = MISFORMATTED_REVIEW | {
        "review_id": "hopeless",
        "review_rating": "five",
    }
    load_batch(
        store,
        create_raw_df(spark, raw_review("good"), MISFORMATTED_REVIEW, unrepairable),
    )
    for _ in range(2):
        replay_quarantine(store)
        assert row_multiset(store.rows()) == row_multiset(
            [review("good"), REPAIRED_REVIEW]
        )
        assert row_multiset(
            store.quarantine.read().select(*unrepairable)
        ) == row_multiset([unrepairable])


def test_replay_after_crash_does_not_duplicate_rows(spark, store):
    load_batch(store, create_raw_df(spark, MISFORMATTED_REVIEW))
    with crash_in(DayPartitionedTable, "replace_days"):
        replay_quarantine(store)
    replay_quarantine(store)
    assert row_multiset(store.rows()) == row_multiset([REPAIRED_REVIEW])
    assert store.quarantine.read().count() == 0
