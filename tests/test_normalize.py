"""Tests for column renaming, type casting and schema conformance."""

from datetime import date

from tests.support import (
    at,
    create_df,
    create_raw_df,
    raw_review,
    records,
    review,
    create_stored_df,
    sorted_tuples,
)
from veilhouse.operators.normalize import (
    normalize,
    rename_headers,
    to_curated,
    to_stored,
    with_day,
)
from veilhouse.presets import REVIEWS


def test_rename_headers_preserves_column_order(spark):
    source_df = create_df(spark, [], REVIEWS.delivered_schema)
    assert rename_headers(source_df, REVIEWS).columns == REVIEWS.columns


def test_normalize_skips_missing_columns_and_keeps_unknown_columns(spark):
    df = create_df(spark, [("x", " 4.5")], "Notes string, `Review Rating` string")
    assert records(normalize(df, REVIEWS)) == [{"Notes": "x", "review_rating": 4}]


def test_normalize_keeps_all_rows_and_is_idempotent(spark):
    malformed = raw_review(None, review_rating="five", review_date="soon")
    typed_df = normalize(
        normalize(create_raw_df(spark, raw_review(), malformed, malformed), REVIEWS),
        REVIEWS,
    )
    assert sorted_tuples(typed_df, "review_rating", "review_date") == [
        (None, None),
        (None, None),
        (4, at("2025-03-01 09:00")),
    ]


def test_to_stored_converts_raw_row_to_stored_schema(spark):
    assert records(to_stored(create_raw_df(spark, raw_review()), REVIEWS)) == [review()]


def test_ingestion_date_is_always_derived_from_load_time(spark):
    stale_df = create_stored_df(spark, review(ingestion_date=date(2020, 1, 1)))
    assert sorted_tuples(with_day(stale_df), "ingestion_date") == [(date(2025, 3, 10),)]


def test_to_curated_drops_null_keys_and_casts_timestamps_to_dates(spark):
    curated_df = to_curated(create_stored_df(spark, review(""), review(None)), REVIEWS)
    assert curated_df.columns == [*REVIEWS.columns, "last_updated"]
    assert sorted_tuples(curated_df, "review_id", "review_date", "last_updated") == [
        ("", date(2025, 3, 1), date(2025, 3, 10))
    ]
