"""Tests for selecting the latest version of a review and building its version history."""

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    at,
    row_multiset,
    records,
    review,
    session_with_conf,
    create_stored_df,
    sorted_tuples,
)
from veilhouse.operators.versions import (
    select_current_columns,
    get_current_records,
    drop_redelivered_rows,
    keep_latest_versions,
    build_version_history,
)
from veilhouse.presets import REVIEWS

LATER = at("2025-03-12")


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"review_date": at("2025-03-02")}, {"last_updated": LATER}),
        ({"review_date": None}, {"review_date": at("2025-03-09")}),
        ({"last_updated": LATER}, {"reviewer_name": "Zed"}),
        ({"reviewer_name": ""}, {"reviewer_name": None, "review_title": "Zed"}),
        ({"review_title": "\U0001f600"}, {"review_title": "\uff5e"}),
    ],
    ids=["written later", "undated", "loaded later", "null lowest", "by code point"],
)
def test_latest_version_is_independent_of_input_order(spark, winner, loser):
    versions = [review(**winner), review(**loser), review(**loser)]
    for rows in (versions, versions[::-1]):
        assert records(
            keep_latest_versions(create_stored_df(spark, *rows), REVIEWS)
        ) == [review(**winner)]


def test_null_keys_are_grouped_but_excluded_from_current_records(spark):
    df = create_stored_df(
        spark, review(None), review(None, review_title="Other"), review("r1")
    )
    assert sorted_tuples(keep_latest_versions(df, REVIEWS), "review_id") == [
        (None,),
        ("r1",),
    ]
    assert sorted_tuples(get_current_records(df, REVIEWS), "review_id") == [("r1",)]


def test_drop_redelivered_rows_keeps_earliest_load(spark):
    expected = [review(), review(review_title=""), review(review_title=None)]
    duplicates = [review(), review(review_title=None, last_updated=LATER)]
    assert row_multiset(
        drop_redelivered_rows(create_stored_df(spark, *duplicates, *expected), REVIEWS)
    ) == row_multiset(expected)


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF], ids=["ordinary", "hot"])
def test_history_has_one_version_per_change(spark, settings):
    days = [at(f"2025-03-1{n}") for n in range(4)]
    df = create_stored_df(
        session_with_conf(spark, settings),
        review(last_updated=days[0]),
        review(last_updated=days[1]),
        review(last_updated=days[2], review_rating=1, review_title=None),
        review(last_updated=days[3]),
        review(last_updated=days[3], review_rating=2),
    )
    assert sorted_tuples(build_version_history(df, REVIEWS, ["review_rating"])) == [
        ("r1", 1, 4, days[0], days[2], None),
        ("r1", 2, 1, days[2], days[3], "review_title,review_rating"),
        ("r1", 3, 4, days[3], None, "review_title,review_rating"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["few ties", "many ties"]
)
def test_select_current_columns_matches_full_row_ranking(spark, settings):
    rows = [
        review("by content", review_content="z", review_rating=1),
        review("by content", review_title="Awful", review_rating=5),
        review("by null", reviewer_name=None, review_rating=5),
        review("by null", review_rating=None),
        review("by time", review_rating=2, last_updated=LATER),
        *[review(key) for key in ("by time", "copies", "copies", None)],
    ]
    stored_df = create_stored_df(session_with_conf(spark, settings), *rows)
    actual = sorted_tuples(
        select_current_columns(stored_df, REVIEWS, ["review_rating"])
    )
    assert actual == [
        ("by content", 1),
        ("by null", None),
        ("by time", 2),
        ("copies", 4),
    ]
    assert actual == sorted_tuples(
        get_current_records(stored_df, REVIEWS), "review_id", "review_rating"
    )
