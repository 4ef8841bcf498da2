"""Check approximate reports and the day index against exact results, within their error bounds."""

import hashlib
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    row_multiset,
    create_df,
    records,
    review,
    create_stored_df,
    sorted_tuples,
)
from veilhouse.jobs.day_index import find_candidate_days, write_day_index
from veilhouse.reports import estimates


def build_skewed_rows() -> list[dict]:
    """Build rows with hot, null and empty reviewer IDs, date gaps and null or future dates."""
    rng, rows = random.Random(0), []
    for i in range(20_000):
        loaded_at = at("2025-01-01 12:00") + timedelta(
            days=rng.choice([0, 0, 0, 1, 29, 30, 31, 70])
        )
        written_at = loaded_at - timedelta(seconds=rng.expovariate(1e-5) - 5000)
        reviewer_id = rng.choices(
            [f"u{rng.randrange(30_000)}", "hot", None, ""], [66, 30, 3, 1]
        )[0]
        review_id = (
            "placeholder" if i % 200 == 0 else "rare" if i % 450 == 1 else f"r{i}"
        )
        rows.append(
            review(
                review_id,
                reviewer_id=reviewer_id,
                reviewer_country=rng.choice(["Velkland", "Velkland", "velkland", None]),
                review_date=rng.choice([written_at] * 9 + [None]),
                last_updated=loaded_at,
            )
        )
    return [*rows, review(reviewer_country="Nobody's", reviewer_id=None)]


@pytest.fixture(scope="module", params=["built", "sample"])
def rows(request, data_root) -> list[dict]:
    if request.param == "built":
        return build_skewed_rows()
    return pq.read_table(data_root / "sf0.01" / "stored_reviews.parquet").to_pylist()


@pytest.fixture(scope="module")
def stored(spark, rows):
    return create_stored_df(spark, *rows)


def test_rolling_reviewer_estimates_are_within_tolerance(rows, stored):
    reviewers = defaultdict(list)
    for row in rows:
        reviewers[row["reviewer_country"], row["ingestion_date"]].append(
            row["reviewer_id"]
        )
    actual = sorted_tuples(estimates.estimate_rolling_reviewers(stored))
    assert Counter(row[:2] for row in actual) == Counter(reviewers.keys())
    for country, day, n_rows, estimate in actual:
        window = [
            reviewer
            for offset in range(30)
            for reviewer in reviewers[country, day - timedelta(offset)]
        ]
        exact_count = len(set(window) - {None})
        assert n_rows == len(window)
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_lag_percentiles_are_observed_values_within_rank_tolerance(rows, stored):
    lags_by_day = defaultdict(list)
    for row in rows:
        if row["review_date"] and row["review_date"] <= row["last_updated"]:
            lag = row["last_updated"] - row["review_date"]
            lags_by_day[row["ingestion_date"]].append(lag // timedelta(seconds=1))
    actual = records(estimates.estimate_ingestion_lag(stored))
    assert sorted(row["ingestion_date"] for row in actual) == sorted(lags_by_day)
    for row in actual:
        exact_lags = sorted(lags_by_day[row["ingestion_date"]])
        assert (row["n_rows"], row["max_lag"]) == (len(exact_lags), exact_lags[-1])
        for percentile in (50, 90, 99):
            estimate = row[f"lag_p{percentile}"]
            assert estimate in exact_lags
            assert (
                bisect_left(exact_lags, estimate) / len(exact_lags)
                <= percentile / 100 + 0.005
            )
            assert (
                bisect_right(exact_lags, estimate) / len(exact_lags)
                >= percentile / 100 - 0.005
            )


def test_finds_all_frequent_values_and_excludes_rare_values(rows, stored):
    columns = ["review_id", "reviewer_id", "email_address"]
    exact_counts = Counter(
        (column, hashlib.sha256(row[column].encode()).hexdigest())
        for row in rows
        for column in columns
        if row[column] is not None
    )
    actual = {
        row[:2]: row[2]
        for row in sorted_tuples(estimates.find_frequent_values(stored, columns))
    }
    assert (
        actual.keys()
        >= {value for value, n in exact_counts.items() if n >= 0.005 * len(rows)}
        != set()
    )
    for value, estimate in actual.items():
        assert exact_counts[value] >= 0.0025 * len(rows)
        assert abs(estimate - exact_counts[value]) <= math.ceil(0.001 * len(rows))


def test_day_index_has_no_false_negatives_and_few_false_positives(
    spark, rows, stored, tmp_path
):
    expected = {
        (row["reviewer_id"], row["ingestion_date"])
        for row in rows
        if row["reviewer_id"]
    }
    reviewer_ids = {reviewer_id for reviewer_id, _ in expected} | {
        f"absent {n}" for n in range(1000)
    }
    write_day_index(stored, "reviewer_id", str(tmp_path))
    probes_df = create_df(
        spark, [(reviewer_id,) for reviewer_id in reviewer_ids], "reviewer_id string"
    )
    candidates_df = find_candidate_days(probes_df, "reviewer_id", str(tmp_path))
    actual = row_multiset(candidates_df, "reviewer_id", "ingestion_date")

    n_negatives = len(reviewer_ids) * len({day for _, day in expected}) - len(expected)
    assert actual.keys() >= expected
    assert set(actual.values()) == {1}
    assert len(actual) - len(expected) <= 0.01 * n_negatives
    assert "string" not in dict(spark.read.parquet(str(tmp_path)).dtypes).values()
