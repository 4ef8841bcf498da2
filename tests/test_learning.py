"""Tests for the ML models on held-out data and injected cases. All personal data is synthetic."""

import csv
import io
import random
import string
from collections import Counter
from datetime import timedelta
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    create_archive_df,
    at,
    csv_text,
    delivery,
    create_raw_df,
    raw_review,
    records,
    make_access_request,
    create_request_df,
    review,
    create_stored_df,
    sorted_tuples,
    values,
)
from veilhouse.learning.access_anomalies import score_caller_days
from veilhouse.learning.account_matching import (
    assign_blocks,
    compute_pair_features,
    match_accounts,
    extract_observations,
)
from veilhouse.learning.column_tags import predict_tags
from veilhouse.learning.ratings import impute
from veilhouse.operators.graph import connected_components
from veilhouse.operators.versions import get_current_records
from veilhouse.plans import models
from veilhouse.plans.tables import read_table
from veilhouse.presets import REVIEW_POLICY, REVIEWS

TEXT_BY_RATING = {1: "not good at all", 3: "fair enough", 5: "good, not bad"}


def build_rated_reviews(held_out_rating: int | None = None) -> list[dict]:
    return [
        review(
            f"{rating}-{n}",
            review_content=text,
            review_rating=held_out_rating if held_out_rating and n % 10 < 2 else rating,
        )
        for rating, text in TEXT_BY_RATING.items()
        for n in range(30)
    ]


def test_imputed_ratings_follow_sentiment_and_ignore_held_out_labels(spark):
    unrated = [
        review(
            "missing",
            review_rating=None,
            review_content="so " * 5000 + TEXT_BY_RATING[1],
        ),
        review("off scale", review_rating=10, review_content=TEXT_BY_RATING[5]),
        review("silent", review_rating=None, review_title=None, review_content=None),
    ]

    def predict(rated: list[dict]) -> dict:
        predictions_df = impute(create_stored_df(spark, *rated, *unrated)).predictions
        return dict(sorted_tuples(predictions_df, "review_id", "predicted_rating"))

    predicted = predict(build_rated_reviews())
    assert predicted == predict(build_rated_reviews(held_out_rating=2))
    assert len(predicted) == 18 + len(unrated)
    assert (round(predicted["missing"]), round(predicted["off scale"])) == (1, 5)
    assert predicted["off scale"] == predicted["5-0"]
    assert 1 <= predicted["silent"] <= 5


def test_impute_predicts_midpoint_without_training_data(spark):
    df = create_stored_df(spark, review("r1"), review("r2", review_rating=None))
    assert sorted_tuples(impute(df).predictions) == [("r1", 4, 3.0), ("r2", None, 3.0)]


def test_impute_beats_mean_baseline_on_held_out_ratings(spark, data_root):
    stored_df = read_table(spark, str(data_root / "sf0.01"), "stored_reviews")
    result = impute(get_current_records(stored_df, REVIEWS))
    pairs = sorted_tuples(
        result.predictions.dropna(), "known_rating", "predicted_rating"
    )
    assert result.model_error == pytest.approx(
        mean(abs(actual - pred) for actual, pred in pairs)
    )
    assert result.model_error <= 0.7 * result.baseline_error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicted_tags_match_headers_of_unseen_files(spark, data_root, scale):
    counts, expected = Counter(), {}
    for file in pq.read_table(data_root / scale / "review_files.parquet").to_pylist():
        text = io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
        header, *rows = [row for row in csv.reader(text) if row] or [[]]
        counts.update(
            (file["file_id"], n) for row in rows for n, v in enumerate(row, 1) if v
        )
        for n, name in enumerate(header, 1):
            expected[file["file_id"], n] = REVIEW_POLICY.tags.get(
                name.lower().replace(" ", "_")
            )

    actual = sorted_tuples(models.classify_csv_columns(spark, str(data_root / scale)))
    assert {row[:2]: row[2] for row in actual} == {
        key: n for key, n in counts.items() if n >= 20
    }
    assert (
        mean(row[3] == expected[row[:2]] for row in actual if expected.get(row[:2]))
        >= 0.95
    )


def test_predicted_tag_depends_on_values_not_header_or_position(spark):
    def make_raw_reviews(ids: range) -> list[dict]:
        return [
            raw_review(
                email_address=f"p{n}@post.example", review_ip_address=f"10.{n}.0.{n}"
            )
            for n in ids
        ]

    outliers = [raw_review(email_address="10.1.1.1", review_ip_address="")] * 3
    text = csv_text(
        make_raw_reviews(range(100, 120)) + outliers,
        ["email_address", "review_ip_address"],
    )
    archive_df = create_archive_df(
        spark, delivery(1, text.replace("Email Address", "Review Title"))
    )
    raw_df = create_raw_df(spark, *make_raw_reviews(range(50)))
    assert sorted_tuples(
        predict_tags(archive_df, raw_df, REVIEWS, REVIEW_POLICY.tags)
    ) == [
        (1, 1, 23, "pii.email"),
        (1, 2, 20, "pii.ip_address"),
    ]
    for train_df, tags in ((raw_df, {}), (create_raw_df(spark), REVIEW_POLICY.tags)):
        assert (
            values(predict_tags(archive_df, train_df, REVIEWS, tags), "predicted_tag")
            == [None] * 2
        )


def test_matches_duplicate_accounts_without_false_positives(spark):
    rng = random.Random(0)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    def make_account(
        key: str, name: str | None, local_part: str, subnet: int, country: str
    ) -> list[dict]:
        attributes = {
            "reviewer_id": key,
            "reviewer_name": name,
            "reviewer_country": country,
        }
        email = f"{local_part}@{key}.example"
        return [
            review(
                email_address=email,
                review_ip_address=f"10.0.{subnet}.{n}",
                **attributes,
            )
            for n in range(3)
        ]

    rows, expected_pairs = [], set()
    for n in range(300):
        given, family, subnet, country = (
            random_word(),
            random_word(),
            n % 20,
            f"Land {n % 4}",
        )
        local_part = f"{given}.{family}".lower()
        rows += make_account(f"a{n}", f"{given} {family}", local_part, subnet, country)
        if n < 30:
            name = [
                f"{family}, {given}".upper(),
                f"{given}\u0301 {family}",
                f"{given} {family}x",
            ]
            rows += make_account(
                f"b{n}", name[n % 3], f"{local_part}77", subnet, country
            )
            expected_pairs.add((f"a{n}", f"b{n}"))
        if n % 2:
            rows += make_account(
                f"c{n}", f"{given} {family}", local_part, 100 + n, "Elsewhere"
            )
        if n % 10 == 0:
            rows += make_account(
                f"nameless{n}", None, local_part, 200 + n // 10, country
            )
        relative = random_word()
        rows += make_account(
            f"d{n}", f"{relative} {family}", f"{relative}.{family}", subnet, country
        )
    # A true match with a very long name, among unrelated accounts that share all its blocking keys.
    name = " ".join(sorted(random_word() for _ in range(40)))
    rows += make_account("p", name, "true.pair", 99, "Land 0")
    rows += make_account("q", f"{name[:150]}x{name[150:]}", "true.pair7", 99, "Land 0")
    expected_pairs.add(("p", "q"))
    for n in range(60):
        rows += make_account(
            f"e{n}",
            f"{name[:150]}{random_word()}{name[150:]}",
            random_word(),
            99,
            f"Isle {n}",
        )
    null_fields = dict.fromkeys(["reviewer_name", "email_address", "review_ip_address"])
    rows += [review(reviewer_id=key, **null_fields) for key in ("x", "y", None)]

    result = match_accounts(create_stored_df(spark, *rows))
    assert (
        set(sorted_tuples(result.pairs, "reviewer_id", "other_reviewer_id"))
        == expected_pairs
    )
    assert result.recall >= 0.95


def test_accepted_candidate_pairs_share_a_connected_component(spark, data_root):
    stored_df = read_table(spark, str(data_root / "sf0.1"), "stored_reviews")
    result = match_accounts(stored_df)
    blocks_df = assign_blocks(extract_observations(stored_df).drop("draw").distinct())
    pairs_df = blocks_df.toDF("a", "left", "block").join(
        blocks_df.toDF("b", "right", "block"), "block"
    )
    probability = result.model.probability(
        compute_pair_features(col("left"), col("right"))
    )
    accepted = set(
        sorted_tuples(
            pairs_df.where((col("a") < col("b")) & (probability >= 0.5)), "a", "b"
        )
    )

    edges_df = result.pairs.select("reviewer_id", "other_reviewer_id").toDF(
        "src", "dst"
    )
    components = dict(
        sorted_tuples(connected_components(edges_df), "vertex", "component")
    )
    assert accepted and all(
        components.get(a, a) == components.get(b, b) for a, b in accepted
    )


def test_matches_shared_email_without_training_data(spark):
    df = create_stored_df(
        spark, review(), review(reviewer_id="u2", reviewer_name="Bo Marsh")
    )
    pairs_df = match_accounts(df).pairs.select(
        "reviewer_id", "other_reviewer_id", "shares_address"
    )
    assert sorted_tuples(pairs_df) == [("u1", "u2", True)]


def test_anomalous_day_ranks_first_for_each_caller(spark):
    rng = random.Random(0)
    start = at("2025-04-01 09:00")
    anomalies = {
        "roles": {"role_name": "legal"},
        "filters": {"reviewer_id": "u1"},
        "rows": {"business_id": "large"},
    }
    requests = [
        {
            "client_ip": caller,
            "requested_at": start + timedelta(day),
            "business_id": "b1",
        }
        | {"role_name": "legal" if caller == "always legal" else "analytics"}
        | (anomalies.get(caller, {}) if day == 12 else {})
        for caller in (*anomalies, "requests", "always legal", None)
        for day in range(20)
        for _ in range(60 if (caller, day) == ("requests", 12) else rng.randint(3, 5))
    ]
    requests_df = create_request_df(
        spark, *[make_access_request(n, **fields) for n, fields in enumerate(requests)]
    )
    stored_df = create_stored_df(spark, review(), *[review(business_id="large")] * 2000)

    days = records(score_caller_days(requests_df, stored_df, REVIEW_POLICY))
    assert len(days) == 5 * 20
    top = {
        day["client_ip"]: day for day in sorted(days, key=lambda day: day["score"])[-4:]
    }
    assert top.keys() == {*anomalies, "requests"}
    assert {(day["request_day"].day, day["day_rank"]) for day in top.values()} == {
        (13, 1)
    }
    assert [top[caller]["main_reason"] for caller in anomalies] == list(anomalies)
