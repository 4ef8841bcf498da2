"""Boundary tests for each report, using small synthetic inputs and hand-computed results."""

import hashlib
from datetime import date, timedelta

from tests.support import (
    at,
    make_erasure_request,
    create_erasure_df,
    create_df,
    create_raw_df,
    raw_review,
    make_access_request,
    create_request_df,
    review,
    create_stored_df,
    sorted_tuples,
    values,
)
from veilhouse.plans.tables import SCHEMAS
from veilhouse.presets import REVIEW_POLICY, REVIEW_RULES, REVIEWS
from veilhouse.reports import (
    access,
    accounts,
    compliance,
    exposure,
    profiling,
    quality,
    ratings,
)

DAY, MARCH = date(2025, 3, 10), date(2025, 3, 1)
LOADED = at("2025-03-10 12:00")
ASKED = at("2025-03-20 12:00")
TICK = timedelta(microseconds=1)


def people(n: int, prefix: str, **overrides) -> list[dict]:
    return [
        review(f"{prefix}{k:02}", reviewer_id=f"{prefix}{k:02}", **overrides)
        for k in range(n)
    ]


def make_rows_with_values(column: str, *column_values, make=review) -> list[dict]:
    return [make(**{column: value}) for value in column_values]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_k_anonymity_releases_groups_of_five_and_generalizes_groups_of_four(spark):
    rows = people(5, "a") + people(4, "b", review_ip_address="10.9.9.9") * 2
    rows += people(1, "c", review_ip_address="::1", review_rating=9)
    rows += people(4, "d", reviewer_country="Elsewhere")
    assert sorted_tuples(
        compliance.compute_k_anonymous_ratings(create_stored_df(spark, *rows))
    ) == [
        (1, "Velkland", MARCH, "10.1.2.***", 5, 5, 4.0),
        (2, "Velkland", MARCH, None, 9, 5, 4.0),
    ]


def test_email_enumeration_is_flagged_at_eight_addresses_but_not_seven(spark):
    callers = {
        "seven": (7, "analytics"),
        "eight": (8, "marketing"),
        "lawyer": (9, "legal"),
    }
    requests = [
        make_access_request(0, role, client_ip=caller, email_address=f"{k}@x")
        for caller, (n, role) in callers.items()
        for k in (0, *range(n))
    ]
    stored_df = create_stored_df(
        spark, *make_rows_with_values("email_address", "0@x", "0@x", "7@x", "1@X")
    )
    result_df = access.detect_email_enumeration(
        create_request_df(spark, *requests), stored_df, REVIEW_POLICY
    )
    assert sorted_tuples(result_df) == [("eight", ASKED.date(), 9, 8, 2)]


def test_shared_email_links_twenty_accounts_but_not_twenty_one(spark):
    rows = people(20, "a", email_address="a@x") + people(21, "b", email_address="b@x")
    rows += people(2, "c", email_address="no at sign")
    unlinked_ids = [row["reviewer_id"] for row in rows[20:]]
    assert sorted_tuples(accounts.cluster_accounts(create_stored_df(spark, *rows))) == [
        *[(row["reviewer_id"], "a00", 20) for row in rows[:20]],
        *[(reviewer_id, reviewer_id, 1) for reviewer_id in unlinked_ids],
    ]


def test_linked_account_is_assigned_nearest_then_earliest_erasure_request(spark):
    account_emails = [
        ("a", "1@x"),
        ("b", " 1@X"),
        ("b", "2@x"),
        ("c", "2@x"),
        ("d", "3@x"),
    ]
    stored_df = create_stored_df(
        spark, *[review(reviewer_id=u, email_address=e) for u, e in account_emails]
    )
    erasure_df = create_erasure_df(
        spark,
        make_erasure_request(7, "a"),
        make_erasure_request(5, "c"),
        make_erasure_request(1, None, "3@x"),
    )
    assert sorted_tuples(accounts.find_linked_accounts(erasure_df, stored_df)) == [
        ("a", 0, 7),
        ("b", 1, 5),
        ("c", 0, 5),
    ]


def test_gap_of_exactly_one_hour_does_not_end_burst(spark):
    start, hour = at("2025-03-01"), timedelta(hours=1)
    rows = [
        row
        | {"business_id": business, "review_date": start + n * hour + (n == 4) * delay}
        for business, delay in (("exact", 0 * TICK), ("longer", TICK))
        for n, row in enumerate(people(5, "u"))
    ]
    actual = sorted_tuples(
        ratings.detect_subnet_bursts(create_stored_df(spark, *rows * 2))
    )
    assert actual == [("exact", "10.1.2.***", start, start + 4 * hour, 5, 5)]


def test_rating_summary_counts_only_in_range_ratings(spark):
    rows = [
        *make_rows_with_values("review_rating", 0, 1, 5, 6, None),
        review(email_address="Ada@post.example"),
    ]
    result_df = ratings.summarize_ratings(
        create_stored_df(spark, *rows, review(business_id=None))
    )
    assert sorted_tuples(result_df) == [("b1", 6, 3, 1, 0, 0, 1, 1, 10 / 3, 2)]


def test_rating_trend_uses_calendar_months(spark):
    rating_by_time = {
        "2024-12-31 23:59": 1,
        "2025-01-01": 2,
        "2025-03-10 23:59": 5,
        "2025-03-11": 1,
    }
    rows = [
        review(review_date=at(ts), review_rating=rating)
        for ts, rating in rating_by_time.items()
    ]
    assert sorted_tuples(
        ratings.compute_rating_trend(create_stored_df(spark, *rows))
    ) == [
        ("b1", date(2024, 12, 1), 1, 1.0, None, 1.0),
        ("b1", date(2025, 1, 1), 1, 2.0, 1.0, 1.5),
        ("b1", MARCH, 1, 5.0, None, 3.5),
    ]


def test_latest_three_reviews_break_ties_by_id(spark):
    rows = [
        *map(review, "cba"),
        review("new", review_date=LOADED),
        review("late", review_date=ASKED),
    ]
    result_df = ratings.get_latest_reviews_per_business(create_stored_df(spark, *rows))
    assert sorted_tuples(result_df, "recency_rank", "review_id") == [
        (1, "new"),
        (2, "a"),
        (3, "b"),
    ]


def test_account_record_uses_latest_non_null_attributes(spark):
    update = {"last_updated": ASKED, "email_address": None, "business_id": None}
    rows = (
        review(),
        review(None, reviewer_name="", **update),
        review("r2", reviewer_name="A", **update),
    )
    assert sorted_tuples(
        accounts.build_account_records(create_stored_df(spark, *rows))
    ) == [("u1", "A", "ada@post.example", "Velkland", 2, 1, LOADED, ASKED)]


def test_no_volume_alert_at_exactly_double_or_half_the_baseline(spark):
    volumes = [4] * 7 + [8, 9, 2, 1, 0, 4]
    rows = [
        review(last_updated=LOADED + timedelta(d))
        for d, n in enumerate(volumes)
        for _ in range(n)
    ]
    actual = sorted_tuples(
        profiling.compute_volume_alerts(create_stored_df(spark, *rows))
    )
    alerts = ["ok"] * 8 + ["high", "ok", "low", "missing", "ok"]
    assert [row[1:] for row in actual] == list(
        zip(volumes, [None] * 7 + [4] * 6, alerts)
    )


def test_drift_is_total_variation_distance(spark):
    raw_df = create_raw_df(
        spark,
        *make_rows_with_values(
            "review_rating", "4.9", "4", "1", "five", make=raw_review
        ),
    )
    stored_df = create_stored_df(
        spark, *make_rows_with_values("review_rating", 4, None)
    )
    result_df = profiling.compute_distribution_drift(
        raw_df, stored_df, REVIEWS, ["review_rating", "reviewer_country"]
    )
    assert sorted_tuples(result_df) == [
        (DAY, "review_rating", 4, 0.25),
        (DAY, "reviewer_country", 4, 0.0),
    ]


def test_reload_diff_compares_only_overlapping_days(spark):
    stored_df = create_stored_df(
        spark, *map(review, ["lost", "same", "same", "changed"])
    )
    reloaded = [
        raw_review("same"),
        raw_review("changed", review_title=""),
        raw_review("added"),
    ]
    raw_df = create_raw_df(spark, *reloaded, raw_review("lost", last_updated=ASKED))
    assert [
        row[1:]
        for row in sorted_tuples(
            profiling.compute_reload_diff(raw_df, stored_df, REVIEWS)
        )
    ] == [
        ("added", "added", 0, 1),
        ("changed", "changed", 1, 1),
        ("lost", "lost", 1, 0),
        ("same", "same", 2, 1),
    ]


def test_every_row_is_rejected_superseded_or_stored(spark):
    raw_df = create_raw_df(
        spark,
        *map(raw_review, ["a", "a", "A", None]),
        raw_review("a", review_rating="6"),
    )
    assert sorted_tuples(
        quality.reconcile_row_counts(raw_df, REVIEWS, REVIEW_RULES)
    ) == [(DAY, 5, 5, 2, 1, 2)]


def test_lossy_casts_are_grouped_by_value_pattern(spark):
    rows = make_rows_with_values(
        "review_rating", "4.5", "2.1", "4.0", "4/5", None, make=raw_review
    )
    raw_df = create_raw_df(spark, *rows, raw_review(review_date="1 May"))
    assert sorted_tuples(quality.find_lossy_casts(raw_df, REVIEWS)) == [
        ("review_date", "nulled", "9 aaa", 1, DAY, DAY),
        ("review_rating", "nulled", "9/9", 1, DAY, DAY),
        ("review_rating", "truncated", "9.9", 2, DAY, DAY),
    ]


def test_scorecard_counts_rows_rejected_by_only_one_rule(spark):
    rows = (
        raw_review("a"),
        raw_review("a", review_rating="0"),
        raw_review("b"),
        raw_review(None),
    )
    actual = [
        row[1:]
        for row in sorted_tuples(
            quality.count_failures_per_rule(create_raw_df(spark, *rows), REVIEW_RULES)
        )
    ]
    assert len(actual) == 9
    assert [row for row in actual if row[2]] == [
        ("id_present", 4, 1, 1, 0.25),
        ("id_unique", 4, 2, 1, 0.5),
        ("rating_range", 4, 1, 0, 0.25),
    ]


def test_dry_run_counts_failures_and_returns_null_for_invalid_rules(spark):
    raw_df = create_raw_df(
        spark,
        *make_rows_with_values(
            "review_content", "a\n" * 12_500, "ab", "ab", None, make=raw_review
        ),
    )
    expected = {
        ("primary_key", None): None,
        ("unique", None): 2,
        ("regex", r"(.|\n)*"): 0,
        ("regex", r"(a|\n){2,}"): 2,
        ("regex", r"(?!ab)(.|\n)+"): 2,
        ("regex", "("): None,
        ("min_length", "3"): 2,
    }
    rules = [(n, "draft", "review_content", *rule) for n, rule in enumerate(expected)]
    result_df = quality.dry_run_rules(
        raw_df, create_df(spark, rules, SCHEMAS["quality_rules"]), REVIEWS
    )
    assert [row[2] for row in sorted_tuples(result_df)] == list(expected.values())


def test_key_violations_distinguish_duplicates_from_conflicts(spark):
    rows = [
        review("a"),
        review("a", last_updated=LOADED + TICK),
        review(None),
        review("c"),
    ]
    rows += [review("b", review_title=title) for title in (None, "")] + [
        review("c", last_updated=ASKED)
    ]
    assert sorted_tuples(
        quality.find_key_violations(create_stored_df(spark, *rows), REVIEWS)
    ) == [
        (None, DAY, "null_key", 1, 1),
        ("a", DAY, "copies", 2, 1),
        ("b", DAY, "conflict", 2, 2),
    ]


def test_profile_counts_code_points_and_treats_only_spaces_as_blank(spark):
    rows = make_rows_with_values(
        "review_title", None, "", "  ", "\t", "\N{GRINNING FACE}", make=raw_review
    )
    result_df = profiling.profile_columns(create_raw_df(spark, *rows), ["review_title"])
    assert sorted_tuples(result_df) == [(DAY, "review_title", 5, 1, 2, 4, 0, 2, 1.0)]


def test_attribute_conflict_requires_two_distinct_non_null_values(spark):
    rows = make_rows_with_values("business_name", "A", "A", "a", "", None)
    rows += [
        row | {"business_id": "b2"}
        for row in make_rows_with_values("business_name", "B", None)
    ]
    result_df = profiling.find_attribute_conflicts(
        create_stored_df(spark, *rows), {"business_name": "business_id"}
    )
    assert sorted_tuples(result_df) == [("business_name", "b1", 3, 4, 2)]


def test_exposure_counts_values_unchanged_by_masking(spark):
    rows = [
        *make_rows_with_values("review_ip_address", "::ff", "", None),
        review(reviewer_name="[REDACTED]"),
    ]
    report = sorted_tuples(
        exposure.compute_exposure_by_role(create_stored_df(spark, *rows), REVIEW_POLICY)
    )
    actual = {row[:2]: row[3:] for row in report}
    assert actual["analytics", "review_ip_address"] == ("partial_mask", 3, 2)
    assert actual["analytics", "reviewer_name"] == ("redact", 4, 1)
    assert actual["analytics", "email_address"] == ("hash_sha256", 4, 0)
    assert actual["legal", "email_address"] == ("granted", 4, 4)
    assert actual["marketing", "reviewer_id"] == ("unprotected", 4, 4)


def test_strict_ip_mask_reveals_subnet_only_for_well_formed_addresses(spark):
    expected = {
        "999.1.2.3": ("999.1.2.***", "safe"),
        "10.1.2.3:8080": ("[REDACTED]", "partial"),
        "10.1.2.3\n": ("[REDACTED]", "clear"),
        None: (None, "safe"),
    }
    df = create_stored_df(spark, *[review(ip, review_ip_address=ip) for ip in expected])
    assert {
        row[0]: row[2:] for row in sorted_tuples(exposure.compare_ip_masks(df))
    } == expected


def test_pii_leak_detection_requires_at_least_five_code_points(spark):
    names = "da Q", " Ada Q", "da Qé"
    rows = [
        review(name, reviewer_name=name, review_content="xADA QÉ") for name in names
    ]
    actual = sorted_tuples(
        exposure.find_pii_leaks_in_text(
            create_stored_df(spark, *rows, review("ip", review_title="10.1.2.3"))
        )
    )
    assert actual == [
        (" Ada Q", "u1", DAY, True, False, False),
        ("ip", "u1", DAY, False, False, True),
    ]


def test_anonymity_sets_count_distinct_reviewers_not_rows(spark):
    rows = (
        people(2, "a")
        + people(1, "b", reviewer_country=None) * 3
        + people(1, "c", review_date=None) * 3
    )
    assert sorted_tuples(
        exposure.compute_anonymity_set_sizes(create_stored_df(spark, *rows))
    ) == [(1, 2, 6, 0.75), (2, 1, 2, 1.0)]


def test_hash_crosswalk_lists_emails_with_multiple_variants(spark):
    rows = make_rows_with_values(
        "email_address", "A@x", "A@x", " a@x", "b@x", "É@x", "é@x", "no", "NO"
    )
    assert set(
        sorted_tuples(compliance.build_hash_crosswalk(create_stored_df(spark, *rows)))
    ) == {
        (sha256("A@x"), sha256("a@x"), 2, 2),
        (sha256(" a@x"), sha256("a@x"), 1, 2),
    }


def test_daily_sample_is_capped_at_twenty_ids(spark):
    ids = sorted((row["review_id"] for row in people(21, "r")), key=sha256)
    result_df = compliance.sample_daily_reviews(
        create_stored_df(spark, *people(21, "r") * 2, review(None))
    )
    expected = [(rank, review_id, 1.05) for rank, review_id in enumerate(ids[:20], 1)]
    assert sorted_tuples(result_df, "sample_rank", "review_id", "weight") == expected


def test_pii_inventory_distinguishes_null_country_from_subtotal(spark):
    rows = review(), review(
        reviewer_country=None, email_address="", review_ip_address=None
    )
    assert sorted_tuples(
        compliance.build_pii_inventory(create_stored_df(spark, *rows))
    ) == [
        ("all", None, None, 2, 1, 2, 1),
        ("country", None, None, 1, 1, 1, 0),
        ("country", "Velkland", None, 1, 1, 1, 1),
        ("country_month", None, MARCH, 1, 1, 1, 0),
        ("country_month", "Velkland", MARCH, 1, 1, 1, 1),
        ("month", None, MARCH, 2, 1, 2, 1),
    ]


def test_only_loads_after_erasure_request_count_as_reappearances(spark):
    received_at = make_erasure_request(0)["received_at"]
    stored_df = create_stored_df(
        spark,
        *make_rows_with_values(
            "last_updated", LOADED, received_at, received_at + TICK, received_at + TICK
        ),
    )
    erasure_df = create_erasure_df(
        spark,
        make_erasure_request(1, "u1", "ADA@post.example"),
        make_erasure_request(2, "u2"),
    )
    (actual,) = sorted_tuples(
        compliance.count_loads_after_erasure(erasure_df, stored_df)
    )
    assert actual[:3] == (1, 2, received_at + TICK)


def test_expected_results_include_rows_loaded_at_or_before_request_time(spark):
    stored_df = create_stored_df(
        spark, review(), review(), review(reviewer_id="u2", last_updated=ASKED)
    )
    requests_df = create_request_df(
        spark,
        make_access_request(1),
        make_access_request(
            2,
            requested_at=ASKED - TICK,
            reviewer_id="",
            email_address="ada@post.example",
        ),
        make_access_request(3, requested_at=LOADED - TICK),
        make_access_request(4, "Legal"),
    )
    result_df = access.compute_expected_results(requests_df, stored_df, REVIEW_POLICY)
    assert sorted_tuples(
        result_df, "request_id", "accepted", "n_rows", "newest_load"
    ) == [
        (1, True, 3, ASKED),
        (2, True, 2, LOADED),
        (3, True, 0, None),
        (4, False, None, None),
    ]
    assert sorted_tuples(
        access.summarize_disclosures(requests_df, stored_df, REVIEW_POLICY)
    ) == [
        ("u1", 2, 1, ASKED - TICK, ASKED),
        ("u2", 1, 0, ASKED, ASKED),
    ]


def test_requests_are_grouped_by_role_and_scope(spark):
    requests_df = create_request_df(
        spark,
        make_access_request(1, business_id="", wants_refresh=True),
        make_access_request(2, client_ip=None),
        make_access_request(3, business_id="b1", reviewer_id=" "),
        make_access_request(4, None, business_id="b1"),
    )
    result_df = access.count_daily_requests(requests_df, REVIEW_POLICY)
    assert values(result_df, "request_day") == [ASKED.date()] * 3
    assert sorted_tuples(result_df.drop("request_day")) == [
        ("legal", "everything", 2, 1, 1),
        ("legal", "person", 1, 1, 0),
        ("refused", "business", 1, 1, 0),
    ]
