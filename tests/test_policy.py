"""Roles, masks and scrubbing. The personal data is made up for the tests."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    create_df,
    records,
    review,
    create_stored_df,
    sorted_tuples,
    values,
)
from veilhouse.operators.free_text import scrub_texts
from veilhouse.operators.policy import (
    Policy,
    UnknownRole,
    mask_by_row_role,
    mask_for_role,
    select_granted,
    mask_for_all_roles,
)
from veilhouse.presets import REVIEW_POLICY

MASKED_REVIEW = review(
    reviewer_name="[REDACTED]",
    business_name="[REDACTED]",
    review_ip_address="10.1.2.***",
    email_address=hashlib.sha256(b"ada@post.example").hexdigest(),
)
EXPECTED_BY_ROLE = {
    "legal": review(),
    **dict.fromkeys(
        ["analytics", "data_science", "data_engineering", "marketing"], MASKED_REVIEW
    ),
}


@pytest.mark.parametrize("role", EXPECTED_BY_ROLE)
def test_mask_for_role_returns_expected_view(spark, role):
    view_df = mask_for_role(create_stored_df(spark, review()), REVIEW_POLICY, role)
    assert view_df.columns == list(review())
    assert records(view_df) == [EXPECTED_BY_ROLE[role]]


def test_mask_for_all_roles_returns_every_view(spark):
    views = records(
        mask_for_all_roles(create_stored_df(spark, review()), REVIEW_POLICY)
    )
    assert {view.pop("role_name"): view for view in views} == EXPECTED_BY_ROLE


@pytest.mark.parametrize("role", ["Legal", " legal", "", None])
def test_unknown_role_never_sees_unmasked_values(spark, role):
    df = create_stored_df(spark, review())
    with pytest.raises(UnknownRole):
        mask_for_role(df, REVIEW_POLICY, role)
    with_role_df = df.withColumn("role_name", lit(role).cast("string"))
    assert records(mask_by_row_role(with_role_df, REVIEW_POLICY).drop("role_name")) == [
        MASKED_REVIEW
    ]


def test_masking_adds_no_columns_and_preserves_untagged_columns(spark):
    df = create_df(spark, [("10.1.2.3", "x")], "review_ip_address string, note string")
    assert sorted_tuples(mask_for_role(df, REVIEW_POLICY, "analytics")) == [
        ("10.1.2.***", "x")
    ]


@pytest.mark.parametrize(
    ("grant", "held"),
    [
        *[(grant, True) for grant in ("*", "pii.*", "pii.*name", "pii.name", "*i.n*")],
        *[
            (grant, False)
            for grant in ("pii", "PII.*", "pii.nam?", "p...name", "pii.[n]ame", "")
        ],
    ],
)
def test_asterisk_is_the_only_grant_wildcard(grant, held):
    assert Policy({"c": "pii.name"}, {}, {"r": [grant]}).allows("r", "c") == held


def test_inapplicable_mask_returns_null(spark):
    policy = Policy(
        {"a": "x", "n": "y"}, {"x": "no_such_mask", "y": "redact"}, {"r": []}
    )
    df = create_df(spark, [("secret", 7)], "a string, n int")
    assert sorted_tuples(mask_for_role(df, policy, "r")) == [(None, None)]


def test_policy_document_with_unknown_mask_is_rejected():
    with pytest.raises(ValueError, match="no_such_mask"):
        Policy.from_document({"tags": {}, "masks": {"x": "no_such_mask"}, "grants": {}})


def test_select_granted_filters_columns_by_role(spark):
    granted_columns = select_granted(
        create_stored_df(spark), REVIEW_POLICY, "marketing"
    ).columns
    public_columns = ["review_title", "review_rating", "review_content"]
    assert granted_columns == [*public_columns, "last_updated", "ingestion_date"]


def test_masked_at_rest_flag_does_not_leak_unmasked_values(spark):
    flagged_df = create_stored_df(spark, review(), MASKED_REVIEW).withColumn(
        "masked_at_rest", lit(True)
    )
    assert records(mask_for_role(flagged_df, REVIEW_POLICY, "analytics")) == [
        MASKED_REVIEW,
        MASKED_REVIEW,
    ]


@pytest.mark.parametrize(
    ("own", "content", "scrubbed"),
    [
        ({}, "Ask ADA quill or bo@x.example.", "Ask [REDACTED] or [REDACTED]."),
        ({}, "From 192.0.2.77, rated 4.5", "From [REDACTED], rated 4.5"),
        ({"reviewer_name": "Zoë (Z.) \\E"}, "ZOË (z.) \\E here", "[REDACTED] here"),
        ({"review_ip_address": " 2001:db8::ff"}, "via 2001:DB8::FF", "via [REDACTED]"),
        ({"reviewer_name": "Al"}, "All is well", "All is well"),
        ({"reviewer_name": None}, None, None),
    ],
)
def test_scrubs_pii_from_free_text(spark, own, content, scrubbed):
    df = create_stored_df(spark, review(review_content=content, **own))
    assert values(scrub_texts(df), "review_content") == [scrubbed]


def test_scrubs_pii_at_end_of_long_text(spark):
    long_word = "a" * 500_000
    df = create_stored_df(spark, review(review_content=f"{long_word} bo@x.example"))
    assert values(scrub_texts(df), "review_content") == [f"{long_word} [REDACTED]"]
