"""Tests for declarative validation rules. All malformed values are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    at,
    create_df,
    create_raw_df,
    raw_review,
    sorted_tuples,
    values,
)
from veilhouse.operators.normalize import with_day
from veilhouse.operators.rules import Rule, RuleError, RuleSet
from veilhouse.operators.validation import keep_valid, label_failures
from veilhouse.presets import REVIEW_RULES

VALIDATION_CASES = [
    ({}, ""),
    ({"review_rating": " +05 "}, ""),
    ({"review_rating": "4.5"}, "rating_type"),
    ({"review_rating": "99999999999"}, "rating_type"),
    ({"review_rating": "0"}, "rating_range"),
    ({"review_date": "2025-03-10 23:59:59"}, ""),
    ({"review_date": "2025-03-11 01:00:00+0200"}, ""),
    ({"review_date": "2025-03-10 23:00:00-0200"}, "date_max"),
    ({"review_date": "2025-02-30"}, "date_type"),
    ({"email_address": "ada@post.example\n"}, "email_shape"),
    ({"email_address": "éva@post.example"}, "email_shape"),
    ({"review_ip_address": "999.1.1.1"}, ""),
    ({"review_ip_address": "2001:db8::ff"}, "ip_shape"),
    ({"review_content": "ab   "}, ""),
    ({"review_content": "\U0001f600" * 4}, "content_length"),
    ({"review_content": "", "review_rating": ""}, "rating_type,content_length"),
    (
        dict.fromkeys(
            ["review_rating", "review_date", "email_address", "review_content"]
        ),
        "",
    ),
]


def rule_set(column: str, **rules) -> RuleSet:
    return RuleSet.from_document({"expectations": [{"column": column, "rules": rules}]})


def test_labels_each_row_with_failed_rules(spark):
    rows = [
        raw_review(f"r{n:02}", **overrides)
        for n, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    labelled_df = label_failures(create_raw_df(spark, *rows), REVIEW_RULES)
    actual = [
        failed for _, failed in sorted_tuples(labelled_df, "review_id", "failed_rules")
    ]
    assert actual == [failed for _, failed in VALIDATION_CASES]


def test_unique_rule_flags_all_duplicates_and_ignores_null_ids(spark):
    df = create_raw_df(spark, *map(raw_review, ["a", "a", "A", None, None]))
    assert sorted_tuples(
        label_failures(df, REVIEW_RULES), "review_id", "failed_rules"
    ) == [
        *[(None, "id_present")] * 2,
        ("A", ""),
        *[("a", "id_unique")] * 2,
    ]


def test_uniqueness_can_be_scoped_to_ingestion_date(spark):
    df = with_day(
        create_raw_df(spark, raw_review(), raw_review(last_updated=at("2025-03-11")))
    )
    labelled_df = label_failures(df, REVIEW_RULES, unique_within=["ingestion_date"])
    assert values(labelled_df, "failed_rules") == ["", ""]


def test_allowing_versions_accepts_duplicate_keys(spark):
    df = create_raw_df(spark, *map(raw_review, ["a", "a", None]))
    assert values(keep_valid(df, REVIEW_RULES.allowing_versions()), "review_id") == [
        "a",
        "a",
    ]


def test_composite_key_must_be_non_null_and_unique(spark):
    df = create_df(spark, [(1, 1), (1, 2), (1, 2), (2, 1), (2, None)], "a int, b int")
    rules = RuleSet.from_document({"primary_key": ["a", "b"]})
    assert sorted_tuples(keep_valid(df, rules)) == [(1, 1), (2, 1)]


def test_rules_apply_to_typed_columns(spark):
    numbers_df = create_df(
        spark, [(2.0,), (2.5,), (float("inf"),), (float("nan"),)], "n double"
    )
    assert values(keep_valid(numbers_df, rule_set("n", type="integer")), "n") == [2.0]
    today = date(2025, 1, 1)
    dates_df = create_df(spark, [(today,), (date(2025, 1, 2),)], "d date")
    assert values(
        keep_valid(dates_df, rule_set("d", max_date="today"), lit(today)), "d"
    ) == [today]


def test_all_rows_pass_without_rules(spark):
    df = create_raw_df(spark, raw_review(None, review_rating="five"))
    assert keep_valid(df, RuleSet()).count() == 1
    assert keep_valid(df, rule_set("review_id", not_null=False)).count() == 1


def test_rule_file_supports_unnamed_rules_and_anchored_regexes(spark, tmp_path):
    expectation = {"column": "code", "rules": {"regex": r"^\d+$", "min_length": 2}}
    (tmp_path / "rules.json").write_text(
        json.dumps({"note": "", "expectations": [expectation]})
    )
    rules = RuleSet.load(spark, str(tmp_path / "rules.json"))
    df = create_df(spark, [("12",), ("12\n",), ("x",)], "code string")
    assert sorted_tuples(label_failures(df, rules)) == [
        ("12", ""),
        ("12\n", "code_regex"),
        ("x", "code_regex,code_min_length"),
    ]


@pytest.mark.parametrize(
    ("column", "kind", "argument"),
    [
        ("phone", "not_null", None),
        ("review_id", "palindrome", None),
        ("review_id", "regex", "(unclosed"),
        ("review_id", "regex", "a)|(b"),
        ("review_id", "min_length", "two"),
        ("review_rating", "allowed_values", "1,,2"),
        ("review_rating", "type", "float"),
        ("review_date", "max_date", "tomorrow"),
    ],
)
def test_invalid_rule_raises_rule_error(spark, column, kind, argument):
    rules = RuleSet((Rule.from_text("faulty", kind, column, argument),))
    with pytest.raises(RuleError, match="faulty"):
        label_failures(create_raw_df(spark), rules)
