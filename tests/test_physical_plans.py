"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark import SparkContext

from tests.support import (
    LARGE_TABLE_CONF,
    at,
    get_query_plan,
    review,
    session_with_conf,
    create_stored_df,
    sorted_tuples,
)
from veilhouse import extract
from veilhouse.concurrency import repartition_if_skewed
from veilhouse.operators import versions
from veilhouse.plans import insights, loading, privacy, quality, upkeep
from veilhouse.plans.tables import open_source_store
from veilhouse.reports.compliance import build_pii_inventory


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_extract_pushes_down_filters_and_prunes_redacted_columns(spark, data_dir):
    store = open_source_store(spark, data_dir)
    result_df = extract(store, "analytics", business_id="b1", email_address="a@x")
    plan = get_query_plan(result_df)
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "EqualTo(business_id,b1)" in pushed_filters
    assert re.search(r"In\(email_address, \[[^]]*a@x", pushed_filters)
    assert "_name" not in read_schema
    assert "Exchange" not in get_plan_operators(result_df)


@pytest.mark.parametrize(
    "plan",
    [loading.normalize_reviews, privacy.strict_ip_masking, privacy.free_text_leaks],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, data_dir, plan):
    allowed = {"Scan", "Filter", "Project", "Generate", "ColumnarToRow"}
    assert set(get_plan_operators(plan(spark, data_dir))) <= allowed


def test_latest_reviews_applies_group_limit_before_single_shuffle(spark, data_dir):
    operators = get_plan_operators(upkeep.latest_reviews(spark, data_dir))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "plan",
    [
        quality.stage_counts,
        quality.column_profile,
        quality.attribute_conflicts,
        privacy.policy_exposure_report,
        privacy.personal_data_inventory,
    ],
)
def test_multi_column_reports_scan_once(spark, data_dir, plan):
    assert get_plan_operators(plan(spark, data_dir)).count("Scan") == 1


@pytest.mark.parametrize(
    "plan",
    [
        privacy.request_result_counts,
        privacy.disclosure_ledger,
        privacy.email_probe_audit,
        quality.lineitem_rule_check,
        insights.subnet_review_bursts,
    ],
)
def test_large_tables_use_sort_merge_join_without_broadcast(spark, data_dir, plan):
    operators = get_plan_operators(
        plan(session_with_conf(spark, LARGE_TABLE_CONF), data_dir)
    )
    assert "SortMergeJoin" in operators
    assert not [op for op in operators if op.startswith(("Broadcast", "Cartesian"))]


def test_flagging_few_duplicates_avoids_shuffle(spark, data_dir):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Exchange" not in get_plan_operators(
        quality.lineitem_rule_check(session, data_dir)
    )


def test_repartitions_only_small_skewed_scans(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)

    def is_shuffled(n_rows: int, n_partitions: int) -> bool:
        return "Exchange" in get_plan_operators(
            repartition_if_skewed(spark.range(n_rows, numPartitions=n_partitions))
        )

    assert is_shuffled(100_000, 1)
    assert not is_shuffled(100, 1)
    assert not is_shuffled(1_000_000, 8)
    assert not is_shuffled(10**12, 9)


@pytest.mark.parametrize(
    "plan", [insights.business_rating_summary, insights.business_rating_trend]
)
def test_rating_reports_do_not_shuffle_review_text(spark, data_dir, monkeypatch, plan):
    captured_plans = []
    original_materialize = versions.materialize_measuring

    def spy_materialize(df, *metrics):
        captured_plans.append(get_query_plan(df))
        return original_materialize(df, *metrics)

    monkeypatch.setattr(versions, "materialize_measuring", spy_materialize)
    plan(spark, data_dir)
    (shuffle_plan,) = captured_plans
    assert "Exchange" in shuffle_plan and "review_content" not in shuffle_plan


def test_pii_inventory_does_not_group_by_both_value_and_grain(spark):
    rows = [
        review(reviewer_country=country, last_updated=at(day), reviewer_id=country)
        for country in ("Velkland", None)
        for day in ("2025-02-10", "2025-03-10")
    ]
    inventory_df = build_pii_inventory(create_stored_df(spark, *rows))
    group_keys = re.findall(r"^Keys .*", get_query_plan(inventory_df), re.MULTILINE)
    assert group_keys and not [
        keys for keys in group_keys if "grain#" in keys and "value#" in keys
    ]
    assert sorted_tuples(
        inventory_df, "grain", "n_rows", "n_reviewers", "n_emails"
    ) == [
        ("all", 4, 1, 1),
        *[("country", 2, n, 1) for n in (0, 1)],
        *[("country_month", 1, n, 1) for n in (0, 0, 1, 1)],
        *[("month", 2, 1, 1)] * 2,
    ]
