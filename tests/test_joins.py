"""Check that joins and lookups match their naive equivalents and stay balanced under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    create_df,
    get_query_plan,
    session_with_conf,
    sorted_tuples,
)
from veilhouse.operators.groups import filter_groups_by_size
from veilhouse.operators.joins import (
    find_hot_keys,
    grid_join,
    lookup_join,
    two_sided_salted_join,
    salted_join,
)
from veilhouse.operators.lookups import match_requests, with_filter_columns


@pytest.fixture(scope="module")
def large(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return session_with_conf(
        spark,
        LARGE_TABLE_CONF | no_coalesce_conf | {"spark.veilhouse.hotKeyRows": "500"},
    )


def create_skewed_df(spark, hot_key=0):
    """Create a DataFrame of 6,000 rows, a third of which have ``hot_key`` as their join key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    return spark.range(6000, numPartitions=8).select("id", key.alias("key"))


def create_lookup_df(spark):
    return create_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, tag string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large, how):
    skewed_df = create_skewed_df(large)
    lookup_df = create_lookup_df(large)
    assert row_multiset(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == row_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_splits_hot_key_across_partitions(large, hot_key):
    joined_df = salted_join(
        create_skewed_df(large, hot_key), create_lookup_df(large), ["key"], "left"
    )
    row_counts = row_multiset(
        joined_df.withColumn("task", spark_partition_id()), "key", "task"
    )
    hot_key_counts = [n for (key, _), n in row_counts.items() if key == hot_key]
    assert max(hot_key_counts) <= sum(hot_key_counts) / 2


def test_salted_join_splits_hot_key_from_single_input_partition(large):
    edge_case_columns = create_map("id", "id").alias("map"), lit("x").alias("odd.name")
    skewed_df = create_skewed_df(large).select("*", *edge_case_columns).coalesce(1)
    joined_df = salted_join(skewed_df, create_lookup_df(large), ["key"])
    partition_sizes = row_multiset(joined_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == 4001 and max(partition_sizes) <= 2000


def test_salted_join_handles_thousands_of_hot_keys(spark):
    session = session_with_conf(spark, LARGE_TABLE_CONF)
    df = session.range(30_000).withColumn("key", col("id") % 3000)
    assert len(find_hot_keys(df, ["key"]).slices_by_hash) == 3000
    assert salted_join(df, session.range(3000).toDF("key"), ["key"]).count() == 30_000


def test_two_sided_salted_join_matches_plain_join(large):
    left_df = create_skewed_df(large, 1)
    right_df = create_skewed_df(large, 2).toDF("other_id", "key")
    assert row_multiset(
        two_sided_salted_join(left_df, right_df, ["key"])
    ) == row_multiset(left_df.join(right_df, "key"))


def test_find_hot_keys_ignores_uniform_keys(large):
    assert not find_hot_keys(large.range(6000), ["id"])
    assert len(find_hot_keys(create_skewed_df(large), ["key"]).slices_by_hash) == 1


def test_salted_join_rejects_full_join_and_mismatched_key_types(large):
    with pytest.raises(ValueError, match="full"):
        salted_join(create_skewed_df(large), create_lookup_df(large), ["key"], "full")
    with pytest.raises(TypeError, match="key"):
        salted_join(create_skewed_df(large), create_df(large, [], "key int"), ["key"])


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("100", False)])
def test_lookup_join_broadcasts_only_within_size_limit(spark, limit, is_broadcast):
    conf = {
        "spark.veilhouse.broadcastBytes": limit,
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    session = session_with_conf(spark, conf)
    joined_df = lookup_join(
        create_skewed_df(session), create_lookup_df(session), ["key"]
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 4001


def test_filter_groups_by_size_keeps_or_drops_entire_groups(spark):
    members = [(size, member) for size in range(1, 6) for member in range(size)]
    df = create_df(spark, members, "size int, member int")
    filtered_df = filter_groups_by_size(df, ["size"], "member", at_least=2, at_most=3)
    assert sorted_tuples(filtered_df) == [
        member for member in members if member[0] in (2, 3)
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_match_requests_agrees_with_brute_force(spark, settings):
    session = session_with_conf(spark, settings)
    rng = random.Random(1)
    choices = [None, "", " ", "x", "x", "X"]
    rows = [(n, rng.choice(choices), rng.choice(choices)) for n in range(80)]
    requests = [(n, rng.choice(choices), rng.choice(choices)) for n in range(40)]
    expected = Counter(
        (request_id, row_id)
        for request_id, *filter_values in requests
        for row_id, *row_values in rows
        if all(
            not filter_value or filter_value == value
            for filter_value, value in zip(filter_values, row_values)
        )
    )
    matched_df = match_requests(
        create_df(session, rows, "row_id int, a string, b string"),
        with_filter_columns(
            create_df(session, requests, "request_id int, a string, b string"),
            ["a", "b"],
        ),
        ["a", "b"],
    )
    assert row_multiset(matched_df, "request_id", "row_id") == expected


def test_grid_join_emits_each_pair_once_and_splits_hot_key(large):
    skewed_df = large.range(100).withColumn("key", greatest("id", lit(90)))
    left_df = skewed_df.toDF("a", "key")
    right_df = skewed_df.toDF("b", "key").where("b < 95")
    joined_df = grid_join(left_df, right_df, "key", block_rows=10)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))
    assert (
        max(row_multiset(joined_df.select(spark_partition_id())).values()) < 91 * 91 / 3
    )
