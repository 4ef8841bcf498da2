"""Tests for joins and merges that avoid shuffling stored rows."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support import (
    LARGE_TABLE_CONF,
    at,
    row_multiset,
    get_query_plan,
    plans_written,
    review,
    session_with_conf,
    create_stored_df,
)
from veilhouse import Store, merge_latest
from veilhouse.operators.places import scan_join

# Too low to broadcast the join keys below, but high enough for the matching row positions.
LOW_BROADCAST_LIMIT_CONF = {
    "spark.veilhouse.broadcastBytes": "20000",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


@pytest.mark.parametrize(
    "settings",
    [LOW_BROADCAST_LIMIT_CONF, LARGE_TABLE_CONF],
    ids=["in place", "shuffled"],
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_scan_join_matches_regular_join(spark, tmp_path, settings, how):
    session = session_with_conf(spark, settings)
    id_col = col("id")
    df = session.range(9000, numPartitions=2).withColumn(
        "key", nullif(id_col % 4000, lit(3))
    )
    df.write.option("parquet.block.size", 10_000).mode("append").parquet(str(tmp_path))
    scan_df = session.read.parquet(str(tmp_path))
    other_df = session.range(0, 5000, 3).select(id_col, nullif(id_col % 2, lit(0)))
    other_df = other_df.toDF("key", "label")

    joined_df = scan_join(scan_df, other_df, ["key"], how)
    assert bool(re.search(r"\) Exchange", get_query_plan(joined_df))) == (
        settings is LARGE_TABLE_CONF
    )
    assert joined_df.columns[:2] == scan_df.columns
    assert row_multiset(joined_df) == row_multiset(scan_df.join(other_df, "key", how))


def test_large_merge_matches_keys_without_shuffling_stored_rows(spark, tmp_path):
    session = session_with_conf(spark, LOW_BROADCAST_LIMIT_CONF)
    store = Store(session, f"{tmp_path}/table")
    stored = [review(f"r{n}") for n in range(1200)]
    unaffected = [review(None), review(None), review("twice"), review("twice")]
    upserts = [review(f"r{n}", last_updated=at("2025-03-11")) for n in range(600, 1500)]
    store.table.replace_days(create_stored_df(session, *stored, *unaffected))

    with plans_written("parquet") as plans:
        merge_latest(
            store, create_stored_df(session, *upserts, review("r0", review_rating=1))
        )
    assert row_multiset(store.rows()) == row_multiset(
        [*stored[:600], *unaffected, *upserts]
    )
    full_row_plans = [plan for plan in plans if "review_content" in plan]
    assert full_row_plans and not [
        plan for plan in full_row_plans if "SortMergeJoin" in plan
    ]
