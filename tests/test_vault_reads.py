"""What a vault learns on its way, it does not read again. The key is made up for the tests."""

import pytest
from pyspark.sql import Observation

from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    list_data_files,
    jobs_started,
    get_query_plan,
    review,
    session_with_conf,
    create_stored_df,
    unreadable,
)
from veilhouse import Store
from veilhouse.jobs.vault import Vault
from veilhouse.operators.joins import can_broadcast, measure_broadcast_bytes

parametrize_table_size = pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["small", "large"]
)

NULL_PII = dict.fromkeys(
    ["reviewer_name", "review_ip_address", "business_name", "email_address"]
)
EDGE_CASE_ROWS = [
    review(),
    review(None, reviewer_name="", email_address=None),
    review(**NULL_PII),
] * 2

# The broadcast limit fits one vault entry, but not all four entries of a review.
LOW_BROADCAST_LIMIT_CONF = {
    "spark.veilhouse.broadcastBytes": "300",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def create_vault(spark, base_dir, settings) -> Vault:
    return Vault(
        Store(session_with_conf(spark, settings), f"{base_dir}/table"),
        f"{base_dir}/vault",
    )


@parametrize_table_size
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [review(**NULL_PII)], []], ids=["odd", "null", "empty"]
)
def test_complete_restore_skips_missing_token_scan(spark, tmp_path, settings, rows):
    vault = create_vault(spark, tmp_path, settings)
    observation = Observation()
    n_bytes = vault.deposit(create_stored_df(vault.store.spark, *rows), "key")
    vault.restore("legal", n_bytes, observation).write.parquet(f"{tmp_path}/clear")

    with jobs_started(spark) as jobs:
        assert vault.count_unrestorable(observation) == 0
    assert not jobs
    assert row_multiset(spark.read.parquet(f"{tmp_path}/clear")) == row_multiset(rows)
    assert n_bytes == measure_broadcast_bytes(vault.entries())


@parametrize_table_size
@pytest.mark.parametrize("column", ["reviewer_name", "email_address"])
def test_counts_distinct_missing_tokens_after_partial_restore(
    spark, tmp_path, settings, column
):
    vault = create_vault(spark, tmp_path, settings)
    observation = Observation()
    session = vault.store.spark
    vault.deposit(create_stored_df(session, review()), "key")
    unmatched_rows = [
        review(**NULL_PII | {column: token}) for token in ("0" * 64, "0" * 64, "")
    ]
    vault.store.table.append_once(create_stored_df(session, *unmatched_rows), "strays")

    vault.restore("legal", gaps=observation).write.parquet(f"{tmp_path}/clear")
    assert vault.count_unrestorable(observation) == 2
    assert row_multiset(spark.read.parquet(f"{tmp_path}/clear")) == row_multiset(
        [review(), *[review(**NULL_PII)] * 3]
    )


def test_skips_vault_size_scan_when_deposit_exceeds_broadcast_limit(spark, tmp_path):
    vault = create_vault(spark, tmp_path, LOW_BROADCAST_LIMIT_CONF)
    n_bytes = vault.deposit(create_stored_df(vault.store.spark, *EDGE_CASE_ROWS), "key")
    with unreadable(*list_data_files(vault.path)):
        restored_df = vault.restore("legal", n_bytes)
    assert "Broadcast" not in get_query_plan(restored_df)
    assert row_multiset(restored_df) == row_multiset(EDGE_CASE_ROWS)


def test_large_vault_is_not_broadcast_after_small_deposit(spark, tmp_path):
    vault = create_vault(spark, tmp_path, LOW_BROADCAST_LIMIT_CONF)
    vault.deposit(create_stored_df(vault.store.spark, review()), "key")
    n_bytes = vault.deposit(
        create_stored_df(vault.store.spark, review(reviewer_name="Bo")), "key"
    )
    assert can_broadcast(vault.store.spark, n_bytes)
    assert "Broadcast" not in get_query_plan(vault.restore("legal", n_bytes))
