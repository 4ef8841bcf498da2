"""Restoring from a vault that is too large to broadcast. The key is made up for the tests."""

import re

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    at,
    row_multiset,
    get_query_plan,
    review,
    session_with_conf,
    create_stored_df,
    values,
)
from veilhouse import Store
from veilhouse.jobs.vault import Vault


@pytest.fixture
def vault(spark, tmp_path) -> Vault:
    return Vault(
        Store(session_with_conf(spark, LARGE_TABLE_CONF), f"{tmp_path}/table"),
        f"{tmp_path}/vault",
    )


def test_restore_shuffles_rows_once_for_all_pii_columns(vault):
    rows = [review(), review(), review(None, reviewer_name="", email_address=None)]
    rows += [review(**dict.fromkeys(vault.columns))]
    rows += [
        review(reviewer_name=f"Bo {n}", last_updated=at(f"2025-03-2{n}"))
        for n in range(5)
    ]
    vault.deposit(create_stored_df(vault.store.spark, *rows), "key")

    restored_df = vault.restore("legal")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", get_query_plan(restored_df))
    assert sum("review_content" in columns for columns in shuffle_inputs) == 1
    assert restored_df.columns == vault.store.rows().columns
    assert row_multiset(restored_df) == row_multiset(rows)


def test_restore_requires_exact_token_match(vault):
    spark = vault.store.spark
    vault.deposit(create_stored_df(spark, review()), "key")
    (token,) = values(vault.store.rows(), "reviewer_name")
    names = [token, token.upper(), "0" * 64, "Ada", "Bo"]
    rows = [
        review(**dict.fromkeys(vault.columns) | {"reviewer_name": name})
        for name in names
    ]
    vault.store.table.replace_days(create_stored_df(spark, *rows))

    assert row_multiset(vault.restore("legal"), "reviewer_name") == {
        ("Ada Quill",): 1,
        (None,): 4,
    }
    assert vault.count_unrestorable() == 4


def test_restore_returns_no_rows_for_empty_table(vault):
    vault.deposit(create_stored_df(vault.store.spark), "key")
    assert not row_multiset(vault.restore("legal"))
