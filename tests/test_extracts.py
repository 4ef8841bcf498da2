"""Tests for single-request extracts, request log processing and per-role exports."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    at,
    row_multiset,
    list_data_files,
    read_csv_export,
    create_raw_df,
    raw_review,
    make_access_request,
    create_request_df,
    review,
    create_stored_df,
    sorted_tuples,
    values,
)
from veilhouse import Store, UnknownRole, account_details, extract, refresh_and_extract
from veilhouse.jobs.live_refresh import refresh_while_serving
from veilhouse.presets import REVIEW_POLICY, REVIEWS
from veilhouse.sources.snapshot_table import SnapshotTable

ROWS = [
    review("a"),
    review("a"),
    review("b", business_id="b2", reviewer_name="A. Quill"),
    review(
        "c",
        reviewer_id="u2",
        email_address="bo@post.example",
        last_updated=at("2025-03-11"),
    ),
    review(None, business_id=None, reviewer_id="", email_address=None),
]


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("extracts") / "table"))
    store.table.replace_days(create_stored_df(spark, *ROWS))
    return store


def names_by_role(export_dir: Path) -> dict[str, set]:
    return {
        partition.name.removeprefix("role_name="): {
            row["reviewer_name"] for row in read_csv_export(partition)
        }
        for partition in export_dir.glob("role_name=*")
    }


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({}, [None, "a", "a", "b", "c"]),
        ({"business_id": "b1"}, ["a", "a", "c"]),
        ({"reviewer_id": "u1"}, ["a", "a", "b"]),
        ({"email_address": "bo@post.example"}, ["c"]),
        ({"business_id": "b1", "reviewer_id": "u1"}, ["a", "a"]),
        ({"business_id": "b2", "reviewer_id": "", "email_address": None}, ["b"]),
        ({"business_id": "B1"}, []),
    ],
)
def test_extract_filters_on_unmasked_values_and_writes_masked_output(
    filled, tmp_path, filters, ids
):
    result_df = extract(filled, "data_science", str(tmp_path), **filters)
    assert values(result_df, "review_id") == ids
    (part_file,) = list_data_files(tmp_path, "csv")
    assert len(read_csv_export(tmp_path)) == len(ids)
    assert part_file.read_text().startswith("review_id,")
    assert not any(pii in part_file.read_text() for pii in ("Quill", "@", "10.1.2.3"))


def test_invalid_request_writes_nothing(filled, store, tmp_path):
    output_path = str(tmp_path / "out")
    with pytest.raises(UnknownRole):
        extract(filled, "support", output_path)
    with pytest.raises(ValueError, match="reviewer_name"):
        extract(filled, "analytics", output_path, reviewer_name="Ada Quill")
    with pytest.raises(ValueError, match="outside"):
        extract(filled, "legal", f"{filled.path}/out")
    with pytest.raises(ValueError, match="reviewer_id"):
        account_details(filled, "legal", output_path, reviewer_id="")
    with pytest.raises(FileNotFoundError):
        extract(store, "legal", output_path)
    assert list(tmp_path.iterdir()) == []


def test_account_details_are_deduplicated_before_masking(filled):
    unmasked_df = account_details(filled, "legal", reviewer_id="u1")
    masked_df = account_details(filled, "analytics", email_address="ada@post.example")
    assert unmasked_df.columns == [
        "reviewer_id",
        "reviewer_name",
        "email_address",
        "reviewer_country",
    ]
    assert values(unmasked_df, "reviewer_name") == ["A. Quill", "Ada Quill"]
    assert values(masked_df, "reviewer_name") == ["[REDACTED]"] * 2


def test_loads_only_when_table_is_missing_or_refresh_is_requested(
    spark, store, tmp_path
):
    def run_extract(review_id: str, refresh: bool) -> list[str]:
        raw_df = create_raw_df(spark, raw_review(review_id))
        refresh_and_extract(
            store, raw_df, "legal", str(tmp_path / "out"), refresh, business_id="b1"
        )
        return [
            row["review_id"]
            for row in read_csv_export(tmp_path / "out" / "extract.csv")
        ]

    assert run_extract("first", refresh=False) == ["first"]
    assert run_extract("second", refresh=False) == ["first"]
    assert run_extract("third", refresh=True) == ["third"]


def test_each_extract_reads_a_consistent_snapshot_during_refresh(spark, tmp_path):
    def create_two_day_df(review_id: str):
        load_times = (at("2025-03-10"), at("2025-03-11"))
        return create_stored_df(
            spark, *[review(review_id, last_updated=ts) for ts in load_times]
        )

    table = SnapshotTable(spark, str(tmp_path / "table"), REVIEWS.stored_schema)
    table.replace_days(create_two_day_df("old"))
    requests_df = create_request_df(
        spark,
        make_access_request(1, "analytics"),
        make_access_request(2, "marketing"),
        make_access_request(3, wants_refresh=True),
    )
    output_path = str(tmp_path / "out")
    receipts_df = refresh_while_serving(
        table, create_two_day_df("new"), requests_df, REVIEW_POLICY, output_path
    )
    assert sorted_tuples(
        receipts_df, "request_id", "table_version", "extract_id", "n_rows"
    ) == [
        (1, 0, 1, 2),
        (2, 0, 1, 2),
        (3, 1, 3, 2),
    ]
    extracts_df = spark.read.parquet(f"{output_path}/before", f"{output_path}/after")
    assert row_multiset(extracts_df, "extract_id", "review_id", "reviewer_name") == {
        (1, "old", "[REDACTED]"): 2,
        (3, "new", "Ada Quill"): 2,
    }


def test_extract_leaves_no_data_in_checkpoint_dir(spark, filled, tmp_path):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    extract(filled, "legal", str(tmp_path), reviewer_id="u1")
    assert set(checkpoint_dir.iterdir()) == paths_before
