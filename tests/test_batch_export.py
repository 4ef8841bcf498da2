"""Tests for exporting an ingested batch as a single file."""

from dataclasses import replace

from tests.support import (
    row_multiset,
    session_with_mount_table,
    list_data_files,
    read_csv_export,
    plans_written,
    create_raw_df,
    raw_review,
)
from veilhouse import Store, ingest
from veilhouse.operators.joins import measure_broadcast_bytes
from veilhouse.operators.rules import RuleSet
from veilhouse.sources import exports

ROWS = [
    raw_review("a"),
    raw_review("a"),
    raw_review("b"),
    raw_review("c", review_rating="five"),
]


def run_parallel_export(
    store: Store, export_dir, role: str, via: str = "", **options
) -> list[dict]:
    with plans_written("text") as plans:
        ingest(
            store,
            create_raw_df(store.spark, *ROWS),
            via or str(export_dir),
            role,
            **options,
        )
    assert plans and not [plan for plan in plans if "SinglePartition" in plan]
    assert len(list_data_files(export_dir / f"{role}_final_output.csv", "*")) == 1
    return read_csv_export(export_dir)


def test_exports_full_unvalidated_batch_without_single_partition_shuffle(
    store, tmp_path
):
    store_without_rules = replace(store, rules=RuleSet())
    rows = run_parallel_export(
        store_without_rules, tmp_path / "out", "legal", deduplicate=False
    )
    assert row_multiset(rows, "review_id", "reviewer_name") == row_multiset(
        ROWS, "review_id", "reviewer_name"
    )


def test_exports_masked_validated_batch_without_single_partition_shuffle(
    store, tmp_path
):
    rows = run_parallel_export(store, tmp_path / "out", "analytics")
    assert row_multiset(rows, "review_id", "reviewer_name") == {
        (key, "[REDACTED]"): 1 for key in "ab"
    }


def test_parallel_export_writes_unvalidated_batch_on_viewfs(store, tmp_path):
    session, mount_uri = session_with_mount_table(store.spark, tmp_path)
    store_without_rules = replace(store, spark=session, rules=RuleSet())
    subdir = "new/a b%20c"
    rows = run_parallel_export(
        store_without_rules,
        tmp_path / subdir,
        "legal",
        via=f"{mount_uri}/{subdir}",
        deduplicate=False,
    )
    assert row_multiset(rows, "review_id", "reviewer_name") == row_multiset(
        ROWS, "review_id", "reviewer_name"
    )


def test_parallel_export_overwrites_masked_output_on_viewfs(spark, tmp_path):
    session, mount_uri = session_with_mount_table(spark, tmp_path)
    store = Store(session, f"{mount_uri}/table")
    for _ in range(2):
        rows = run_parallel_export(
            store, tmp_path / "out", "analytics", via=f"{mount_uri}/out"
        )
        assert row_multiset(rows, "review_id", "reviewer_name") == {
            (key, "[REDACTED]"): 1 for key in "ab"
        }


def test_single_writer_shuffle_is_much_smaller_than_export(
    store, tmp_path, monkeypatch
):
    # Use distinct synthetic email addresses so that their hashes compress poorly.
    rows = [
        raw_review(f"r{n}", email_address=f"ada{n}@post.example") for n in range(3000)
    ]
    raw_df = create_raw_df(store.spark, *rows)
    shuffle_sizes = []
    original_repartition = type(raw_df).repartition

    def measure_and_repartition(df, *args):
        if args == (1,):
            shuffle_sizes.append(measure_broadcast_bytes(df))
        return original_repartition(df, *args)

    monkeypatch.setattr(type(raw_df), "repartition", measure_and_repartition)
    monkeypatch.setattr(exports, "can_join", lambda *_: False)
    ingest(store, raw_df, str(tmp_path / "out"))

    (part_file,) = list_data_files(tmp_path / "out", "csv")
    assert row_multiset(read_csv_export(tmp_path / "out"), "review_id") == row_multiset(
        rows, "review_id"
    )
    assert 0 < sum(shuffle_sizes) < part_file.stat().st_size / 3
