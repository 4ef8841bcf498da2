import json

import pytest

from tests.support import (
    create_archive_df,
    at,
    csv_text,
    delivery,
    make_erasure_request,
    create_erasure_df,
    read_csv_export,
    raw_review,
    values,
)
from veilhouse.cli import main
from veilhouse.plans.catalog import all_plans
from veilhouse.presets import read_preset_text


@pytest.fixture
def run(store, tmp_path):
    """Return a function that runs a CLI command on the store's table, expanding ``./`` to ``tmp_path``."""

    def run_command(command: str) -> None:
        args = [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
        main([*args, "--table", store.path])

    return run_command


def test_table_lifecycle_from_ingestion_to_expiry(spark, store, tmp_path, run):
    other_reviewer = {"reviewer_id": "u2", "email_address": "bo@post.example"}
    rows = [
        raw_review("a"),
        raw_review("b", **other_reviewer),
        raw_review("c", review_date="01/03/2025"),
    ]
    (tmp_path / "in.csv").write_text(csv_text(rows))
    create_erasure_df(spark, make_erasure_request(1, "u2")).write.parquet(
        str(tmp_path / "erasures")
    )

    run("ingest --input ./in.csv --exports ./out --loaded-at 2025-03-10T12:00")
    run("replay")
    run("extract --role legal --reviewer-id u1 --output ./answer")
    assert sorted(row["review_id"] for row in read_csv_export(tmp_path / "answer")) == [
        "a",
        "c",
    ]

    run("account --role legal --email-address bo@post.example --output ./answer")
    assert [row["reviewer_id"] for row in read_csv_export(tmp_path / "answer")] == [
        "u2"
    ]

    run("erase --erasures ./erasures --receipts ./receipts")
    run(
        "refresh --input ./in.csv --exports ./out --loaded-at 2025-03-11 --erasures ./erasures"
    )
    assert sorted(
        row["review_id"] for row in read_csv_export(tmp_path / "out/extract.csv")
    ) == list("aac")

    run("compact")
    run("sweep --today 2025-04-20")
    assert values(store.rows(), "reviewer_name") == ["[REDACTED]"] * 2
    run("sweep --today 2025-04-20 --drop-after 35")
    assert store.rows().count() == 0


def test_custom_rules_and_policy_override_presets(tmp_path, run):
    policy = json.loads(read_preset_text("review_policy.json")) | {
        "grants": {"desk": ["pii.name"]}
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    (tmp_path / "rules.json").write_text("{}")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        csv_text([raw_review(review_rating="five")])
    )

    run("watch --input ./inbox --checkpoint ./progress --once --rules ./rules.json")
    run("extract --role desk --output ./answer --policy ./policy.json --parts")
    (row,) = read_csv_export(tmp_path / "answer")
    assert (row["reviewer_name"], row["business_name"]) == ("Ada Quill", "[REDACTED]")


def test_backfill_preserves_original_arrival_times(spark, store, tmp_path, run):
    arrival_times = [at("2025-03-10"), at("2025-03-12")]
    files = [
        delivery(n, csv_text([raw_review()]), arrived_at)
        for n, arrived_at in enumerate(arrival_times)
    ]
    create_archive_df(spark, *files).write.parquet(f"{tmp_path}/archive")
    main(
        [
            "restore",
            "--archive",
            f"{tmp_path}/archive",
            "--output",
            f"{tmp_path}/bundles",
        ]
    )
    run("backfill --input ./bundles")
    assert values(store.rows(), "last_updated") == arrival_times


def test_unknown_role_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="unknown role 'analyst'"):
        run("extract --role analyst --output ./answer")


def test_plans_can_be_listed_and_run(spark, data_root, tmp_path, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )
    main(
        [
            "run",
            "stage_counts",
            "--data",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "rows_rejected" in spark.read.parquet(f"{tmp_path}/out").columns


def test_lenient_ingest_supports_tokenisation_round_trip_and_vault_erasure(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        csv_text([raw_review(review_date="2025-03-01 09:00")])
    )
    (tmp_path / "key").write_text("a key that is made up for the test")
    table, tokenised_table, vault, output_dir = (
        str(tmp_path / name) for name in ("t", "tokens", "vault", "out")
    )
    ingest_args = ["--input", f"{tmp_path}/in.csv", "--exports", f"{tmp_path}/exports"]
    main(["ingest", "--table", table, *ingest_args, "--lenient-times", "--parts"])
    key_args = ["--key-file", f"{tmp_path}/key"]
    main(
        [
            "tokenise",
            "--table",
            table,
            "--output",
            tokenised_table,
            "--vault",
            vault,
            *key_args,
        ]
    )

    detokenise_args = [
        "detokenise",
        "--table",
        tokenised_table,
        "--vault",
        vault,
        "--output",
        output_dir,
        "--role",
    ]
    with pytest.raises(SystemExit, match="may not see"):
        main([*detokenise_args, "marketing"])
    main([*detokenise_args, "legal"])
    assert [row["email_address"] for row in read_csv_export(output_dir)] == [
        "ada@post.example"
    ]

    create_erasure_df(
        spark, make_erasure_request(1, email="Ada@post.example")
    ).write.parquet(f"{tmp_path}/asked")
    erasure_args = [
        "--erasures",
        f"{tmp_path}/asked",
        "--receipts",
        f"{tmp_path}/receipts",
    ]
    with pytest.raises(SystemExit, match="not the vault"):
        main(["erase", "--table", table, "--vault", vault, *erasure_args])
    main(["erase", "--table", tokenised_table, "--vault", vault, *erasure_args])
    assert spark.read.parquet(vault).dropna().isEmpty()
