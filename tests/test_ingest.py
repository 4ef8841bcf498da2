"""Tests for batch loads and backfills."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf
from pyspark.sql.types import DoubleType, TimestampType

from tests.support import (
    at,
    row_multiset,
    crash_in,
    csv_text,
    list_data_files,
    read_csv_export,
    create_raw_df,
    raw_review,
    review,
    create_stored_df,
    sorted_tuples,
    values,
)
from veilhouse import (
    Dataset,
    Field,
    Policy,
    Rule,
    RuleError,
    RuleSet,
    UnknownRole,
    ingest,
)
from veilhouse.jobs.backfill import backfill, read_completed_rows
from veilhouse.jobs.ingest import LoadReport, load_batch
from veilhouse.sources.day_table import DayPartitionedTable

DAY = date(2025, 3, 10)
BATCH = [
    raw_review("a"),
    raw_review("a", review_rating="2", review_date="2025-03-02"),
    raw_review("a", review_rating="9", review_date="2025-03-03"),
    raw_review("b"),
    raw_review(None),
]


def test_ingest_stores_unmasked_rows_and_exports_masked_rows(store, tmp_path, caplog):
    (tmp_path / "in.csv").write_text(csv_text(BATCH))
    with caplog.at_level("INFO", "veilhouse"):
        report = ingest(
            store, str(tmp_path / "in.csv"), str(tmp_path / "out"), "marketing"
        )

    assert report == LoadReport(
        5, 5, rows_rejected=2, rows_stored=2, days=store.table.days()
    )
    assert {"read 5 rows", "typed 5 rows"} <= set(caplog.messages)
    assert sorted_tuples(
        store.rows(), "review_id", "review_rating", "reviewer_name"
    ) == [
        ("a", 2, "Ada Quill"),
        ("b", 4, "Ada Quill"),
    ]
    assert sorted_tuples(store.quarantine.read(), "review_rating", "failed_rules") == [
        ("4", "id_present"),
        ("9", "rating_range"),
    ]
    export_dir = tmp_path / "out" / "marketing_final_output.csv"
    assert len(list_data_files(export_dir, "csv")) == 1
    assert list(read_csv_export(export_dir)[0]) == list(raw_review())
    assert [row["reviewer_name"] for row in read_csv_export(export_dir)] == [
        "[REDACTED]"
    ] * 2


def test_load_without_rules_or_deduplication_stores_all_records(spark, store):
    store_without_rules = replace(store, rules=RuleSet())
    report = load_batch(
        store_without_rules, create_raw_df(spark, *BATCH), deduplicate=False
    )
    assert report == LoadReport(5, 5, 0, 5, [DAY])
    assert values(store.rows(), "review_id") == [None, "a", "a", "a", "b"]


def test_reload_overwrites_day_partition_and_its_quarantined_rows(spark, store):
    previous_day_row = review("old", last_updated=at("2025-03-09"))
    store.table.replace_days(create_stored_df(spark, previous_day_row))
    load_batch(store, create_raw_df(spark, *BATCH))
    load_batch(store, create_raw_df(spark, raw_review("c")))
    assert row_multiset(store.rows()) == row_multiset([previous_day_row, review("c")])
    assert store.quarantine.read().count() == 0


@pytest.mark.parametrize(
    "batch", [[], [raw_review(None)]], ids=["empty", "all invalid"]
)
def test_batch_without_valid_rows_preserves_partition_and_exports_no_rows(
    spark, store, tmp_path, batch
):
    store.table.replace_days(create_stored_df(spark, review()))
    report = ingest(store, create_raw_df(spark, *batch), str(tmp_path / "out"))
    assert report == LoadReport(len(batch), len(batch), len(batch), 0, [])
    assert row_multiset(store.rows()) == row_multiset([review()])
    assert len(list_data_files(tmp_path / "out", "csv")) == 1
    assert read_csv_export(tmp_path / "out") == []


def test_ingest_rejects_invalid_arguments_before_writing(spark, store, tmp_path):
    raw_df = create_raw_df(spark, *BATCH)
    output_path = str(tmp_path / "out")
    with pytest.raises(UnknownRole):
        ingest(store, raw_df, output_path, "analyst")
    with pytest.raises(RuleError):
        ingest(
            replace(store, rules=RuleSet((Rule("x", "not_null", ("phone",)),))),
            raw_df,
            output_path,
        )
    with pytest.raises(ValueError, match="outside"):
        ingest(store, raw_df, store.path)
    assert list(tmp_path.iterdir()) == []


def test_ingest_supports_custom_dataset_through_configuration(store, tmp_path):
    fields = (
        Field("Meter", "meter"),
        Field("Owner", "owner"),
        Field("kWh", "kwh", DoubleType()),
        Field("Read At", "read_at", TimestampType()),
    )
    meter_store = replace(
        store,
        dataset=Dataset(fields, key=("meter",), written_at="read_at"),
        rules=RuleSet.from_document({"primary_key": ["meter"]}),
        policy=Policy({"owner": "pii.name"}, {"pii.name": "redact"}, {"grid": []}),
    )
    lines = [
        "Meter,Owner,kWh,Read At",
        "m1,Ada,1.5,2025-01-01",
        "m1,Ada,2.5,2025-01-02",
        ",Bo,1,",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    ingest(meter_store, str(tmp_path / "in.csv"), str(tmp_path / "out"), "grid")
    (row,) = read_csv_export(tmp_path / "out")
    assert (row["meter"], row["owner"], row["kwh"]) == ("m1", "[REDACTED]", "2.5")


def test_backfill_resumes_after_crash(spark, store):
    days = [date(2025, 3, n) for n in (10, 11, 13, 14)]
    load_times = [at(f"{day} 23:59:59.999999") for day in days]
    raw_df = create_raw_df(
        spark, *[raw_review(last_updated=ts) for ts in load_times * 2]
    )
    expected = [review(last_updated=ts) for ts in load_times]

    with crash_in(DayPartitionedTable, "mark", after_calls=1):
        backfill(store, raw_df, days_per_step=2)
    assert row_multiset(read_completed_rows(store)) == row_multiset(expected[:2])
    completed_files = list_data_files(store.table.folder(days[0]))
    Path(store.table.folder(days[2]), "part-half-written.parquet").write_bytes(b"PAR1")

    assert backfill(replace(store), raw_df) == days[2:]
    assert row_multiset(store.rows()) == row_multiset(expected)
    assert list_data_files(store.table.folder(days[0])) == completed_files
    assert backfill(store, raw_df) == []


def test_load_reads_input_once(spark, store):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: read_count.add(1) or value).asNondeterministic()
    load_batch(
        store,
        create_raw_df(spark, *BATCH).withColumn("review_id", counting_udf("review_id")),
    )
    assert read_count.value == len(BATCH)


@pytest.mark.parametrize(
    ("batch", "n_rejected", "n_stored"),
    [
        (BATCH * 2, 4, 2),
        ([raw_review(review_content=None)], 0, 1),
        (BATCH[-1:], 1, 0),
        ([], 0, 0),
    ],
    ids=["repeated", "null text", "null key", "empty"],
)
def test_load_materializes_input_before_table_and_quarantine_writes(
    spark, store, monkeypatch, batch, n_rejected, n_stored
):
    read_count = spark.sparkContext.accumulator(0)
    read_counts_before_write = []
    counting_udf = udf(lambda value: read_count.add(1) or value).asNondeterministic()
    replace_days = DayPartitionedTable.replace_days

    def replace_days_spy(*args, **kwargs):
        read_counts_before_write.append(read_count.value)
        return replace_days(*args, **kwargs)

    monkeypatch.setattr(DayPartitionedTable, "replace_days", replace_days_spy)
    raw_df = create_raw_df(spark, *batch).withColumn(
        "review_id", counting_udf("review_id")
    )
    report = load_batch(store, raw_df)

    assert read_counts_before_write == [len(batch)] * 2
    assert read_count.value == report.rows_read == report.rows_typed == len(batch)
    assert (report.rows_rejected, report.rows_stored) == (n_rejected, n_stored)


@pytest.mark.parametrize(("single_file", "n_files"), [(True, 1), (False, 3)])
def test_single_file_flag_controls_export_file_count(
    spark, store, tmp_path, single_file, n_files
):
    raw_df = create_raw_df(
        spark, *[raw_review(last_updated=at(f"2025-03-{day}")) for day in (10, 11, 12)]
    )
    ingest(store, raw_df, str(tmp_path / "out"), single_file=single_file)
    assert len(list_data_files(tmp_path / "out", "csv")) == n_files
    assert len(read_csv_export(tmp_path / "out")) == 3


def test_lenient_timestamp_parsing_is_opt_in_for_casts_and_date_rules(spark, store):
    expected_parsed = {
        "2024-03-05T10:00:00.123Z": at("2024-03-05 10:00:00.123"),
        "2024-03-05 10:00:00.999999999+0130": at("2024-03-05 08:30:00.999999"),
        " 2024-03-05 10:00 ": at("2024-03-05 10:00"),
    }
    expected_rejected = dict.fromkeys(
        ["2024-03-05 10:00Z", "2024-03-05 25:00", "2024-03-05 10:00:00."], "date_type"
    )
    expected_rejected["2025-03-11 00:00"] = "date_max"
    raw_df = create_raw_df(
        spark,
        *[
            raw_review(text, review_date=text)
            for text in expected_parsed | expected_rejected
        ],
    )
    assert load_batch(store, raw_df).rows_stored == 0

    load_batch(replace(store, dataset=store.dataset.with_lenient_times()), raw_df)
    assert (
        dict(sorted_tuples(store.rows(), "review_id", "review_date")) == expected_parsed
    )
    assert (
        dict(sorted_tuples(store.quarantine.read(), "review_id", "failed_rules"))
        == expected_rejected
    )
