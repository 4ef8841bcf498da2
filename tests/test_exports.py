import pytest
from pyspark.sql.functions import lit, unhex

from tests.support import (
    NON_DEFAULT_CONF,
    at,
    row_multiset,
    list_data_files,
    read_csv_export,
    plans_written,
    review,
    session_with_conf,
    create_stored_df,
)
from veilhouse.presets import REVIEWS
from veilhouse.sources import exports
from veilhouse.sources.exports import read_export, write_csv_file, write_csv_parts

# Synthetic values that incorrect CSV options would corrupt.
EDGE_CASE_TEXTS = [
    '"',
    'a "b", c',
    "\\",
    '\\"',
    "a\n\nb\n",
    "a\r\nb",
    "a\rb",
    " ",
    "null",
    "#",
    "\t",
]
EDGE_CASE_TEXTS += ["\0", "\ufeff", "\u2028", '""', "\\N"]


@pytest.mark.parametrize(
    ("export", "n_files"), [(write_csv_parts, 3), (write_csv_file, 1)]
)
def test_export_round_trip_preserves_values(spark, tmp_path, export, n_files):
    session = session_with_conf(spark, NON_DEFAULT_CONF)
    rows = [
        review(text, review_content=text + "\U0001f600" + text)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        review(None, review_rating=None, review_date=at("1500-03-01 01:02:03.000456"))
    ]
    export(create_stored_df(session, *rows).repartition(3), str(tmp_path))

    assert len(list_data_files(tmp_path, "csv")) == n_files
    assert row_multiset(
        read_export(session, str(tmp_path), REVIEWS.stored_schema)
    ) == row_multiset(rows)
    assert row_multiset(read_csv_export(tmp_path), "review_content") == row_multiset(
        rows, "review_content"
    )


def test_single_file_export_overwrites_previous_export(spark, tmp_path):
    write_csv_parts(spark.range(100, numPartitions=4), str(tmp_path))
    write_csv_file(spark.range(3, numPartitions=3), str(tmp_path))
    assert len(list_data_files(tmp_path, "csv")) == 1
    assert sorted(row["id"] for row in read_csv_export(tmp_path)) == ["0", "1", "2"]


def test_empty_export_writes_header_only(spark, tmp_path):
    write_csv_file(create_stored_df(spark), str(tmp_path))
    (part_file,) = list_data_files(tmp_path, "csv")
    assert part_file.read_text() == ",".join(REVIEWS.stored_schema.names) + "\n"


def test_single_file_export_ignores_max_records_per_file(spark, tmp_path):
    session = session_with_conf(spark, {"spark.sql.files.maxRecordsPerFile": "10"})
    write_csv_file(session.range(5_000_001, numPartitions=4), str(tmp_path))
    (part_file,) = list_data_files(tmp_path, "*")
    content = part_file.read_bytes()
    assert part_file.suffix == ".csv" and content.startswith(b"id\n")
    assert (content.count(b"id"), content.count(b"\n")) == (1, 5_000_002)


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv_file(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["mounted disk", "one writer"]
)
@pytest.mark.parametrize("n_rows", [0, 3000])
def test_single_file_export_avoids_shuffle_on_mounted_disk(
    spark, tmp_path, monkeypatch, is_mounted, n_rows
):
    if not is_mounted:
        monkeypatch.setattr(exports, "can_join", lambda *_: False)
    session = session_with_conf(spark, {"spark.veilhouse.fileBlockBytes": "4096"})
    df = session.range(-3000, n_rows, numPartitions=6).where("id >= 0")
    with plans_written("text") as plans:
        write_csv_file(df, str(tmp_path))

    assert any("Exchange" in plan for plan in plans) != is_mounted
    (part_file,) = list_data_files(tmp_path, "csv")
    header, *lines = part_file.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(n_rows)))
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        part_file.name,
        "_SUCCESS",
    }


@pytest.mark.parametrize("n_columns", [1, 2, len(REVIEWS.stored_schema)])
def test_single_and_parallel_writers_produce_identical_bytes(
    spark, tmp_path, monkeypatch, n_columns
):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    session = session_with_conf(spark, NON_DEFAULT_CONF | small_batch_conf)
    rows = [
        review(text, reviewer_name=None, review_title=text)
        for text in [*EDGE_CASE_TEXTS, ""]
    ]
    rows += [
        review(
            review_rating=None, review_date=at("1500-03-01 01:02"), ingestion_date=None
        )
    ]
    # Simulate corrupt data with a string that is not valid UTF-8.
    invalid_utf8 = unhex(lit("61ff")).cast("string")
    stored_df = create_stored_df(session, *rows).withColumn(
        "review_content", invalid_utf8
    )
    export_df = stored_df.select(stored_df.columns[:n_columns]).coalesce(1)

    write_csv_file(export_df, str(tmp_path / "many"))
    monkeypatch.setattr(exports, "can_join", lambda *_: False)
    write_csv_file(export_df, str(tmp_path / "one"))

    parallel_writer_file, single_writer_file = list_data_files(tmp_path, "csv")
    assert single_writer_file.read_bytes() == parallel_writer_file.read_bytes()
