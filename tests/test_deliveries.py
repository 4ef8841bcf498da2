"""Tests for reading CSV deliveries. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import transform

from tests.support import (
    create_archive_df,
    at,
    row_multiset,
    csv_text,
    list_data_files,
    delivery,
    evaluate_column_function,
    raw_review,
    records,
    session_with_conf,
    sorted_tuples,
)
from veilhouse.jobs.delivery_audit import audit_deliveries, find_misplaced_pii
from veilhouse.jobs.ingest import ingest
from veilhouse.operators.rules import RuleSet
from veilhouse.presets import REVIEW_POLICY, REVIEWS
from veilhouse.sources.csv_text import (
    field_value,
    parse_records_by_header,
    split_fields,
    split_records,
)
from veilhouse.sources.deliveries import (
    is_single_load,
    read_deliveries,
    restore_deliveries,
    read_delivery_stream,
)
from veilhouse.store import Store
from veilhouse.streaming.reviews import append_valid

LOADED_AT = raw_review()["last_updated"]
EDGE_CASE_TEXTS = [
    'a "b", c',
    "two\n\nlines",
    "back\\",
    '\\"',
    " padded ",
    "\U0001f600",
    "null",
    "#",
]
EDGE_CASE_TEXTS += ["a\0b", '""', '","', "\t"]
EDGE_CASE_ROWS = [raw_review(text, review_content=text) for text in EDGE_CASE_TEXTS]


@pytest.fixture(params=["file", "bundle"])
def read(spark, tmp_path, request):
    """Return a function that reads CSV text via a plain file or an equivalent restored bundle."""

    def read_as_file(text: str):
        (tmp_path / "delivery.csv").write_bytes(text.encode())
        return read_deliveries(
            spark, str(tmp_path / "delivery.csv"), REVIEWS, LOADED_AT
        )

    def read_as_bundle(text: str):
        restore_deliveries(
            create_archive_df(spark, delivery(1, text, LOADED_AT)), str(tmp_path)
        )
        return read_deliveries(spark, str(tmp_path), REVIEWS)

    return read_as_file if request.param == "file" else read_as_bundle


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_preserves_values(read, line_end):
    text = "\ufeff" + csv_text(EDGE_CASE_ROWS, lineterminator=line_end).rstrip()
    assert row_multiset(read(text)) == row_multiset(EDGE_CASE_ROWS)


def build_malformed_csv(n_records: int) -> str:
    """Build CSV text with stray quotes, blank lines and a very wide record.

    LF, CRLF and CR line endings appear both between records and inside quoted fields.
    """
    rng = random.Random(0)
    fields = [
        "",
        "plain",
        '27" screen',
        '"a,b"',
        '"\n"',
        '"a\r\n\nb\r"',
        '"""\n"""',
        '",\n,"',
    ]
    fields.append('"' + "line\n" * 90 + '"')
    lines = [f"r{n}," + ",".join(rng.choices(fields, k=4)) for n in range(n_records)]
    lines = ["header", *lines, "wide" + "," * 21_000, "last" + "," * 11 + "2025-03-01"]
    return "\n" + "".join(
        line + rng.choice(["\n", "\r\n", "\r", "\n\r\n"]) for line in lines
    )


def parse_with_python_csv(text: str) -> list[dict]:
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        dict(zip(REVIEWS.columns, [v or None for v in row] + [None] * 12))
        for row in rows
    ]


def test_reads_mixed_line_endings_and_very_wide_records_without_data_loss(read):
    text = build_malformed_csv(60)
    assert row_multiset(read(text).drop("last_updated")) == row_multiset(
        parse_with_python_csv(text)
    )


@pytest.mark.parametrize("piece_bytes", [199, 1024])
def test_records_do_not_depend_on_file_split_boundaries(spark, tmp_path, piece_bytes):
    session = session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": str(piece_bytes)}
    )
    texts = {
        "a.csv": "\n" * 300 + build_malformed_csv(80),
        "b.csv": csv_text(EDGE_CASE_ROWS),
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    actual_df = read_deliveries(session, str(tmp_path), REVIEWS).drop("last_updated")
    assert row_multiset(actual_df) == row_multiset(
        row for text in texts.values() for row in parse_with_python_csv(text)
    )


@pytest.mark.parametrize("layout", ["plain", "bundled"])
@pytest.mark.parametrize("job", ["ingest", "watch"])
def test_batch_and_streaming_loads_store_every_record_of_malformed_file(
    spark, tmp_path, job, layout
):
    text = build_malformed_csv(20)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    if layout == "plain":
        (input_dir / "a.csv").write_bytes(text.encode())
    else:
        restore_deliveries(create_archive_df(spark, delivery(1, text)), str(input_dir))
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "1500"})
    store = Store(session, str(tmp_path / "table"), rules=RuleSet())
    if job == "ingest":
        ingest(store, str(input_dir), str(tmp_path / "exports"))
    else:
        stream = read_delivery_stream(session, str(input_dir), REVIEWS)
        append_valid(stream, store).catch_up(str(tmp_path / "checkpoint"))
    columns = "review_id", "reviewer_name", "review_title", "review_content"
    assert row_multiset(store.rows(), *columns) == row_multiset(
        parse_with_python_csv(text), *columns
    )
    assert sorted_tuples(store.rows().where("review_id = 'last'"), "review_date") == [
        (at("2025-03-01"),)
    ]


def test_fields_map_to_columns_by_position(read):
    text = "any,header\n" + 'r1,"",\n\n' + "r2,Ada" + "," * 15 + "extra\n"
    assert sorted_tuples(read(text), "review_id", "reviewer_name", "review_date") == [
        ("r1", None, None),
        ("r2", "Ada", None),
    ]


@pytest.mark.parametrize("text", ["", csv_text([])], ids=["empty", "header only"])
def test_file_without_records_returns_no_rows(read, text):
    assert records(read(text)) == []


def test_load_timestamp_is_stable_across_actions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([raw_review()]))
    raw_df = read_deliveries(spark, str(tmp_path), REVIEWS)
    assert records(raw_df) == records(raw_df)
    assert is_single_load(raw_df)


def test_header_check_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([raw_review()], REVIEWS.columns[::-1]))
    with pytest.raises(SparkRuntimeException, match="header does not conform"):
        read_deliveries(spark, str(tmp_path), REVIEWS, check_header=True).collect()


def test_restore_compacts_deliveries_and_preserves_arrival_times(spark, tmp_path):
    rows = [
        raw_review(f"r{n}", last_updated=at(f"2025-03-10 12:00:00.{n:06}"))
        for n in range(500)
    ]
    files = [
        delivery(n, csv_text([row]), row["last_updated"]) for n, row in enumerate(rows)
    ]
    restore_deliveries(create_archive_df(spark, *files), str(tmp_path))
    assert (
        len(list_data_files(tmp_path, "txt")) <= spark.sparkContext.defaultParallelism
    )
    assert row_multiset(read_deliveries(spark, str(tmp_path), REVIEWS)) == row_multiset(
        rows
    )


def test_malformed_quoting_does_not_corrupt_other_deliveries(spark, tmp_path):
    malformed_records = [
        'x,"never closed',
        'x,"a"b"c,"d',
        'x,"a" "b',
        'x,27" screen,"',
        'x, "a\n',
        'x,"a\n"b',
    ]
    texts = [
        text
        for record in malformed_records * 10
        for text in (f"header\n{record}", csv_text(EDGE_CASE_ROWS))
    ]
    files = [delivery(file_id, text) for file_id, text in enumerate(texts)]
    restore_deliveries(create_archive_df(spark, *files), str(tmp_path))
    raw_df = read_deliveries(spark, str(tmp_path), REVIEWS)
    assert row_multiset(raw_df.where("review_id != 'x'")) == row_multiset(
        EDGE_CASE_ROWS * 60
    )
    assert raw_df.where("review_id = 'x'").count() == 60


def test_header_check_raises_for_bundles(spark, tmp_path):
    restore_deliveries(create_archive_df(spark), str(tmp_path))
    with pytest.raises(ValueError, match="no header"):
        read_deliveries(spark, str(tmp_path), REVIEWS, check_header=True)


def test_restore_rejects_directory_containing_plain_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([]))
    with pytest.raises(FileExistsError):
        restore_deliveries(create_archive_df(spark), str(tmp_path))


TABLE_STRATEGY = st.lists(
    st.lists(st.text('a ,"\n\r\\é', max_size=6), min_size=1, max_size=4)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(TABLE_STRATEGY, min_size=10, max_size=20))
def test_parser_round_trips_standard_csv_writer_output(spark, tables):
    expected = {}
    for table in tables:
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerows(table)
            expected[buffer.getvalue()] = [
                [field or None for field in row] for row in table
            ]

    def parse(text):
        return transform(
            split_records(text), lambda r: transform(split_fields(r), field_value)
        )

    assert evaluate_column_function(spark, parse, expected) == expected


def test_fields_can_map_to_columns_by_header(spark):
    row = raw_review(review_content='""' * 50_000, Notes="dropped")
    columns = ["Notes", *REVIEWS.columns[:0:-1]]
    parsed_df = parse_records_by_header(
        create_archive_df(spark, delivery(7, csv_text([row], columns))), REVIEWS
    )
    values = {name: row[name] for name in REVIEWS.columns}
    assert records(parsed_df) == [
        {"file_id": 7, "record_no": 1, **values, "review_id": None}
    ]


def test_audit_counts_and_quarantines_malformed_records(spark, tmp_path):
    ragged_csv = 'a,b\n1\n\n"2\n",2\n3,3,3'
    texts = [
        "\n",
        csv_text([raw_review()]),
        csv_text([], REVIEWS.columns[::-1]),
        ragged_csv,
        ragged_csv,
    ]
    archive_df = create_archive_df(
        spark, *[delivery(n, text) for n, text in enumerate(texts)]
    )
    assert sorted_tuples(
        audit_deliveries(archive_df, REVIEWS, str(tmp_path / "misfits"))
    ) == [
        (0, "empty", 0, 0, 0, None),
        (1, "standard", 1, 0, 0, None),
        (2, "reordered", 0, 0, 0, None),
        (3, "other", 3, 1, 1, None),
        (4, "other", 3, 1, 1, 3),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "misfits")).where("file_id = 3")
    assert sorted_tuples(quarantined_df, "record_no", "record") == [
        (1, "1"),
        (3, "3,3,3"),
    ]


def test_detects_pii_shifted_by_unquoted_comma(spark):
    shifted_csv = csv_text([raw_review()]).replace("Ada Quill", "Quill, Ada")
    archive_df = create_archive_df(
        spark, delivery(1, csv_text([raw_review()])), delivery(2, shifted_csv)
    )
    assert sorted_tuples(find_misplaced_pii(archive_df, REVIEWS, REVIEW_POLICY)) == [
        (2, "business_id", "ip", 1, 1),
        (2, "reviewer_country", "email", 1, 1),
    ]
