"""WARC archive tests. Pages are synthetic, and some mimic WARC records to try to confuse the parser."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import create_df_with_conflicting_columns
from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    create_df,
    records,
    session_with_conf,
    sorted_tuples,
)
from veilhouse.llm.warc import WebArchive, coalesce_ranges, resolve_revisits

SCHEMA = "page_id long, url string, html string"
LONG = "é" * 50
SHORT = "s" * 99
HUGE = "<p>filler</p>" * 500_000
NESTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", LONG),
    (2, "http://a.example/ü 2\r\nWARC-Type: revisit", LONG),
    (2, "http://a.example/ü 2\r\nWARC-Type: revisit", LONG),
    (None, None, LONG),
    (6, "", SHORT),
    (7, "http://a.example/7", SHORT),
    (8, "http://a.example/8", None),
    (9, "http://a.example/9", ""),
    (10, "http://a.example/10", NESTED_WARC_HEADER),
    (11, "http://a.example/11", HUGE),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WebArchive:
    spark = session_with_conf(spark, LARGE_TABLE_CONF)
    archive = WebArchive(spark, str(tmp_path_factory.mktemp("warc") / "a crawl"))
    archive.write(
        create_df_with_conflicting_columns(spark, PAGES, SCHEMA), archive_bytes=1000
    )
    return archive


def test_round_trip_preserves_every_page(archive):
    resolved_df = resolve_revisits(archive.read(), "payload")
    responses = {
        2: LONG,
        6: SHORT,
        7: SHORT,
        8: "",
        9: "",
        10: NESTED_WARC_HEADER,
        11: HUGE,
    }
    expected = [
        (page_id, "response", None, html.encode())
        for page_id, html in responses.items()
    ]
    expected += [(page_id, "revisit", 2, LONG.encode()) for page_id in (2, 5, None)]
    assert row_multiset(
        resolved_df, "page_id", "record_type", "refers_to", "payload"
    ) == dict.fromkeys(expected, 1)


def test_index_points_to_standalone_gzip_members(archive):
    entries = records(archive.index())
    archive_dir = Path(archive.folder, "archives")
    sizes = [path.stat().st_size for path in archive_dir.iterdir()]
    assert len(sizes) > 1 and sum(sizes) == sum(entry["length"] for entry in entries)
    (entry,) = (entry for entry in entries if entry["url"] == "http://a.example/7")
    member = (archive_dir / entry["archive"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    header, block = gzip.decompress(member).decode().split("\r\n\r\n", 1)
    assert header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert f"Content-Length: {len(block) - 4}" in header and block.endswith(
        f"{SHORT}\r\n\r\n"
    )
    assert entry["digest"] == hashlib.sha256(SHORT.encode()).hexdigest()


def test_filtered_read_fetches_only_selected_records_and_their_originals(archive):
    selected_df = archive.with_originals(archive.index().where("page_id IN (5, 7)"))
    actual = sorted_tuples(archive.read(selected_df), "page_id", "record_type")
    assert actual == [(2, "response"), (5, "revisit"), (7, "response")]


def test_coalesces_nearby_ranges_into_bounded_requests():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 100), (140, 1)]
    assert [*coalesce_ranges(ranges, max_gap=5, max_bytes=50)] == [
        ranges[:3],
        ranges[3:5],
        ranges[5:],
    ]


def test_existing_archive_cannot_be_overwritten(archive):
    with pytest.raises(FileExistsError):
        archive.write(create_df(archive.spark, [], SCHEMA))


def test_corrupt_record_raises(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_df(spark, PAGES[:1], SCHEMA))
    (path,) = tmp_path.glob("archives/*.warc.gz")
    path.write_bytes(path.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException):
        archive.read().collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_df(spark, [], SCHEMA))
    assert resolve_revisits(archive.read(), "payload").isEmpty()
