"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its archive, offset, length, URL and
payload digest. Readers filter the index like any other table. Only the selected byte ranges are
fetched, in sorted order and with nearby ranges coalesced into one request.

Tasks open archives through PyArrow, so they can be stored on any file system that it supports.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from veilhouse.llm.batches import Batches
from veilhouse.llm.rows import join_annotations, with_unique_key
from veilhouse.operators.joins import join_summary, salted_join
from veilhouse.sources import files
from veilhouse.sources.scratch import materialize, materialize_and_count

_IDENTITY_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "original_id": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _IDENTITY_FIELDS
    | {
        "digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(_IDENTITY_FIELDS | {"payload": pa.binary()})

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
# Reads are partitioned by archive stripe, so that adjacent records go to the same task.
_STRIPE_BYTES = 2 * 2**20
_BATCH_BYTES = 4 * 2**20


class WebArchive:
    """A folder with WARC files under ``archives`` and a Parquet ``index`` of their records."""

    def __init__(self, spark: SparkSession, folder: str):
        fs, path = files.locate(spark, f"{folder}/archives")
        self.spark, self.folder = spark, folder
        self._archives = fs.makeQualified(path).toUri().toASCIIString()

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        archive_bytes: int = 128 * 2**20,
        id_column: str = "page_id",
        url_column: str = "url",
        payload_column: str = "html",
    ) -> None:
        """Write one record per row, and the index. The folder must not already hold an archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id
        is stored as a response and the others, including duplicate rows, as revisits. Null ids
        sort last. A null payload is written as empty, and a missing URL as about:invalid.
        Archive files are named by content hash, so task retries do not create duplicate files.
        """
        if files.exists(self.spark, f"{self.folder}/archives"):
            raise FileExistsError(f"{self.folder} already holds an archive")
        files.make_folder(self.spark, f"{self.folder}/archives")
        payload = coalesce(col("payload").cast("binary"), lit(b""))
        input_df = pages.select(id_column, url_column, payload_column).toDF(
            "id", "url", "payload"
        )
        keyed_df = with_unique_key(input_df, "id", payload).select(
            "key", "id", "row.url", "value"
        )

        dedup_candidates = keyed_df.where(F.length("value") >= min_revisit_bytes)
        digests = materialize(
            dedup_candidates.select(
                "key", "url", unhex(sha2("value", 256)).alias("sum")
            )
        )
        originals = digests.groupBy("sum").agg(
            F.min("key").alias("original_key"),
            min_by("url", "key").alias("original_url"),
            count("*").alias("copies"),
        )
        duplicates = join_summary(
            digests.drop("url"), originals.where("copies > 1"), ["sum"], "copies"
        )
        revisits = duplicates.where("key != original_key").drop("sum", "copies")

        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_partition = partial(_write_archives, self._archives, date, archive_bytes)
        index = join_annotations(keyed_df, revisits, "left").mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return one entry per record. A revisit's ``original_id`` is its response's record id."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def with_originals(self, entries: DataFrame) -> DataFrame:
        """Return the given index entries plus those of the responses their revisits refer to."""
        record_ids = entries.select(
            explode(array("record_id", "original_id")).alias("record_id")
        )
        return self.index().join(record_ids.distinct(), "record_id", "left_semi")

    def read(
        self, entries: DataFrame | None = None, max_gap: int = 64 * 2**10
    ) -> DataFrame:
        """Fetch and parse the records for the given index ``entries``, or all records by default.

        Ranges up to ``max_gap`` bytes apart are fetched together. Every column comes from the
        record itself, and a revisit's ``payload`` is null. A corrupt record raises an error.
        """
        ranges = (self.index() if entries is None else entries).select(
            "archive", "offset", "length"
        )
        # An explicit count stops AQE from coalescing partitions that are small but costly to fetch.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            ranges.repartition(
                n_partitions, "archive", floor(col("offset") / _STRIPE_BYTES)
            )
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(
                partial(_read_ranges, self._archives, max_gap),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose ``page_id`` becomes ``refers_to``.

    Pass ``payload`` or columns derived from it. A revisit whose response is missing gets nulls.
    """
    records, n_records = materialize_and_count(records)
    responses = records.where(col("original_id").isNull())
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(col("original_id").isNotNull()).drop("refers_to", *columns)
    resolved = salted_join(revisits, originals, ["original_id"], "left", n_records)
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int = _STRIPE_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges into requests of up to roughly ``max_bytes``."""
    request = []
    for offset, length in ranges:
        if request and (
            offset - sum(request[-1]) > max_gap or offset - request[0][0] >= max_bytes
        ):
            yield request
            request = []
        request.append((offset, length))
    if request:
        yield request


def _serialize_record(page: dict, archives: str, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry (without archive, offset or length) and compressed record."""

    def make_record_id(key: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archives}#{date}-{key}').urn}>"

    def encode_uri(url: str | None) -> str:
        return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL

    is_revisit = page["original_key"] is not None
    entry = {
        "page_id": page["id"],
        "url": page["url"],
        "record_type": "revisit" if is_revisit else "response",
        "record_id": make_record_id(page["key"]),
        "original_id": make_record_id(page["original_key"]) if is_revisit else None,
        "digest": hashlib.sha256(page["value"]).hexdigest(),
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        block % len(page["value"])
        + _BLANK_LINE
        + (b"" if is_revisit else page["value"])
    )
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{entry['digest']}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": entry["original_id"],
            "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return entry, zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _parse_record(member: bytes) -> dict:
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if (
            fields["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(payload).hexdigest()}"
        ):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not fit its digest"
            )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "original_id": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _write_archives(
    archives: str, date: str, archive_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(archives)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        hasher = hashlib.sha256()
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for page in chain([first_page], pages):
                entry, member = _serialize_record(page, archives, date)
                entries.append(entry | {"offset": stream.tell(), "length": len(member)})
                stream.write(member)
                hasher.update(member)
                if stream.tell() >= archive_bytes:
                    break
        filename = f"{hasher.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{folder}/{filename}")
        for entry in entries:
            entry["archive"] = filename
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_gzip_members(
    archives: str, max_gap: int, batches: Batches
) -> Iterator[bytes]:
    fs, folder = FileSystem.from_uri(archives)
    entries = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for filename, file_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{filename}") as archive:
            for request in coalesce_ranges(
                (entry[1:] for entry in file_entries), max_gap
            ):
                start = request[0][0]
                data = archive.read_at(sum(request[-1]) - start, start)
                yield from (
                    data[offset - start : offset - start + length]
                    for offset, length in request
                )


def _read_ranges(
    archives: str, max_gap: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for member in _read_gzip_members(archives, max_gap, batches):
        records.append(_parse_record(member))
        n_bytes += len(records[-1]["payload"] or member)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, n_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
