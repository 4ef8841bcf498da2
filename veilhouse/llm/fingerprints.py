"""Find fingerprints, such as shingle hashes, that occur more than once in a corpus.

There are about as many fingerprints as words, far too many to shuffle as rows. Each task
hash-partitions its fingerprints into buckets and emits one row of packed arrays per bucket.
Buckets have a fixed expected size and are sorted in memory.

Within a bucket, fingerprints are compared on 32 bits, so collisions cause a few false positives but
no false negatives. Hot keys that would skew a bucket are detected by sampling. They are salted
across all buckets, and their statistics are estimated from the sample.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from veilhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, mix64
from veilhouse.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lookup_indices,
    slice_by_bytes,
    rebatch_by_group,
)
from veilhouse.settings import HOT_KEY_ROWS

Columns = dict[str, np.ndarray]

_BUCKET_SIZE = 2**19
_SHUFFLE_BATCH_SIZE = 2**20
# Expected number of sampled occurrences of a fingerprint exactly at the frequency threshold.
_EXPECTED_SAMPLE_HITS = 50
_MIN_FREQUENT_COUNT = 1000
# Caps the lookup table sent to tasks at 20 MB. Any fingerprint beyond the cap accounts for less
# than a millionth of all occurrences.
_MAX_FREQUENT = 2**20


class FingerprintMethod(NamedTuple):
    """A strategy for fingerprinting texts.

    ``extract`` returns, per occurrence, the text's index as ``owner``, a 64-bit ``hash`` and the
    32-bit ``details`` columns. ``place`` encodes each occurrence's ``key`` and details as a single
    integer position.
    """

    extract: Callable[[pa.Array], Columns]
    place: Callable[[Columns], np.ndarray]
    details: Sequence[str] = ()

    def occurrences(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["value"]):
                extracted = self.extract(batch["value"][chunk])
                hashes = mix64(extracted["hash"])
                yield {
                    "route": (hashes >> np.uint64(32)).astype(np.uint32),
                    "mark": hashes.astype(np.int32),
                    "key": batch["key"][chunk].to_numpy()[extracted["owner"]],
                    **{name: extracted[name].astype(np.int32) for name in self.details},
                }


def find_repeated_fingerprints(
    texts: DataFrame, method: FingerprintMethod, n_expected: int
) -> DataFrame:
    """Return every occurrence of a repeated fingerprint in the ``(key, value)`` rows of ``texts``.

    Each row has the text's ``key``, the detail columns, and two per-fingerprint aggregates: the
    occurrence ``count`` and the minimum position, ``home``. For hot fingerprints both are estimated
    from a sample. ``n_expected``, the approximate total number of occurrences, sizes the buckets.
    """
    texts = texts.select("key", "value")
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (1 + n_expected // (n_partitions * _BUCKET_SIZE))
    skew_threshold = max(_MIN_FREQUENT_COUNT, n_expected // n_buckets // 4)
    frequent = _find_frequent_fingerprints(
        texts, method, min(skew_threshold, HOT_KEY_ROWS.of(texts.sparkSession))
    )
    packed_fields = ", ".join(
        f"{name} binary" for name in ("mark", "key", *method.details)
    )
    assign_buckets = partial(_bucket_fingerprints, method, frequent, n_buckets)
    detail_fields = "".join(f"{name} int, " for name in method.details)
    return (
        texts.mapInArrow(assign_buckets, f"bucket long, n long, {packed_fields}")
        .repartitionById(n_partitions, (col("bucket") % n_partitions).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_match_fingerprints, method, frequent),
            f"key long, {detail_fields}count long, home long",
        )
    )


def _find_frequent_fingerprints(
    texts: DataFrame, method: FingerprintMethod, threshold: int
) -> pa.Table:
    """Return ``mark``, ``count`` and ``home`` for fingerprints estimated to reach ``threshold``."""

    def extract_positions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for occurrences in method.occurrences(batches):
            yield pa.record_batch(
                {"mark": occurrences["mark"], "place": method.place(occurrences)}
            )

    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
    return (
        texts.sample(fraction=fraction, seed=0)
        .mapInArrow(extract_positions, "mark int, place long")
        .groupBy("mark")
        .agg(ceil(count("*") / fraction).alias("count"), F.min("place").alias("home"))
        .where(col("count") >= threshold)
        .orderBy(desc("count"))
        .limit(_MAX_FREQUENT)
        .toArrow()
    )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit values and their original indices.

    Packing both into one integer for a plain sort is much faster than an argsort.
    """
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _bucket_fingerprints(
    method: FingerprintMethod, frequent: pa.Table, n_buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def pack_buckets(chunks: list[Columns]) -> pa.RecordBatch:
        occurrences = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        bucket_hashes = occurrences.pop("route")
        hot_rows = np.flatnonzero(
            lookup_indices(occurrences["mark"], frequent["mark"]) >= 0
        )
        bucket_hashes[hot_rows] = mix64(
            method.place(occurrences)[hot_rows].astype(np.uint64)
            + bucket_hashes[hot_rows]
        )
        buckets, order = _sort_with_indices(bucket_hashes % n_buckets)
        offsets = run_offsets(buckets)
        packed = {
            name: to_binary_array(values[order], offsets)
            for name, values in occurrences.items()
        }
        return pa.record_batch(
            {"bucket": buckets[offsets[:-1]], "n": np.diff(offsets), **packed}
        )

    buffer, n_buffered = [], 0
    for occurrences in method.occurrences(batches):
        buffer.append(occurrences)
        n_buffered += len(occurrences["key"])
        if n_buffered >= _SHUFFLE_BATCH_SIZE:
            yield pack_buckets(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pack_buckets(buffer)


def _match_fingerprints(
    method: FingerprintMethod, frequent: pa.Table, batches: Batches
) -> Iterator[pa.RecordBatch]:
    dtypes = {"key": np.int64, **dict.fromkeys(method.details, np.int32)}
    for bucket, _ in rebatch_by_group(batches, ["bucket"], "n", budget=0):
        hashes, order = _sort_with_indices(
            flatten_bytes(bucket["mark"])[0].view(np.int32)
        )
        offsets = run_offsets(hashes)
        counts = np.diff(offsets)
        hot_indices = lookup_indices(
            hashes[offsets[:-1]].astype(np.int32), frequent["mark"]
        )
        repeated = np.flatnonzero((counts > 1) | (hot_indices >= 0))
        if not len(repeated):
            continue
        counts = counts[repeated]
        hot_indices = hot_indices[repeated]
        row_indices = order[concat_ranges(offsets[repeated], counts)]
        occurrences = {
            name: flatten_bytes(bucket[name])[0].view(dtypes[name])[row_indices]
            for name in dtypes
        }
        min_positions = np.minimum.reduceat(
            method.place(occurrences), lengths_to_offsets(counts)[:-1]
        )
        for name, values in {"count": counts.copy(), "home": min_positions}.items():
            values[hot_indices >= 0] = frequent[name].to_numpy()[
                hot_indices[hot_indices >= 0]
            ]
            occurrences[name] = values.repeat(counts)
        yield pa.record_batch(occurrences)
