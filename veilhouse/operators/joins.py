"""Equi-joins that handle data skew by salting hot keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from veilhouse.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from veilhouse.sources.scratch import materialize_measuring

# Limits the query plan size. Any further key has under 0.002% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 50_000
# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50
# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 8
# Values of these types are stable across task retries, unlike float sums or collected lists.
_DETERMINISTIC_TYPES = IntegralType | StringType | BinaryType | DateType | TimestampType


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the skewed values of ``keys``, each with its number of salt buckets."""

    keys: Sequence[str]
    slices_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    def contain_row(self) -> Column:
        return self._among(self.slices_by_hash) if self else lit(False)

    def slices(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        hashes = defaultdict(list)
        for key_hash, n_buckets in self.slices_by_hash.items():
            hashes[n_buckets].append(key_hash)
        return coalesce(*[when(self._among(hashes[n]), n) for n in hashes], lit(1))

    def _among(self, hashes: Iterable[int]) -> Column:
        # A SQL string reaches the JVM in one call; ``isin`` would make several calls per value.
        in_list = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return expr(
            f"xxhash64({', '.join(map(_quote_identifier, self.keys))}) IN ({in_list})"
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> HotKeys:
    """Find the values of ``keys``, null included, with ``spark.veilhouse.hotKeyRows`` rows or more.

    A sample of the key columns is counted. It only steers how work is spread, never what a job
    returns. Nothing is read if ``n_rows``, a bound on the rows of any key, leaves no room for one.
    """
    spark = rows.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    if n_rows is not None and n_rows < threshold:
        return HotKeys(keys, {})
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    top_keys = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .agg((count("*") / (fraction * threshold)).alias("load"))
        .where(col("load") >= 1)
        .orderBy(desc("load"))
        .take(_MAX_HOT_KEYS)
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = {
        key: min(n_partitions, 2 ** math.ceil(math.log2(2 * load)))
        for key, load in top_keys
    }
    return HotKeys(keys, bucket_counts)


def _salt_join_inputs(
    skewed_df: DataFrame, replicated_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Column values spread the rows of one input partition across buckets; the partition ID also
    # spreads exact duplicates from different partitions.
    hash_cols = [
        _quote_identifier(f.name)
        for f in skewed_df.schema
        if isinstance(f.dataType, _DETERMINISTIC_TYPES)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hash_cols), hot_keys.slices())
    return (
        skewed_df.withColumn(
            salt_col, when(hot_keys.contain_row(), salt.cast("int")).otherwise(0)
        ),
        replicated_df.withColumn(
            salt_col, explode(sequence(lit(0), hot_keys.slices() - 1))
        ),
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``other``, which has few rows per key.

    Hot keys in ``rows`` are salted, and the matching rows of ``other`` are replicated to every salt
    bucket. Other keys are joined as usual. Finding hot keys takes an extra pass over ``rows``, so
    it should be a scan or a materialized result. ``how`` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    _require_same_key_types(rows, other, on)
    hot_keys = find_hot_keys(rows, on, n_rows)
    if not hot_keys:
        return rows.join(other, list(on), how)
    rows, other = _salt_join_inputs(rows, other, hot_keys, "_slice")
    return rows.join(other, [*on, "_slice"], how).drop("_slice")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `salted_join` on two DataFrames that may both be skewed."""
    _require_same_key_types(left, right, on)
    left_hot_keys = find_hot_keys(left, on)
    right_hot_keys = find_hot_keys(right, on)
    left, right = _salt_join_inputs(left, right, left_hot_keys, "_left_slice")
    right, left = _salt_join_inputs(right, left, right_hot_keys, "_right_slice")
    salt_cols = ["_left_slice", "_right_slice"]
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def grid_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = 1000
) -> DataFrame:
    """Run an inner join for pairwise comparison, where cost is the product of both sides' sizes.

    Each key's rows are split into blocks of about ``block_rows``, so each pair of blocks can run in
    a separate task. Filter the result immediately so that Spark evaluates each pair without
    emitting it. Both inputs are read twice and must have no column in common except ``on``.
    """

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(on).agg(ceil(count("*") / block_rows).alias(name))

    block_counts = count_blocks(left, "_lefts").join(count_blocks(right, "_rights"), on)
    metrics = (
        F.sum(estimate_row_bytes(block_counts.schema)),
        F.max(greatest("_lefts", "_rights")) * block_rows,
    )
    block_counts, n_bytes, n_rows = materialize_measuring(block_counts, *metrics)

    def assign_grid_cells(rows: DataFrame, block_col: str, other: str) -> DataFrame:
        return (
            lookup_join(rows, block_counts, [on], "inner", n_bytes or 0, n_rows or 0)
            .withColumn(block_col, pmod(xxhash64(*rows.columns), col(block_col)))
            .withColumn(other, explode(sequence(lit(0), col(other) - 1)))
        )

    join_keys = [on, "_lefts", "_rights"]
    joined = assign_grid_cells(left, "_lefts", "_rights").join(
        assign_grid_cells(right, "_rights", "_lefts"), join_keys
    )
    return joined.drop("_lefts", "_rights")


def _require_same_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    # Equal values of different types hash differently, so the two sides' salts would not match.
    for key in on:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the join key {key} must have the same type on both sides")


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's broadcast size in bytes. Nested columns are not supported."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(schema)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"the size of the nested column {field.name} cannot be measured"
            )
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(field.name), lit(0))
    return size


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``n_bytes`` is within the broadcast limit."""
    disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not disabled and n_bytes <= BROADCAST_BYTES.of(spark)


def measure_broadcast_bytes(rows: DataFrame) -> int:
    """Estimate the broadcast size of ``rows`` in bytes. This triggers a scan."""
    return rows.agg(F.sum(estimate_row_bytes(rows.schema))).collect()[0][0] or 0


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a typically small lookup table, preserving its own column order.

    ``other`` is measured first, unless ``n_bytes`` gives a measured upper bound on its size. If it
    is small enough it is broadcast to avoid shuffling ``rows``; otherwise `salted_join` is used.
    """
    if can_broadcast(
        rows.sparkSession,
        measure_broadcast_bytes(other) if n_bytes is None else n_bytes,
    ):
        joined = rows.join(broadcast(other), list(on), how)
    else:
        joined = salted_join(rows, other, on, how, n_rows)
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` back to their per-group aggregates in ``summary``, which may omit small groups.

    ``count_col`` holds each group's row count. The summary is materialized and measured first, to
    avoid shuffling ``rows`` if it is small and to skip hot key detection if no group is large.
    """
    metrics = F.sum(estimate_row_bytes(summary.schema)), F.max(count_col)
    materialized, n_bytes, n_rows = materialize_measuring(summary, *metrics)
    return lookup_join(rows, materialized, on, how, n_bytes or 0, n_rows or 0)
