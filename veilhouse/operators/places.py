"""Join wide Parquet rows by *row position*: the source file and the row index within it.

A row position is compact, unique even among exact duplicates, and stable across reads. This allows
shuffling only a few columns and joining the results back to the full rows later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    md5,
    raise_error,
    struct,
    try_element_at,
    unhex,
)

from veilhouse.operators.joins import (
    lookup_join,
    can_broadcast,
    measure_broadcast_bytes,
    estimate_row_bytes,
    salted_join,
)
from veilhouse.sources.scratch import materialize_measuring

ROW_POSITION_COLUMNS = ["_file", "_row"]

# Matches are stored as bitmaps: one bit per row, in a map of 64-bit words per block of rows.
_ROWS_PER_WORD = 64
_ROWS_PER_BLOCK = 2048
# Broadcast size of a full block's bitmap, rounded up.
_BITMAP_BYTES = 448


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS` to a direct Parquet scan, or to a table with no data files."""
    path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    if not scan.inputFiles():
        path = lit("")
        row_index = raise_error("only stored rows have a place").cast("long")
    return scan.select("*", unhex(md5(path)).alias("_file"), row_index.alias("_row"))


def scan_join(
    scan: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    n_bytes: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Run a `lookup_join` that avoids shuffling a Parquet ``scan`` even for a large lookup table.

    ``other`` must have unique keys and low cardinality in any other columns. If it is too large to
    broadcast, only the keys are joined to it, and bitmaps of the matching row positions are
    broadcast instead. These take under two bits per row; if that is still too large, the full rows
    are shuffled. A low ``n_rows``, an upper bound on rows per key in ``scan``, skips hot key
    detection.
    """
    spark = scan.sparkSession
    n_bytes = measure_broadcast_bytes(other) if n_bytes is None else n_bytes
    if can_broadcast(spark, n_bytes) or not scan.inputFiles():
        return lookup_join(scan, other, on, how, n_bytes, n_rows)

    indexed = with_row_positions(scan)
    value_cols = other.drop(*on).columns
    index = col("_row")
    block = index - index % _ROWS_PER_BLOCK
    word = (index % _ROWS_PER_BLOCK / _ROWS_PER_WORD).cast("int")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (index % _ROWS_PER_WORD).cast("int")
    )
    group_cols = ["_in_file", "_block", *value_cols]
    bitmaps = (
        salted_join(
            indexed.select(*on, *ROW_POSITION_COLUMNS), other, on, n_rows=n_rows
        )
        .withColumns({"_in_file": col("_file"), "_block": block})
        .repartition("_in_file", "_block")
        .groupBy(*group_cols, word.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"))
    )
    size_metric = F.sum(
        estimate_row_bytes(bitmaps.select(group_cols).schema) + _BITMAP_BYTES
    )
    bitmaps, n_bitmap_bytes = materialize_measuring(bitmaps, size_metric)
    if can_broadcast(spark, n_bitmap_bytes or 0):
        bitmaps = broadcast(bitmaps)

    is_bit_set = try_element_at("_words", word).bitwiseAND(bitmask) != 0
    condition = (
        (col("_file") == col("_in_file")) & (block == col("_block")) & is_bit_set
    )
    return indexed.join(bitmaps, condition, how).drop(
        *ROW_POSITION_COLUMNS, "_in_file", "_block", "_words"
    )
