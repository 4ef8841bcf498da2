"""A compact data-skipping index of the day partitions that may contain a value.

For each day, the index stores a prefix of each value's hash, sized for a false positive rate of
1 in 4,096. There are no false negatives. Unlike a per-day Bloom filter, the index is an ordinary
table, so it is built in parallel and probed with an equi-join.

Loads do not update the index. Reindex a partition after writing to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    log2,
    xxhash64,
)
from pyspark.sql.types import StructType

from veilhouse.dataset import DAY
from veilhouse.operators.joins import salted_join
from veilhouse.sources.day_table import DayPartitionedTable

_SPARE_BITS = 12


def _index_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    schema = StructType.fromDDL(f"n_bits int, fingerprint bigint, {DAY} date")
    return DayPartitionedTable(spark, path, schema, cluster_by=["fingerprint"])


def _fingerprint(column: str) -> Column:
    dropped_bits = 64 - col("n_bits")
    return call_function("shiftrightunsigned", xxhash64(column), dropped_bits)


def write_day_index(df: DataFrame, column: str, path: str) -> None:
    """Index ``column`` for the days in ``df``, leaving entries for other days unchanged."""
    values = df.select(DAY, column).where(col(column).isNotNull())
    n_bits = ceil(log2(approx_count_distinct(column) + 1)) + _SPARE_BITS
    bit_widths = values.groupBy(DAY).agg(n_bits.cast("int").alias("n_bits"))
    # Safe to broadcast: there is only one row per calendar day.
    joined = values.join(broadcast(bit_widths), DAY)
    entries = joined.select(
        "n_bits", _fingerprint(column).alias("fingerprint"), DAY
    ).distinct()
    _index_table(df.sparkSession, path).replace_days(entries)


def find_candidate_days(probes: DataFrame, column: str, path: str) -> DataFrame:
    """Pair each row of ``probes`` with every indexed day that may contain its ``column`` value."""
    entries = _index_table(probes.sparkSession, path).read()
    bit_widths = [row.n_bits for row in entries.select("n_bits").distinct().collect()]
    exploded = probes.withColumn("n_bits", explode(lit(bit_widths).cast("array<int>")))
    hashed = exploded.withColumn("fingerprint", _fingerprint(column))
    return salted_join(hashed, entries, ["fingerprint", "n_bits"]).select(
        *probes.columns, DAY
    )
