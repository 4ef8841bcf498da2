"""Pass input rows through an operator safely, despite column name collisions or invalid ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from veilhouse.operators.joins import lookup_join, estimate_row_bytes
from veilhouse.sources.scratch import materialize, materialize_measuring


def pack_rows(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``inputs``."""
    return rows.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in inputs.items()]
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns from `pack_rows` and append ``results``, replacing same-named columns."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {name: col("row")[name] for name in names} | results
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def with_unique_key(rows: DataFrame, id_column: str, value: Column) -> DataFrame:
    """Return ``row``, ``id``, ``value`` and a unique, non-null ``key`` that follows id order.

    If all ids are unique and non-null, they are used as the keys. Otherwise, surrogate keys are
    assigned and materialized: duplicate ids are ordered by value hash, and null ids sort last.
    """
    packed_df = pack_rows(rows, id=col(id_column).cast("long"), value=value)
    if packed_df.groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty():
        return packed_df.withColumn("key", col("id"))
    # Including the input partition id lets the sort spread many identical rows across partitions.
    tiebreakers = {"content": xxhash64("value"), "origin": spark_partition_id()}
    sorted_df = packed_df.withColumns(tiebreakers).orderBy(
        asc_nulls_last("id"), *tiebreakers
    )
    return materialize(
        sorted_df.withColumn("key", monotonically_increasing_id()).drop(*tiebreakers)
    )


def join_annotations(
    rows: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of `with_unique_key` to ``annotations`` on ``key``.

    ``annotations`` has one row per key and may contain numeric arrays. It is materialized and its
    size estimated first. If it is small enough to broadcast, the wide rows are not shuffled.
    """
    array_fields = [
        field for field in annotations.schema if isinstance(field.dataType, ArrayType)
    ]
    row_bytes = estimate_row_bytes(
        StructType([field for field in annotations.schema if field not in array_fields])
    )
    for field in array_fields:
        row_bytes += 8 * (array_size(field.name).cast("long") + 3)
    materialized_df, n_bytes = materialize_measuring(annotations, F.sum(row_bytes))
    return lookup_join(rows, materialized_df, ["key"], how, n_bytes or 0, n_rows=1)
