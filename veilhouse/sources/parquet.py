"""Parquet helpers for reading possibly missing paths and appending idempotently."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from veilhouse.sources import files


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet from ``path``, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def lookup_options(columns: Sequence[str]) -> dict[str, str]:
    """Return writer options that enable data skipping for lookups on any of ``columns``."""
    if not columns:
        return {}
    return {
        **{f"parquet.bloom.filter.enabled#{name}": "true" for name in columns},
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Keep pages small: a page is the smallest unit that a lookup in a sorted file can read.
        "parquet.page.row.count.limit": "2000",
    }


def append_once(
    df: DataFrame,
    path: str,
    token: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Append a batch to ``path`` exactly once, using ``token`` as the idempotency key.

    The batch is written to a hidden staging folder, marked as written and then published. A retry
    after a crash either rewrites the batch or moves the remaining staged files.
    """
    spark = df.sparkSession
    staging_path = f"{path}/_incoming/{token}"
    marker_path = f"{staging_path}.written"
    if not files.exists(spark, marker_path):
        writer = df.write.options(**options or {}, partitionOverwriteMode="static")
        writer.partitionBy(*partition_by).mode("overwrite").parquet(staging_path)
        files.write_text(spark, marker_path)
    publish(spark, staging_path, path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move the data files and partition folders from ``staging_path`` into ``path``."""
    files.move_all(spark, _plan_moves(spark, staging_path, path))


def _plan_moves(spark: SparkSession, staging_path: str, path: str) -> dict[str, str]:
    existing_names = set(files.list_names(spark, path))
    moves = {}
    for name in files.list_names(spark, staging_path):
        if "=" in name and name in existing_names:
            moves |= _plan_moves(spark, f"{staging_path}/{name}", f"{path}/{name}")
        elif not name.startswith(("_", ".")):
            moves[f"{staging_path}/{name}"] = f"{path}/{name}"
    return moves
