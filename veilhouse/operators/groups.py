"""Skew-resistant operators that keep a bounded number of rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the ``row_number`` limit both before and after the shuffle, so each task sends
    at most ``n`` rows per group and a hot key's rows are never all shuffled to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def filter_groups_by_size(
    df: DataFrame, keys: Sequence[str], member_col: str, at_most: int, at_least: int = 1
) -> DataFrame:
    """Keep groups with ``at_least`` to ``at_most`` rows, assuming one row per ``member_col`` value.

    ``at_most + 1`` rows are enough to detect an oversized group, so no task shuffles more of it.
    """
    ranked_df = top_n_per_group(df, keys, [member_col], at_most + 1, "_rank")
    counted_df = ranked_df.withColumn(
        "_size", count("*").over(Window.partitionBy(*keys))
    )
    return counted_df.where(col("_size").between(at_least, at_most)).drop(
        "_rank", "_size"
    )
