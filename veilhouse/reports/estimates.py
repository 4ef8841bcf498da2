"""Approximate aggregates from fixed-size, mergeable sketches. None shuffles the table's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from veilhouse.dataset import DAY, LOADED_AT
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.masks import hashed

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Tracking this many values keeps the frequency error below 0.05% of the row count.
_MAX_TRACKED_VALUES = 6000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 512


def estimate_rolling_reviewers(stored_df: DataFrame, days: int = 30) -> DataFrame:
    """Count rows and estimate distinct reviewers loaded in the last ``days``, per country and day."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    reviewer_hash = when(col("reviewer_id").isNotNull(), xxhash64("reviewer_id"))
    daily_df = stored_df.groupBy("reviewer_country", DAY).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(reviewer_hash, _HLL_BITS).alias("people"),
    )
    country_window = Window.partitionBy("reviewer_country").orderBy(unix_date(DAY))
    rolling_window = country_window.rangeBetween(1 - days, 0)
    return daily_df.select(
        "reviewer_country",
        DAY,
        F.sum("n_rows").over(rolling_window).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("people").over(rolling_window)).alias(
            "approx_reviewers"
        ),
    )


def estimate_ingestion_lag(
    stored_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the lag from review time to load time, in seconds, per load day."""
    lag_micros = unix_micros(LOADED_AT) - unix_micros("review_date")
    lags_df = stored_df.where(lag_micros >= 0).select(
        DAY, unix_seconds(timestamp_micros(lag_micros)).alias("lag")
    )
    estimates = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return lags_df.groupBy(DAY).agg(
        count("*").alias("n_rows"),
        F.max("lag").alias("max_lag"),
        *[estimates[index].alias(f"lag_p{p}") for index, p in enumerate(percentiles)],
    )


def find_frequent_values(
    stored_df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the hashes of frequent values, such as placeholders, proxies and hot keys.

    Every value found in at least ``min_share`` of the rows is included, and no value below half
    that threshold is.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("the sketches resolve shares from 0.002 to 1")
    max_tracked = lit(_MAX_TRACKED_VALUES)
    # Null takes up a top-k slot like any other value.
    top_k = lit(int(2 / min_share) + 1)
    sketches_df = stored_df.groupBy(pmod(spark_partition_id(), _MERGE_GROUPS)).agg(
        *[
            call_function("approx_top_k_accumulate", col(c), max_tracked).alias(c)
            for c in columns
        ]
    )
    merged_df = (
        sketches_df.select(
            explode_rows({"col_name": c, "sketch": col(c)} for c in columns)
        )
        .groupBy("col_name")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            )
        )
    )
    top_values = call_function("approx_top_k_estimate", col("sketch"), top_k)
    is_frequent = col("item").isNotNull() & (
        col("count") >= 0.75 * min_share * stored_df.count()
    )
    return (
        merged_df.select("col_name", inline(top_values))
        .where(is_frequent)
        .select("col_name", hashed(col("item")), "count")
        .toDF("col_name", "value_hash", "approx_rows")
    )
