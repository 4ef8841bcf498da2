"""Per-business review metrics that only use data visible to masked roles."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    month,
    when,
    year,
)

from veilhouse.dataset import DAY
from veilhouse.functions.masks import mask_last_octet
from veilhouse.functions.times import utc_day, utc_month
from veilhouse.operators.groups import top_n_per_group
from veilhouse.operators.timeline import sessionize
from veilhouse.presets import RATING_SCALE


def valid_rating() -> Column:
    """Return the rating if it is within ``RATING_SCALE``, otherwise null."""
    return when(col("review_rating").between(*RATING_SCALE), col("review_rating"))


def _filter_plausible_dates(current_df: DataFrame) -> DataFrame:
    """Keep reviews that have a business id and are dated no later than their load day."""
    return current_df.where(
        col("business_id").isNotNull() & (utc_day("review_date") <= col(DAY))
    )


def summarize_ratings(current_df: DataFrame) -> DataFrame:
    """Compute each business's review count, rating distribution, mean and distinct email count."""
    min_rating, max_rating = RATING_SCALE
    rating = valid_rating()
    return (
        current_df.where(col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            count(rating).alias("n_rated"),
            *[
                count_if(rating == n).alias(f"stars_{n}")
                for n in range(min_rating, max_rating + 1)
            ],
            avg(rating).alias("avg_rating"),
            count_distinct("email_address").alias("n_email_hashes"),
        )
    )


def compute_rating_trend(current_df: DataFrame) -> DataFrame:
    """Compute current, prior and rolling three-month mean ratings per business and review month."""
    monthly_df = (
        _filter_plausible_dates(current_df)
        .where(valid_rating().isNotNull())
        .groupBy("business_id", utc_month("review_date").alias("review_month"))
        .agg(count("*").alias("n_rated"), F.sum("review_rating").alias("stars"))
    )
    month_index = year("review_month") * 12 + month("review_month")
    business_window = Window.partitionBy("business_id").orderBy(month_index)

    def compute_rolling_mean(start: int, end: int) -> Column:
        rolling_window = business_window.rangeBetween(start, end)
        return F.sum("stars").over(rolling_window) / F.sum("n_rated").over(
            rolling_window
        )

    return monthly_df.select(
        "business_id",
        "review_month",
        "n_rated",
        (col("stars") / col("n_rated")).alias("avg_rating"),
        compute_rolling_mean(-1, -1).alias("prior_avg_rating"),
        compute_rolling_mean(-2, 0).alias("avg_rating_3m"),
    )


def get_latest_reviews_per_business(current_df: DataFrame, n: int = 3) -> DataFrame:
    """Return each business's ``n`` latest reviews by review date, with their ``recency_rank``."""
    order_by = [desc("review_date"), "review_id"]
    ranked_df = top_n_per_group(
        _filter_plausible_dates(current_df),
        ["business_id"],
        order_by,
        n,
        "recency_rank",
    )
    return ranked_df.select("recency_rank", *current_df.columns)


def detect_subnet_bursts(
    stored_df: DataFrame, min_accounts: int = 5, gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect possible fake reviews: bursts for one business from many accounts on one subnet."""
    keys = ["business_id", "masked_ip"]
    reviews_df = (
        stored_df.withColumn("masked_ip", mask_last_octet(col("review_ip_address")))
        .select(*keys, "reviewer_id", "review_id", "review_date")
        .dropna(subset=[*keys, "reviewer_id", "review_date"])
    )
    sessions_df = sessionize(
        reviews_df, keys, "review_date", "review_date", gap, min_rows=min_accounts
    )
    bursts_df = sessions_df.groupBy(
        *keys, col("run_start").alias("started_at"), col("run_end").alias("ended_at")
    ).agg(
        count_distinct("reviewer_id").alias("n_reviewers"),
        count_distinct("review_id").alias("n_reviews"),
    )
    return bursts_df.where(col("n_reviewers") >= min_accounts)
