"""Analytics plans for business, account and table-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from veilhouse.dataset import DAY
from veilhouse.operators.policy import mask_for_role
from veilhouse.operators.versions import select_current_columns, get_current_records
from veilhouse.plans.tables import read_table
from veilhouse.presets import REVIEW_POLICY, REVIEWS
from veilhouse.reports import accounts, estimates, ratings
from veilhouse.sources.scratch import materialize

IDENTIFIERS = (
    "review_id",
    "business_id",
    "reviewer_id",
    "email_address",
    "review_ip_address",
)


def _read_current_ratings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return select_current_columns(
        stored_df, REVIEWS, ["business_id", "review_rating", *columns]
    )


def business_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per business from current reviews, masked for the analytics role."""
    current_df = _read_current_ratings(spark, data_dir, "email_address")
    return ratings.summarize_ratings(
        mask_for_role(current_df, REVIEW_POLICY, "analytics")
    )


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of current reviews per business and review month."""
    return ratings.compute_rating_trend(
        _read_current_ratings(spark, data_dir, "review_date", DAY)
    )


def recent_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest current reviews per business, masked for the marketing role."""
    current_df = get_current_records(
        read_table(spark, data_dir, "stored_reviews"), REVIEWS
    )
    return mask_for_role(
        ratings.get_latest_reviews_per_business(current_df), REVIEW_POLICY, "marketing"
    )


def subnet_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which five or more accounts on one subnet reviewed the same business."""
    return ratings.detect_subnet_bursts(read_table(spark, data_dir, "stored_reviews"))


def reviewer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return one record per account with its last known details and activity."""
    accounts_df = accounts.build_account_records(
        read_table(spark, data_dir, "stored_reviews")
    )
    return materialize(accounts_df, "accounts")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities as connected components of accounts that share email addresses."""
    return accounts.cluster_accounts(read_table(spark, data_dir, "stored_reviews"))


def linked_account_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked to those in erasure requests, with their distance in hops."""
    erasures_df = read_table(spark, data_dir, "erasure_requests")
    return accounts.find_linked_accounts(
        erasures_df, read_table(spark, data_dir, "stored_reviews")
    )


def approx_rolling_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers loaded in a rolling 30-day window, per country and day."""
    return estimates.estimate_rolling_reviewers(
        read_table(spark, data_dir, "stored_reviews")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from review time to load time, per ingestion day."""
    return estimates.estimate_ingestion_lag(
        read_table(spark, data_dir, "stored_reviews")
    )


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of the identifiers estimated to appear in at least 0.5% of rows."""
    return estimates.find_frequent_values(
        read_table(spark, data_dir, "stored_reviews"), IDENTIFIERS
    )
