"""Machine learning plans that fit models on the tables."""

from pyspark.sql import DataFrame, SparkSession

from veilhouse.learning.access_anomalies import score_caller_days
from veilhouse.learning.account_matching import match_accounts
from veilhouse.learning.column_tags import predict_tags
from veilhouse.learning.ratings import impute
from veilhouse.operators.versions import get_current_records
from veilhouse.plans.tables import read_table
from veilhouse.presets import REVIEW_POLICY, REVIEWS
from veilhouse.sources.config_tables import collect_config_rows


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for reviews without a valid rating and for the holdout set."""
    current_df = get_current_records(
        read_table(spark, data_dir, "stored_reviews"), REVIEWS
    )
    return impute(current_df).predictions


def classify_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a policy tag for each column of each archived CSV from its values."""
    tags = dict(collect_config_rows(read_table(spark, data_dir, "column_tags")))
    archive_df = read_table(spark, data_dir, "review_files")
    return predict_tags(
        archive_df, read_table(spark, data_dir, "raw_reviews"), REVIEWS, tags
    )


def fuzzy_account_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that likely belong to the same person, with the match evidence."""
    return match_accounts(read_table(spark, data_dir, "stored_reviews")).pairs


def unusual_access_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each caller's daily activity by its deviation from that caller's baseline."""
    requests_df = read_table(spark, data_dir, "access_requests")
    return score_caller_days(
        requests_df, read_table(spark, data_dir, "stored_reviews"), REVIEW_POLICY
    )
