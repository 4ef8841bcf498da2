"""Data quality plans for incoming deliveries and the stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilhouse.dataset import DAY
from veilhouse.jobs.ingest import label_for_load
from veilhouse.jobs.quality import publish_if_clean, replay_quarantine, validate_batch
from veilhouse.operators.validation import FAILED_RULES, label_failures, split_valid
from veilhouse.plans.tables import read_table, create_scratch_store, with_rule_file
from veilhouse.presets import LINE_ITEM_RULES, REVIEW_RULES, REVIEWS
from veilhouse.reports import profiling, quality

# As-of date for validating line items.
LINE_ITEM_CHECK_DAY = date(2001, 6, 30)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review with its failed rules, writing valid and invalid rows separately."""
    store, work_dir = create_scratch_store(spark)
    raw_df = read_table(spark, data_dir, "raw_reviews")
    return validate_batch(with_rule_file(store, work_dir), raw_df, f"{work_dir}/passed")


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily partitions with at most 25% invalid rows and return each day's outcome."""
    store, _ = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    return publish_if_clean(store, read_table(spark, data_dir, "raw_reviews"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw reviews, repair their formatting and return the recovered rows."""
    store, _ = create_scratch_store(spark)
    _, rejected_df = split_valid(
        label_for_load(store, read_table(spark, data_dir, "raw_reviews"))
    )
    store.quarantine.replace_days(rejected_df)
    replay_quarantine(store)
    return store.rows().drop(DAY)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews read, cast, rejected, superseded and stored per ingestion day."""
    return quality.reconcile_row_counts(
        read_table(spark, data_dir, "raw_reviews"), REVIEWS, REVIEW_RULES
    )


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating and date string formats that lose information when cast."""
    return quality.find_lossy_casts(read_table(spark, data_dir, "raw_reviews"), REVIEWS)


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that fail each review rule, and those that fail only that rule, per ingestion day."""
    return quality.count_failures_per_rule(
        read_table(spark, data_dir, "raw_reviews"), REVIEW_RULES
    )


def configured_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that each active or proposed rule in the rule table would reject."""
    raw_df = read_table(spark, data_dir, "raw_reviews")
    return quality.dry_run_rules(
        raw_df, read_table(spark, data_dir, "quality_rules"), REVIEWS
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review IDs that are null or duplicated within a day, and flag conflicting rows."""
    return quality.find_key_violations(
        read_table(spark, data_dir, "stored_reviews"), REVIEWS
    )


def lineitem_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items that fail their rule set, which uses typed columns and a composite key."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    _, rejected_df = split_valid(
        label_failures(line_items_df, LINE_ITEM_RULES, lit(LINE_ITEM_CHECK_DAY))
    )
    return rejected_df.select("l_orderkey", "l_linenumber", "l_partkey", FAILED_RULES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths per source column and ingestion day."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "raw_reviews"), REVIEWS.columns
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses and accounts whose name, email or country is inconsistent across rows."""
    key_by_attribute = {
        "business_name": "business_id",
        "reviewer_name": "reviewer_id",
        "email_address": "reviewer_id",
        "reviewer_country": "reviewer_id",
    }
    return profiling.find_attribute_conflicts(
        read_table(spark, data_dir, "stored_reviews"), key_by_attribute
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar day, flagging missing loads and volume anomalies against the prior week."""
    return profiling.compute_volume_alerts(
        read_table(spark, data_dir, "stored_reviews")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each incoming day's rating and country distribution drift against the stored table."""
    raw_df = read_table(spark, data_dir, "raw_reviews")
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return profiling.compute_distribution_drift(
        raw_df, stored_df, REVIEWS, ["review_rating", "reviewer_country"]
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reviews that a partition reload from raw data would remove, add, change or keep."""
    raw_df = read_table(spark, data_dir, "raw_reviews")
    return profiling.compute_reload_diff(
        raw_df, read_table(spark, data_dir, "stored_reviews"), REVIEWS
    )
