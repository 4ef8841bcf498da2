"""Ingestion plans that load deliveries into the table."""

from pyspark.sql import DataFrame, SparkSession

from veilhouse.dataset import DAY
from veilhouse.jobs.backfill import backfill, read_completed_rows, get_pending_days
from veilhouse.jobs.delivery_audit import audit_deliveries, find_misplaced_pii
from veilhouse.jobs.ingest import ingest
from veilhouse.operators.normalize import normalize, to_stored
from veilhouse.operators.policy import mask_for_role
from veilhouse.operators.rules import RuleSet
from veilhouse.plans.tables import read_table, create_scratch_store, with_rule_file
from veilhouse.presets import REVIEW_POLICY, REVIEWS
from veilhouse.sources.csv_text import parse_records_by_header
from veilhouse.sources.deliveries import restore_deliveries
from veilhouse.sources.scratch import create_scratch_folder
from veilhouse.store import Store


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived CSVs with the review rules and return the batch masked for analytics."""
    store, work_dir = create_scratch_store(spark)
    restore_deliveries(read_table(spark, data_dir, "review_files"), f"{work_dir}/inbox")
    ingest(
        with_rule_file(store, work_dir),
        f"{work_dir}/inbox",
        f"{work_dir}/exports",
        "analytics",
    )
    return mask_for_role(store.rows().drop(DAY), store.policy, "analytics")


def ingest_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived CSVs without validation rules or deduplication and return the new table."""
    store, work_dir = create_scratch_store(spark, rules=RuleSet())
    restore_deliveries(read_table(spark, data_dir, "review_files"), f"{work_dir}/inbox")
    ingest(
        store, f"{work_dir}/inbox", f"{work_dir}/exports", "legal", deduplicate=False
    )
    return store.rows()


def reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the daily partitions present in the raw reviews and return the table."""
    store, _ = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    store.table.replace_days(
        to_stored(read_table(spark, data_dir, "raw_reviews"), REVIEWS)
    )
    return store.rows()


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw reviews, stopping halfway and resuming, then return the table."""
    raw_df = read_table(spark, data_dir, "raw_reviews")
    store, _ = create_scratch_store(spark)
    backfill(store, raw_df, max_days=len(get_pending_days(store, raw_df)) // 2)
    restarted_store = Store(spark, store.path)
    backfill(restarted_store, raw_df)
    return read_completed_rows(restarted_store)


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw review ratings and dates. Malformed values become null; no rows are dropped."""
    return normalize(read_table(spark, data_dir, "raw_reviews"), REVIEWS)


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived CSVs, mapping columns by header name rather than position."""
    return parse_records_by_header(read_table(spark, data_dir, "review_files"), REVIEWS)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived CSV's header state, field count mismatches and any file it duplicates."""
    quarantine_path = f"{create_scratch_folder(spark, 'audit')}/misfit_records"
    return audit_deliveries(
        read_table(spark, data_dir, "review_files"), REVIEWS, quarantine_path
    )


def misplaced_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries where positional parsing puts email or IP addresses in unmasked columns."""
    archive_df = read_table(spark, data_dir, "review_files")
    return find_misplaced_pii(archive_df, REVIEWS, REVIEW_POLICY)
