"""Table maintenance plans: versioning, upserts, erasure, retention and compaction."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from veilhouse.dataset import DAY
from veilhouse.functions.text import is_non_empty
from veilhouse.jobs.compaction import compact
from veilhouse.jobs.day_index import find_candidate_days, write_day_index
from veilhouse.jobs.erasure import erase
from veilhouse.jobs.purge import archive_table, archive_deliveries, purge_deliveries
from veilhouse.jobs.retention import sweep
from veilhouse.jobs.upsert import merge_latest
from veilhouse.jobs.vault import Vault
from veilhouse.operators.joins import lookup_join
from veilhouse.operators.normalize import to_stored
from veilhouse.operators.places import scan_join
from veilhouse.operators.validation import keep_valid
from veilhouse.operators.versions import (
    get_current_records,
    keep_latest_versions,
    build_version_history,
)
from veilhouse.plans.tables import read_table, create_scratch_store
from veilhouse.presets import REVIEW_RULES, REVIEWS
from veilhouse.sources.scratch import materialize, create_scratch_folder

# As-of date for enforcing retention.
SWEEP_DAY = date(2025, 4, 1)

# Not a secret: this key is only used for the demo vault.
REHEARSAL_KEY = "demo-vault-key"


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review across all ingestion dates."""
    return keep_latest_versions(read_table(spark, data_dir, "stored_reviews"), REVIEWS)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each review's version history, with validity periods and changed columns."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    history_df = build_version_history(
        stored_df, REVIEWS, shown=["review_rating", "review_date"]
    )
    return materialize(history_df, "history")


def upsert_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid raw reviews into the current reviews and return each row with its outcome."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    store, work_dir = create_scratch_store(
        spark, get_current_records(stored_df, REVIEWS)
    )
    valid_df = keep_valid(
        read_table(spark, data_dir, "raw_reviews"), REVIEW_RULES.allowing_versions()
    )
    n_bytes = merge_latest(
        store, to_stored(valid_df, REVIEWS), change_log_path=f"{work_dir}/changes"
    )
    changes_df = spark.read.parquet(f"{work_dir}/changes")
    merged_df = scan_join(
        store.rows(), changes_df, REVIEWS.key, "left", n_bytes, n_rows=1
    )
    return merged_df.fillna({"outcome": "kept"})


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests, write a receipt for each, and return the remaining rows."""
    store, work_dir = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    erase(
        store, read_table(spark, data_dir, "erasure_requests"), f"{work_dir}/receipts"
    )
    return store.rows()


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanently mask partitions over 30 days old, drop those over 60, and return the table."""
    store, _ = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    sweep(store, SWEEP_DAY)
    return store.rows()


def erase_after_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention, then erase subjects from masked and unmasked partitions; return the rest."""
    store, work_dir = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    sweep(store, SWEEP_DAY)
    erase(
        store, read_table(spark, data_dir, "erasure_requests"), f"{work_dir}/receipts"
    )
    return store.rows()


def purge_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge erased subjects' records from archived files and return each file with its counts."""
    work_dir = create_scratch_folder(spark, "archive")
    archive = archive_table(spark, f"{work_dir}/deliveries")
    archive_deliveries(archive, read_table(spark, data_dir, "review_files"))
    erasures_df = read_table(spark, data_dir, "erasure_requests")
    report_df = purge_deliveries(archive, erasures_df, f"{work_dir}/report")
    purged_df = lookup_join(archive.read(), report_df, ["file_id"], n_rows=1)
    return purged_df.select("file_id", "n_erased", "n_kept", "csv_text")


def personal_data_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move PII to a vault, check whether it can be restored, and return the tokenised table."""
    store, work_dir = create_scratch_store(spark)
    vault = Vault(store, f"{work_dir}/vault")
    n_bytes = vault.deposit(
        read_table(spark, data_dir, "stored_reviews"), REHEARSAL_KEY
    )
    restore_metrics = Observation()
    vault.restore("legal", n_bytes, restore_metrics).write.format("noop").mode(
        "append"
    ).save()
    vault.count_unrestorable(restore_metrics)
    return store.rows()


def erase_from_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase subjects from a tokenised table and its vault; return the tokens still restorable."""
    store, work_dir = create_scratch_store(spark)
    vault = Vault(store, f"{work_dir}/vault")
    vault.deposit(read_table(spark, data_dir, "stored_reviews"), REHEARSAL_KEY)
    vault.erase(read_table(spark, data_dir, "erasure_requests"), f"{work_dir}/receipts")
    return vault.entries().select("column_name", "token")


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table, deduplicating reviews that were redelivered unchanged, and return it."""
    store, _ = create_scratch_store(
        spark, read_table(spark, data_dir, "stored_reviews")
    )
    compact(store)
    return store.rows()


def subject_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the table by reviewer ID and return the partitions to scan for each erasure request."""
    index_path = create_scratch_folder(spark, "index")
    write_day_index(
        read_table(spark, data_dir, "stored_reviews"), "reviewer_id", index_path
    )
    erasures_with_id_df = read_table(spark, data_dir, "erasure_requests").where(
        is_non_empty(col("reviewer_id"))
    )
    return find_candidate_days(erasures_with_id_df, "reviewer_id", index_path).select(
        "erasure_id", DAY
    )
