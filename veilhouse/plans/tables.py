"""Input tables for the plans, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from veilhouse.operators.policy import Policy
from veilhouse.presets import REVIEWS, read_preset_text
from veilhouse.sources import files
from veilhouse.sources.scratch import create_scratch_folder
from veilhouse.store import Store

SCHEMAS = {
    "stored_reviews": REVIEWS.stored_schema,
    "raw_reviews": REVIEWS.raw_schema,
    "review_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
    "access_requests": (
        "request_id bigint, requested_at timestamp, client_ip string, role_name string, "
        "business_id string, reviewer_id string, email_address string, wants_refresh boolean"
    ),
    "erasure_requests": (
        "erasure_id bigint, received_at timestamp, reviewer_id string, email_address string"
    ),
    "quality_rules": (
        "rule_id bigint, rule_set string, col_name string, rule_name string, rule_arg string"
    ),
    "column_tags": "col_name string, policy_tag string",
    "mask_rules": "policy_tag string, mask_name string",
    "role_grants": "role_name string, tag_pattern string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_policy(spark: SparkSession, data_dir: str) -> Policy:
    """Load the access policy from the tag, grant and mask tables in ``data_dir``."""
    table_names = ("column_tags", "role_grants", "mask_rules")
    return Policy.from_tables(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def open_source_store(spark: SparkSession, data_dir: str, **settings) -> Store:
    """Open the stored reviews in ``data_dir`` in place, for jobs that only read the table."""
    return Store(spark, table_path(data_dir, "stored_reviews"), **settings)


def create_scratch_store(
    spark: SparkSession, seed_df: DataFrame | None = None, **settings
) -> tuple[Store, str]:
    """Return a new store, seeded with ``seed_df`` if given, and a directory for other outputs."""
    work_dir = create_scratch_folder(spark, "store")
    store = Store(spark, f"{work_dir}/table", **settings)
    if seed_df is not None:
        store.table.replace_days(seed_df)
    return store, work_dir


def with_rule_file(store: Store, work_dir: str) -> Store:
    """Write the review rules to ``work_dir`` and return ``store`` configured to use that file."""
    path = f"{work_dir}/rules.json"
    files.write_text(store.spark, path, read_preset_text("review_rules.json"))
    return store.configured(rules_path=path)
