"""Reviewer account reports and identity resolution through shared email addresses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from veilhouse.dataset import LOADED_AT
from veilhouse.functions.text import canonical_email, is_non_empty
from veilhouse.operators.graph import connected_components, find_nearest_source
from veilhouse.operators.groups import filter_groups_by_size
from veilhouse.operators.requests import ACCOUNT_COLUMNS

# Emails above this limit are treated as placeholders or shared mailboxes and do not link accounts.
MAX_ACCOUNTS_PER_EMAIL = 20


def build_account_records(stored_df: DataFrame) -> DataFrame:
    """Return one row per account with its latest non-null name, email and country, and activity."""

    def latest_non_null(name: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct(LOADED_AT, name)))[name].alias(
            name
        )

    by_account = stored_df.where(col("reviewer_id").isNotNull()).groupBy("reviewer_id")
    attribute_cols = [name for name in ACCOUNT_COLUMNS if name != "reviewer_id"]
    # Aggregate separately: the distinct counts would triple the rows sorted for the attributes.
    activity_df = by_account.agg(
        count_distinct("review_id").alias("n_reviews"),
        count_distinct("business_id").alias("n_businesses"),
    )
    latest_df = by_account.agg(
        *map(latest_non_null, attribute_cols),
        F.min(LOADED_AT).alias("first_loaded_at"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )
    return latest_df.join(activity_df, "reviewer_id").select(
        *ACCOUNT_COLUMNS,
        "n_reviews",
        "n_businesses",
        "first_loaded_at",
        "last_loaded_at",
    )


def find_shared_emails(stored_df: DataFrame) -> DataFrame:
    """Return ``reviewer_id`` and canonical ``address`` pairs for emails that link accounts."""
    account_emails_df = stored_df.select(
        "reviewer_id", canonical_email(col("email_address")).alias("address")
    )
    account_emails_df = account_emails_df.where(
        col("reviewer_id").isNotNull() & col("email_address").contains("@")
    )
    return filter_groups_by_size(
        account_emails_df.distinct(),
        ["address"],
        "reviewer_id",
        at_least=2,
        at_most=MAX_ACCOUNTS_PER_EMAIL,
    )


def build_email_edges(stored_df: DataFrame) -> DataFrame:
    """Build ``(src, dst)`` edges from each shared email's lowest account ID to its other accounts."""
    min_reviewer_id = F.min("reviewer_id").over(Window.partitionBy("address"))
    edges_df = find_shared_emails(stored_df).select(
        min_reviewer_id.alias("src"), col("reviewer_id").alias("dst")
    )
    return edges_df.where(col("src") != col("dst"))


def _get_distinct_accounts(stored_df: DataFrame) -> DataFrame:
    return stored_df.select("reviewer_id").dropna().distinct()


def cluster_accounts(stored_df: DataFrame) -> DataFrame:
    """Cluster accounts by shared email, labelling each with its cluster's lowest ID and size."""
    components_df = connected_components(
        build_email_edges(stored_df)
    ).withColumnRenamed("vertex", "reviewer_id")
    return (
        _get_distinct_accounts(stored_df)
        .join(components_df, "reviewer_id", "left")
        .select(
            "reviewer_id",
            coalesce("component", "reviewer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def find_linked_accounts(erasures_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find accounts named in erasure requests or transitively linked to them by shared emails.

    Each row includes ``hops``, the shortest distance to a named account, and the lowest
    ``erasure_id`` at that distance.
    """

    def to_vertex(column: str) -> Column:
        is_account = lit(column == "reviewer_id")
        return struct(col(column).alias("id"), is_account.alias("is_account"))

    erasures_by_account = erasures_df.where(is_non_empty(col("reviewer_id"))).groupBy(
        "reviewer_id"
    )
    sources_df = erasures_by_account.agg(F.min("erasure_id").alias("label")).join(
        _get_distinct_accounts(stored_df), "reviewer_id"
    )
    # Use a bipartite account-email graph to avoid pairing up all accounts that share an email.
    edges_df = find_shared_emails(stored_df).select(
        to_vertex("reviewer_id"), to_vertex("address")
    )
    reachable_df = find_nearest_source(
        edges_df.toDF("src", "dst"),
        sources_df.select(to_vertex("reviewer_id").alias("vertex"), "label"),
    )
    return reachable_df.where("vertex.is_account").select(
        col("vertex.id").alias("reviewer_id"),
        (col("distance") / 2).cast("int").alias("hops"),
        col("label").alias("erasure_id"),
    )
