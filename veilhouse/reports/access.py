"""Access log audits: what clients requested, what they received and whose data was disclosed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from veilhouse.dataset import LOADED_AT
from veilhouse.functions.text import is_non_empty
from veilhouse.functions.times import utc_day
from veilhouse.operators.joins import join_summary, lookup_join, salted_join
from veilhouse.operators.lookups import has_filter, match_requests, with_filter_columns
from veilhouse.operators.policy import ROLE_COLUMN, Policy
from veilhouse.operators.requests import FILTERS, WANTED, accepted, is_about_person
from veilhouse.operators.timeline import RunningAggregate, aggregate_as_of
from veilhouse.sources.scratch import materialize


def _match_rows_to_filters(stored_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each stored row once per distinct combination of filter values that matches it."""
    distinct_filters_df = requests_df.select(*WANTED).distinct()
    return match_requests(
        stored_df.select(*FILTERS, LOADED_AT), distinct_filters_df, FILTERS
    )


def compute_expected_results(
    requests_df: DataFrame, stored_df: DataFrame, policy: Policy
) -> DataFrame:
    """Add an ``accepted`` flag and, for accepted requests, the expected result as of request time.

    ``n_rows`` counts the matching rows loaded by that time, and ``newest_load`` is their latest
    load timestamp. Individual requests are never joined to rows, so a thousand full-table
    requests cost no more than one.
    """
    matched_df = _match_rows_to_filters(stored_df, accepted(requests_df, policy))
    as_of_df = aggregate_as_of(
        with_filter_columns(requests_df, FILTERS),
        matched_df.withColumn("requested_at", col(LOADED_AT)),
        WANTED,
        "requested_at",
        n_rows=RunningAggregate(F.sum, lit(1)),
        newest_load=RunningAggregate(F.max, col(LOADED_AT)),
    )
    is_accepted = policy.knows(col(ROLE_COLUMN))
    return as_of_df.withColumns(
        {
            "accepted": is_accepted,
            "n_rows": when(is_accepted, coalesce("n_rows", lit(0))),
            "newest_load": when(is_accepted, col("newest_load")),
        }
    )


def summarize_disclosures(
    requests_df: DataFrame, stored_df: DataFrame, policy: Policy
) -> DataFrame:
    """Count the requests that received each reviewer's unmasked data, with first and last times.

    ``n_targeted`` counts the requests that filtered on a person. A filter combination discloses
    a reviewer once the first matching row is loaded, so it is enough to count the requests with
    those filters from that timestamp onwards.
    """
    unmasked_requests_df = accepted(requests_df, policy).where(
        col(ROLE_COLUMN).isin(policy.unmasked_roles)
    )
    identified_reviews_df = stored_df.where(col("reviewer_id").isNotNull())
    first_exposure_df = materialize(
        _match_rows_to_filters(identified_reviews_df, unmasked_requests_df)
        .groupBy(*WANTED, "reviewer_id")
        .agg(F.min(LOADED_AT).alias("requested_at"))
    )
    disclosures_df = aggregate_as_of(
        first_exposure_df,
        unmasked_requests_df,
        WANTED,
        "requested_at",
        n=RunningAggregate(F.sum, lit(1), backwards=True),
        first=RunningAggregate(F.min, col("requested_at"), backwards=True),
        last=RunningAggregate(F.max, col("requested_at"), backwards=True),
    ).where(col("n").isNotNull())
    return disclosures_df.groupBy("reviewer_id").agg(
        F.sum("n").alias("n_requests"),
        F.sum(when(is_about_person(), col("n")).otherwise(0)).alias("n_targeted"),
        F.min("first").alias("first_disclosed_at"),
        F.max("last").alias("last_disclosed_at"),
    )


def count_daily_requests(requests_df: DataFrame, policy: Policy) -> DataFrame:
    """Count requests, clients and refreshes by day, role and scope (person/business/everything)."""
    role_group = when(policy.knows(col(ROLE_COLUMN)), col(ROLE_COLUMN)).otherwise(
        "refused"
    )
    scope = (
        when(is_about_person(), "person")
        .when(has_filter("business_id"), "business")
        .otherwise("everything")
    )
    grouped = with_filter_columns(requests_df, FILTERS).groupBy(
        utc_day("requested_at").alias("request_day"),
        role_group.alias("role_group"),
        scope.alias("reach"),
    )
    return grouped.agg(
        count("*").alias("n_requests"),
        count_distinct("client_ip").alias("n_clients"),
        count_if("wants_refresh").alias("n_refreshes"),
    )


def detect_email_enumeration(
    requests_df: DataFrame, stored_df: DataFrame, policy: Policy, min_addresses: int = 8
) -> DataFrame:
    """Find clients that queried many emails in one day using roles for which emails are masked.

    ``n_present`` counts the queried addresses that exist in the table.
    """
    email_col = "email_address"
    masked_roles = [
        role for role in policy.roles if email_col in policy.masked_columns(role)
    ]
    probes_df = requests_df.where(
        col(ROLE_COLUMN).isin(masked_roles)
        & col("client_ip").isNotNull()
        & is_non_empty(col(email_col))
    ).select("client_ip", utc_day("requested_at").alias("request_day"), email_col)
    group_keys = ["client_ip", "request_day"]
    probe_counts_df = probes_df.groupBy(*group_keys, email_col).count()
    totals_df = probe_counts_df.groupBy(*group_keys).agg(
        F.sum("count").alias("n_requests"), count("*").alias("n_addresses")
    )
    # Few clients reach the threshold, so only their addresses are looked up in the table.
    suspects_df = totals_df.where(col("n_addresses") >= min_addresses)
    suspect_probes_df = materialize(
        join_summary(probe_counts_df, suspects_df, group_keys, "n_addresses")
    )
    matched_emails_df = lookup_join(
        stored_df.select(email_col),
        suspect_probes_df.select(email_col).distinct(),
        [email_col],
        "left_semi",
    )
    flagged_df = salted_join(
        suspect_probes_df,
        matched_emails_df.distinct().withColumn("is_present", lit(1)),
        [email_col],
        "left",
    )
    return flagged_df.groupBy(*totals_df.columns).agg(
        count("is_present").alias("n_present")
    )
