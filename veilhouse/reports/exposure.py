"""Reports on PII that remains exposed after masking."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.types import StructField

from veilhouse.dataset import DAY
from veilhouse.functions.logic import any_of, explode_rows
from veilhouse.functions.masks import (
    apply_mask,
    hashed,
    last_digits_hidden,
    mask_last_octet,
    subnet_or_redacted,
)
from veilhouse.functions.text import ascii_lower
from veilhouse.functions.times import utc_month
from veilhouse.operators.free_text import (
    REVIEWER_PII_COLUMNS,
    PUBLIC_TEXT_COLUMNS,
    extract_emails,
    contains_column_value,
)
from veilhouse.operators.joins import lookup_join
from veilhouse.operators.policy import ROLE_COLUMN, Policy
from veilhouse.sources.scratch import materialize


def _is_unchanged_by_mask(field: StructField, mask: str | None) -> Column:
    """Check whether masking leaves a non-null value unchanged. Hashing never does, so it is skipped."""
    if mask in (None, "hash_sha256"):
        return lit(False)
    return apply_mask(mask, col(field.name), field.dataType) == col(field.name)


def _get_column_treatment(policy: Policy, role: str, column: str) -> str:
    if column not in policy.tags:
        return "untagged"
    if policy.allows(role, column):
        return "granted"
    mask = policy.mask_of(column)
    return "unprotected" if mask is None else mask


def compute_exposure_by_role(stored_df: DataFrame, policy: Policy) -> DataFrame:
    """Report the policy treatment and the number of values left in cleartext, per role and column.

    The table is scanned once, regardless of the number of roles.
    """

    def build_column_stats(field: StructField) -> Column:
        treatments = [
            _get_column_treatment(policy, role, field.name) for role in policy.roles
        ]
        masked_flags = [
            field.name in policy.masked_columns(role) for role in policy.roles
        ]
        return struct(
            lit(field.name).alias("col_name"),
            lit(policy.tags.get(field.name)).cast("string").alias("policy_tag"),
            lit(treatments).cast("array<string>").alias("treatments"),
            lit(masked_flags).cast("array<boolean>").alias("masked"),
            count(field.name).alias("n_values"),
            count_if(_is_unchanged_by_mask(field, policy.mask_of(field.name))).alias(
                "n_surviving"
            ),
        )

    stats_df = stored_df.agg(
        array(*map(build_column_stats, stored_df.schema)).alias("tallies")
    )
    roles = posexplode(lit(policy.roles).cast("array<string>")).alias(
        "role_no", ROLE_COLUMN
    )
    per_role_df = stats_df.select(inline("tallies")).select("*", roles)
    role_no = col("role_no")
    n_clear = when(col("masked")[role_no], col("n_surviving")).otherwise(
        col("n_values")
    )
    return per_role_df.select(
        ROLE_COLUMN,
        "col_name",
        "policy_tag",
        col("treatments")[role_no].alias("treatment"),
        "n_values",
        n_clear.alias("n_clear"),
    )


def compare_ip_masks(stored_df: DataFrame) -> DataFrame:
    """Apply the strict mask to each row's IP address and classify the standard mask's result.

    ``standard_mask`` is ``safe`` for a null or dotted IPv4 address, ``partial`` if it only masks
    the last digits of something else, such as a port, and ``clear`` if it masks nothing.
    """
    ip_address = col("review_ip_address")
    standard_status = (
        when(ip_address.isNull() | mask_last_octet(ip_address).isNotNull(), "safe")
        .when(last_digits_hidden(ip_address) != ip_address, "partial")
        .otherwise("clear")
    )
    strict_masked_ip = subnet_or_redacted(ip_address).alias("masked_ip")
    return stored_df.select(
        "review_id", DAY, strict_masked_ip, standard_status.alias("standard_mask")
    )


def _with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block pushdown of later filters on them.

    Predicate pushdown would inline the expressions into the filter, where common subexpressions
    are not reused. Spark does not push a filter on a generator's output below the generator, so
    the columns are passed through one.
    """
    other_columns = [name for name in df.columns if name not in columns]
    pushdown_barrier = explode_rows([{name: col(name) for name in columns}])
    return df.withColumns(dict(columns)).select(*other_columns, pushdown_barrier)


def find_pii_leaks_in_text(stored_df: DataFrame) -> DataFrame:
    """Find rows whose public title or content contains the reviewer's name, email or IP address."""
    # Prefilter with upper(), which is fast and misses no leaks, then case-fold only those rows exactly.
    candidates_df = stored_df
    for fold_case in (upper, ascii_lower):
        flags = {
            f"leaks_{pii_type}": any_of(
                contains_column_value(col(text_col), pii_col, fold_case)
                for text_col in PUBLIC_TEXT_COLUMNS
            )
            for pii_type, pii_col in REVIEWER_PII_COLUMNS.items()
        }
        candidates_df = _with_columns_no_pushdown(candidates_df, flags).where(
            any_of(map(col, flags))
        )
    return candidates_df.select("review_id", "reviewer_id", DAY, *flags)


def find_reversible_email_hashes(stored_df: DataFrame) -> DataFrame:
    """Find email hashes that a masked role can reverse because the address appears in public text.

    Hashes are unsalted, so anyone can re-identify rows by hashing the addresses in the text.
    A hash is reported if it matches a mention, either verbatim or lowercased. ``n_mentions`` counts
    the rows with such a mention, and ``n_rows`` counts the rows with the hash.
    """
    public_text = concat_ws(" ", *PUBLIC_TEXT_COLUMNS)
    email_col = "email_address"
    extracted_df = stored_df.where(public_text.contains("@")).select(
        extract_emails(public_text).alias("found")
    )
    candidate_email = explode(
        array_union("found", transform("found", ascii_lower))
    ).alias(email_col)
    mentions_df = (
        extracted_df.select(candidate_email)
        .groupBy(email_col)
        .agg(count("*").alias("n_mentions"))
    )
    exposed_df = lookup_join(
        stored_df.select(email_col), materialize(mentions_df), [email_col]
    )
    per_email_df = exposed_df.groupBy(email_col, "n_mentions").agg(
        count("*").alias("n_rows")
    )
    return per_email_df.select(
        hashed(col(email_col)).alias("email_hash"), "n_mentions", "n_rows"
    )


def compute_anonymity_set_sizes(stored_df: DataFrame) -> DataFrame:
    """Compute a histogram of how many reviewers share the same country, masked IP and month.

    Masked roles can still see these quasi-identifiers. Returns one row per anonymity set size,
    with the cumulative share of rows in sets of that size or smaller.
    """
    anonymity_sets_df = (
        stored_df.where(col("reviewer_id").isNotNull())
        .groupBy(
            "reviewer_country",
            last_digits_hidden(col("review_ip_address")),
            utc_month("review_date"),
        )
        .agg(
            count_distinct("reviewer_id").alias("group_size"),
            count("*").alias("n_rows"),
        )
    )
    histogram_df = anonymity_sets_df.groupBy("group_size").agg(
        count("*").alias("n_groups"), F.sum("n_rows").alias("n_rows")
    )
    # N rows yield at most sqrt(2N) distinct sizes, so an unpartitioned window is safe at any scale.
    cumulative_window = Window.orderBy("group_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_rows").over(cumulative_window) / F.sum("n_rows").over(
        total_window
    )
    return histogram_df.withColumn("share_at_most", cumulative_share)
