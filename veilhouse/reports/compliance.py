"""Compliance reports and anonymized aggregates that are safe to share."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    timestamp_micros,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from veilhouse.dataset import DAY, LOADED_AT
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.masks import hashed, mask_last_octet
from veilhouse.functions.text import canonical_email
from veilhouse.functions.times import utc_month
from veilhouse.operators.groups import top_n_per_group, filter_groups_by_size
from veilhouse.operators.joins import salted_join
from veilhouse.operators.subjects import (
    LOOKUP_KEYS,
    build_erasure_lookups,
    match_rows_to_lookups,
)
from veilhouse.operators.timeline import RunningAggregate, aggregate_as_of
from veilhouse.reports.ratings import valid_rating
from veilhouse.sources.scratch import materialize_and_count


def build_pii_inventory(stored_df: DataFrame) -> DataFrame:
    """Count rows and distinct reviewers, emails and IPs per country and load month, with subtotals.

    Distinct counts are not additive, and a cube would shuffle every value once per subtotal.
    Instead, the counts are repartitioned by value once, and only a value's first row in each group
    is counted. This way no task holds an entry per value and subtotal.
    """
    metric_columns = {
        "n_reviewers": "reviewer_id",
        "n_emails": "email_address",
        "n_ips": "review_ip_address",
    }
    country, month = "reviewer_country", "load_month"
    unpivoted = explode_rows(
        {"kind": metric, "value": col(name)} for metric, name in metric_columns.items()
    )
    value_counts_df = (
        stored_df.select(country, trunc(DAY, "month").alias(month), unpivoted)
        .groupBy("kind", "value", country, month)
        .agg(count("*").alias("n"))
        .repartition("kind", "value")
    )
    grains = {
        "country_month": [country, month],
        "country": [country],
        "all": [],
        "month": [month],
    }

    def is_first_in_group(keys: list[str]) -> Column:
        order_by = [name for name in (country, month) if name not in keys]
        if not order_by:
            return lit(True)
        return (
            row_number().over(
                Window.partitionBy("kind", "value", *keys).orderBy(*order_by)
            )
            == 1
        )

    flagged_df = value_counts_df.withColumns(
        {f"first_in_{g}": is_first_in_group(keys) for g, keys in grains.items()}
    )
    grain_rows = explode_rows(
        {
            "grain": grain,
            "is_first": col(f"first_in_{grain}") & col("value").isNotNull(),
            **{c: when(lit(c in keys), col(c)) for c in (country, month)},
        }
        for grain, keys in grains.items()
    )
    metric = col("kind")
    per_grain_df = flagged_df.select("kind", "n", grain_rows)
    return per_grain_df.groupBy("grain", country, month).agg(
        F.sum(when(metric == "n_reviewers", col("n"))).alias("n_rows"),
        *[
            count_if((metric == name) & col("is_first")).alias(name)
            for name in metric_columns
        ],
    )


def count_loads_after_erasure(
    erasures_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Count the data subject's rows loaded after each erasure request, with first and last load times.

    A one-off erasure is not enough if upstream sources keep delivering the subject's reviews.
    Requests with no later rows are omitted. Requests are never joined pairwise to rows, so
    duplicate requests cause no fan-out.
    """
    lookups_df = build_erasure_lookups(erasures_df)
    after_received_at = timestamp_micros(unix_micros("received_at") + 1)
    later_loads_df = aggregate_as_of(
        lookups_df.withColumn(LOADED_AT, after_received_at),
        match_rows_to_lookups(stored_df, lookups_df, LOADED_AT),
        LOOKUP_KEYS,
        LOADED_AT,
        n=RunningAggregate(F.sum, lit(1), backwards=True),
        first=RunningAggregate(F.min, col(LOADED_AT), backwards=True),
        last=RunningAggregate(F.max, col(LOADED_AT), backwards=True),
    ).where(col("n").isNotNull())
    return later_loads_df.groupBy("erasure_id").agg(
        F.sum(col("sign") * col("n")).alias("n_rows"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )


def sample_daily_reviews(stored_df: DataFrame, size: int = 20) -> DataFrame:
    """Sample each day's reviews deterministically, taking the ``size`` ids with the lowest SHA-256.

    ``weight`` is the number of that day's reviews that each sampled review represents.
    """
    ids_df = stored_df.select(DAY, "review_id").dropna().distinct()
    order_by = [hashed(col("review_id")), "review_id"]
    sample_df = top_n_per_group(ids_df, [DAY], order_by, size, "sample_rank")
    weight = count("*") / least(count("*"), lit(size))
    return sample_df.join(ids_df.groupBy(DAY).agg(weight.alias("weight")), DAY)


def build_hash_crosswalk(stored_df: DataFrame) -> DataFrame:
    """Map each spelling's hash to a canonical hash, for email addresses with multiple spellings.

    Masked exports hash addresses without normalizing them. This table lets consumers link one
    person's rows without seeing the address.
    """
    email = col("email_address")
    variants_df, n_rows = materialize_and_count(
        stored_df.where(email.contains("@"))
        .groupBy(email)
        .count()
        .select(hashed(email), hashed(canonical_email(email)), "count")
        .toDF("email_hash", "canonical_hash", "n_rows")
    )
    variant_counts_df = variants_df.groupBy("canonical_hash").agg(
        count("*").alias("n_spellings")
    )
    multi_variant_df = variant_counts_df.where(col("n_spellings") > 1)
    joined_df = salted_join(
        variants_df, multi_variant_df, ["canonical_hash"], n_rows=n_rows
    )
    return joined_df.select(*variants_df.columns, "n_spellings")


def compute_k_anonymous_ratings(
    stored_df: DataFrame, min_reviewers: int = 5
) -> DataFrame:
    """Compute mean ratings at the finest grain that has at least ``min_reviewers`` per group.

    Rows are grouped by country, month and subnet. Undersized groups are repeatedly generalized by
    dropping the last quasi-identifier; ``round_no`` is the iteration that released a group.
    Rows still below the threshold after full generalization are suppressed.
    """
    quasi_identifiers = ["reviewer_country", "review_month", "masked_ip"]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_rated", "stars")]
    pending_df = stored_df.where(col("reviewer_id").isNotNull()).select(
        "reviewer_id",
        "reviewer_country",
        utc_month("review_date").alias("review_month"),
        mask_last_octet(col("review_ip_address")).alias("masked_ip"),
        lit(1).alias("n_rows"),
        valid_rating().isNotNull().cast("int").alias("n_rated"),
        valid_rating().alias("stars"),
    )
    released_dfs = []
    for n_dropped in range(len(quasi_identifiers) + 1):
        keys = ["round_no", *quasi_identifiers[: len(quasi_identifiers) - n_dropped]]
        round_df = pending_df.withColumn("round_no", lit(n_dropped + 1))
        per_reviewer_df = round_df.groupBy(*keys, "reviewer_id").agg(*sum_aggs)
        groups_df = per_reviewer_df.groupBy(*keys).agg(
            count("*").alias("n_reviewers"), *sum_aggs
        )
        released_dfs.append(groups_df.where(col("n_reviewers") >= min_reviewers))
        pending_df = filter_groups_by_size(
            per_reviewer_df, keys, "reviewer_id", at_most=min_reviewers - 1
        )
    groups_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), released_dfs
    )
    avg_rating = try_divide("stars", "n_rated").alias("avg_rating")
    return groups_df.select(
        "round_no", *quasi_identifiers, "n_rows", "n_reviewers", avg_rating
    )
