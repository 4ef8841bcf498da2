"""Detect access anomalies by scoring each caller's daily activity against their baseline.

The baseline is leave-one-out: it uses the caller's other days, so an outlier cannot mask itself.
For callers with little history, it is smoothed towards a global prior computed over all callers.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
)

from veilhouse.functions.logic import all_of
from veilhouse.functions.times import utc_day
from veilhouse.operators.lookups import has_filter
from veilhouse.operators.policy import ROLE_COLUMN, Policy
from veilhouse.operators.requests import FILTERS
from veilhouse.reports.access import compute_expected_results
from veilhouse.sources.scratch import materialize_measuring

# Weight of the global prior, as pseudo-counts of the caller's own requests and days.
_PRIOR_REQUESTS = 5
_PRIOR_DAYS = 3
# Baseline pseudo-requests added to each day, so one anomalous request scores lower than twenty.
_GRACE_REQUESTS = 2


def _sum_over_other_days(value: Column) -> Column:
    """Sum ``value`` over the caller's other days. Expects one row per caller and calendar day."""
    return F.sum(value).over(Window.partitionBy("client_ip")) - value


def _divergence_score(global_counts: Mapping[str, int]) -> Column:
    """Score how far a day's distribution over the count columns is from the caller's baseline.

    The score is the square root of the Kullback-Leibler divergence, which scales like a distance.
    """
    n_requests = col("n_requests")
    n_global = sum(global_counts.values()) + len(global_counts)
    divergence = lit(0.0)
    for name, count in global_counts.items():
        baseline = (
            _sum_over_other_days(col(name)) + _PRIOR_REQUESTS * (count + 1) / n_global
        ) / (_sum_over_other_days(n_requests) + _PRIOR_REQUESTS)
        observed = (col(name) + _GRACE_REQUESTS * baseline) / (
            n_requests + _GRACE_REQUESTS
        )
        divergence += observed * log(observed / baseline)
    return sqrt(greatest(divergence, lit(0.0)))


def _positive_z_score(
    signal: Column, global_mean: float, global_variance: float
) -> Column:
    """Return the z-score of ``signal`` against the caller's other days, clipped below at 0."""
    weight = _sum_over_other_days(lit(1)) + _PRIOR_DAYS
    mean = (_sum_over_other_days(signal) + _PRIOR_DAYS * global_mean) / weight
    global_mean_sq = global_variance + global_mean**2
    mean_sq = (
        _sum_over_other_days(signal * signal) + _PRIOR_DAYS * global_mean_sq
    ) / weight
    stddev = sqrt(greatest(mean_sq - mean * mean, lit(0.01)))
    return F.round(greatest((signal - mean) / stddev, lit(0.0)), 6)


def score_caller_days(
    requests: DataFrame, stored: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per caller and day, with its anomaly scores and rank among the caller's days.

    Four scores cover the roles claimed, the filter combinations, the rows received and the
    number of requests. ``score`` combines them and ``main_reason`` names the largest.
    """
    roles = [col(ROLE_COLUMN) == role for role in policy.roles] + [~col("accepted")]
    filter_combinations = [
        all_of(has_filter(name) == is_set for name, is_set in zip(FILTERS, pattern))
        for pattern in product((False, True), repeat=len(FILTERS))
    ]
    dimensions = {
        dim: {f"{dim}_{index}": predicate for index, predicate in enumerate(predicates)}
        for dim, predicates in (("roles", roles), ("filters", filter_combinations))
    }
    categories = dimensions["roles"] | dimensions["filters"]
    per_day = (
        compute_expected_results(
            requests.where(col("client_ip").isNotNull()), stored, policy
        )
        .groupBy("client_ip", utc_day("requested_at").alias("request_day"))
        .agg(
            F.count("*").alias("n_requests"),
            coalesce(F.sum("n_rows"), lit(0)).alias("rows_received"),
            *[
                count_if(predicate).alias(name)
                for name, predicate in categories.items()
            ],
        )
    )
    daily_counts, *sums = materialize_measuring(per_day, *map(F.sum, categories))
    totals = {name: total or 0 for name, total in zip(categories, sums)}

    signals = {
        **{
            dim: _divergence_score({name: totals[name] for name in names})
            for dim, names in dimensions.items()
        },
        "rows": log1p("rows_received"),
        "requests": log("n_requests"),
    }
    signals_df = daily_counts.withColumns(signals)
    global_stats = signals_df.agg(
        *[array(avg(s), var_pop(s)).alias(s) for s in signals]
    ).first()
    scores = {
        f"{name}_score": _positive_z_score(
            col(name), *[moment or 0.0 for moment in global_stats[name]]
        )
        for name in signals
    }

    reasons = [
        struct(col(f"{s}_score").alias("by"), lit(s).alias("name")) for s in signals
    ]
    combined_score = F.round(sqrt(sum(col(name) ** 2 for name in scores)), 6)
    rank_window = Window.partitionBy("client_ip").orderBy(desc("score"), "request_day")
    return (
        signals_df.withColumns(scores)
        .select("client_ip", "request_day", "n_requests", "rows_received", *scores)
        .withColumn("score", combined_score)
        .withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["name"]))
        .withColumn("day_rank", row_number().over(rank_window))
    )
