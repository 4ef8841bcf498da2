"""Match rows to lookup requests.

A request has several optional filters; null and the empty string mean "unset". A row matches when
its unmasked values exactly equal every set filter, so a request without filters matches all rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from veilhouse.dataset import MASKED_AT_REST
from veilhouse.functions.logic import all_of, explode_rows
from veilhouse.functions.masks import hashed
from veilhouse.functions.text import null_if_empty
from veilhouse.operators.joins import (
    can_broadcast,
    estimate_row_bytes,
    two_sided_salted_join,
)
from veilhouse.sources.scratch import materialize

_NO_FILTER = ""


def apply_request_filters(
    df: DataFrame, filters: Mapping[str, str | None], hashed_at_rest: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that match one request. Apply before masking to allow predicate pushdown.

    For the ``hashed_at_rest`` columns, rows flagged `MASKED_AT_REST` match on the value's hash.
    """

    def build_predicate(name: str, value: str) -> Column:
        is_equal = col(name) == value
        if name not in hashed_at_rest:
            return is_equal
        # For files without the flag column, only a predicate that omits it can be pushed down.
        return col(name).isin(value, hashed(lit(value))) & (
            is_equal | col(MASKED_AT_REST)
        )

    return df.where(
        all_of(build_predicate(name, value) for name, value in filters.items() if value)
    )


def wanted(name: str) -> str:
    """Return the name of the column where `with_filter_columns` stores the filter on ``name``."""
    return f"wanted_{name}"


def with_filter_columns(requests: DataFrame, filter_cols: Sequence[str]) -> DataFrame:
    """Move each filter to its `wanted` column, normalizing unset filters to the empty string."""
    values = {wanted(name): coalesce(name, lit(_NO_FILTER)) for name in filter_cols}
    return requests.withColumns(values).drop(*filter_cols)


def has_filter(name: str) -> Column:
    """Return whether a request from `with_filter_columns` filters on ``name``."""
    return col(wanted(name)) != _NO_FILTER


def match_requests(
    df: DataFrame,
    requests: DataFrame,
    filter_cols: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join requests from `with_filter_columns` to rows on their filters and on ``extra_keys``.

    An "unset or equal" condition is not an equi-join and would compare every request with every
    row. Instead, each row is exploded into one join key per filter combination in use, and those
    keys are equi-joined to the requests. ``requests`` must not contain duplicate rows.
    """
    sizes = (
        requests.groupBy(*[has_filter(name).alias(name) for name in filter_cols])
        .agg(F.sum(estimate_row_bytes(requests.schema)).alias("n_bytes"))
        .collect()
    )
    combinations = [[name for name in filter_cols if row[name]] for row in sizes] or [
        []
    ]
    key_variants = [
        {
            wanted(n): null_if_empty(col(n)) if n in active_cols else lit(_NO_FILTER)
            for n in filter_cols
        }
        for active_cols in combinations
    ]
    if can_broadcast(df.sparkSession, sum(row["n_bytes"] for row in sizes)):
        join_keys = [*map(wanted, filter_cols), *extra_keys]
        return df.select("*", explode_rows(key_variants)).join(
            broadcast(requests), join_keys
        )
    return _match_by_hashes(df, requests, filter_cols, extra_keys, key_variants)


def _match_by_hashes(
    df: DataFrame,
    requests: DataFrame,
    filter_cols: Sequence[str],
    extra_keys: Sequence[str],
    key_variants: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """Join on hashes first, so full rows are shuffled once rather than once per filter combination.

    The original values are compared at the end, so hash collisions cannot add or drop a match.
    """
    hashed_rows = df.withColumn("_row_hash", xxhash64(*filter_cols))
    request_hashes = [
        when(all_of(map(isnotnull, variant.values())), xxhash64(*variant.values()))
        for variant in key_variants
    ]
    row_keys = hashed_rows.select(
        "_row_hash", *extra_keys, explode(array(*request_hashes)).alias("_request_hash")
    ).where(col("_request_hash").isNotNull())
    hashed_requests = requests.withColumn(
        "_request_hash", xxhash64(*map(wanted, filter_cols))
    )
    hash_matches = two_sided_salted_join(
        row_keys, hashed_requests, ["_request_hash", *extra_keys]
    )
    candidates = materialize(hash_matches.drop("_request_hash").distinct())
    is_match = all_of(
        ~has_filter(name) | (col(wanted(name)) == col(name)) for name in filter_cols
    )
    joined = two_sided_salted_join(hashed_rows, candidates, ["_row_hash", *extra_keys])
    return joined.where(is_match).drop("_row_hash")
