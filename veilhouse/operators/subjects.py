"""Identify the rows of data subjects who requested erasure.

A row matches on the exact account ID, or on the email address ignoring padding and ASCII case. Null
and empty identifiers never match. If the input includes a table's hidden columns, masked rows are
matched on their `ADDRESS_HASH`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode_outer,
    when,
)

from veilhouse.dataset import ADDRESS_HASH, DAY, MASKED_AT_REST
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.masks import hashed
from veilhouse.functions.text import canonical_email, is_non_empty, null_if_empty
from veilhouse.operators.joins import (
    lookup_join,
    can_broadcast,
    measure_broadcast_bytes,
    salted_join,
)
from veilhouse.operators.lookups import match_requests, wanted

_IDENTIFIERS = ("reviewer_id", "address")
# Key columns for an exact-match lookup by account, by address or by both.
LOOKUP_KEYS = tuple(wanted(name) for name in _IDENTIFIERS)


def address_hash(email: Column) -> Column:
    """Hash the canonical form of an email address, so that all its variants share one hash."""
    return hashed(canonical_email(email))


def _add_hash_prefix(digest: Column) -> Column:
    # Canonical addresses are lowercase, so they cannot collide with this uppercase prefix.
    return concat(lit("SHA:"), digest)


def _with_address(df: DataFrame) -> DataFrame:
    email = col("email_address")
    address = canonical_email(email)
    if ADDRESS_HASH in df.columns:
        # Rows masked before this column was added have only the hash of the raw address.
        digest = coalesce(ADDRESS_HASH, email)
        address = when(col(MASKED_AT_REST), _add_hash_prefix(digest)).otherwise(address)
    return df.withColumn("address", address)


def _explode_address_forms(erasures: DataFrame, hashes_too: bool) -> DataFrame:
    """Return one row per request and ``form`` of its ``address``; both are null if it has none."""
    email = col("email_address")
    canonical = canonical_email(email)
    forms = [canonical]
    if hashes_too:
        forms += [
            _add_hash_prefix(address_hash(email)),
            _add_hash_prefix(hashed(email)),
        ]
    addresses = when(canonical != "", array_distinct(array(*forms)))
    return erasures.select("*", posexplode_outer(addresses).alias("form", "address"))


class ErasureList:
    """The identifiers in ``erasures``, sized once. ``hashes_too`` also matches masked rows."""

    def __init__(self, erasures: DataFrame, hashes_too: bool = False):
        self._identifiers = _explode_address_forms(erasures, hashes_too).select(
            *_IDENTIFIERS
        )
        self._n_bytes = measure_broadcast_bytes(self._identifiers)

    @property
    def is_short(self) -> bool:
        """Whether the list can be broadcast, so that `remove_from` needs no shuffle."""
        return can_broadcast(self._identifiers.sparkSession, self._n_bytes)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no identifier in the erasure list."""
        remaining = _with_address(df)
        for name in _IDENTIFIERS:
            erasure_keys = self._identifiers.select(name).where(is_non_empty(col(name)))
            if not self.is_short:
                erasure_keys = erasure_keys.distinct()
            remaining = lookup_join(
                remaining, erasure_keys, [name], "left_anti", self._n_bytes
            )
        return remaining.select(*df.columns)


def build_erasure_lookups(erasures: DataFrame, hashes_too: bool = False) -> DataFrame:
    """Split "account or address" into signed exact-match lookups for inclusion-exclusion counting.

    The number of matching rows is the count by account, plus by address, minus by both.
    """
    account = null_if_empty(col("reviewer_id"))
    address = col("address")
    first_form_account = when(coalesce("form", lit(0)) == 0, account)
    terms = [(first_form_account, "", 1), ("", address, 1), (account, address, -1)]
    lookups = explode_rows(dict(zip((*LOOKUP_KEYS, "sign"), term)) for term in terms)
    exploded = (
        _explode_address_forms(erasures, hashes_too)
        .select("*", lookups)
        .dropna(subset=list(LOOKUP_KEYS))
    )
    return exploded.drop(*_IDENTIFIERS, "email_address", "form")


def match_rows_to_lookups(
    df: DataFrame, lookups: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each row's ``extra_cols`` per distinct matching lookup from `build_erasure_lookups`."""
    projected = _with_address(df).select(*_IDENTIFIERS, *extra_cols)
    return match_requests(
        projected, lookups.select(*LOOKUP_KEYS).distinct(), _IDENTIFIERS
    )


def count_rows_per_lookup(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return daily ``n_rows`` for each distinct lookup from `build_erasure_lookups` with matches."""
    return (
        match_rows_to_lookups(df, lookups, DAY)
        .groupBy(*LOOKUP_KEYS, DAY)
        .agg(count("*").alias("n_rows"))
    )


def count_rows_per_erasure(
    erasures: DataFrame, lookups: DataFrame, lookup_counts: DataFrame
) -> DataFrame:
    """Roll up `count_rows_per_lookup` output to ``erasure_id`` and ``n_rows`` for every request."""
    totals = lookup_counts.groupBy(*LOOKUP_KEYS).agg(F.sum("n_rows").alias("n_rows"))
    signed_counts = salted_join(lookups, totals, LOOKUP_KEYS).select(
        "erasure_id", (col("sign") * col("n_rows")).alias("n_rows")
    )
    zero_counts = erasures.select("erasure_id", lit(0).cast("long").alias("n_rows"))
    return (
        signed_counts.unionByName(zero_counts)
        .groupBy("erasure_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
