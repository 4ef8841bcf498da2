"""Tokenize PII: the table stores tokens, and a separate vault stores the plaintext values."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    explode,
    lit,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from veilhouse.functions.logic import explode_rows
from veilhouse.functions.masks import is_hash, hmac_sha256
from veilhouse.functions.text import canonical_email
from veilhouse.jobs.erasure import erase
from veilhouse.operators.joins import (
    lookup_join,
    can_broadcast,
    measure_broadcast_bytes,
    estimate_row_bytes,
    salted_join,
)
from veilhouse.operators.places import ROW_POSITION_COLUMNS, with_row_positions
from veilhouse.sources.parquet import read_or_empty
from veilhouse.sources.scratch import materialize, scratch_scope
from veilhouse.store import Store

log = logging.getLogger(__name__)

_ENTRY_KEY = ["column_name", "token"]
_EMAIL_COLUMN = "email_address"
# Flags a restored row that had a token with no matching value in the vault.
_HAS_GAP = "_has_gap"


class VaultMismatchError(ValueError):
    """Raised when a table contains tokens that the given vault cannot restore."""


def _pack_tokens(df: DataFrame) -> DataFrame:
    """Decode each hex ``token`` to 32 bytes. Pad other text so it cannot collide with a token."""
    token = col("token")
    padded = concat(lit(bytes(33)), token.cast("binary"))
    return df.withColumn("token", when(is_hash(token), unhex(token)).otherwise(padded))


@dataclass(frozen=True)
class Vault:
    """A token vault at ``path`` for the tokenized table in ``store``.

    The PII columns are those masked by the store's policy. A token is an HMAC of the column name
    and value, so equal values in a column still join, and nulls stay null. The key is not written
    to the table or the vault, but Spark's query plans and event logs expose it; protect those like
    the vault. Use one vault per table, since `erase` retains only the values this table references.
    """

    store: Store
    path: str

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.store.dataset.columns
            if self.store.policy.mask_of(name)
        ]

    def entries(self) -> DataFrame:
        """Return one row per ``token``, with its plaintext ``value`` and ``column_name``."""
        schema = StructType.fromDDL("token string, value string, column_name string")
        return read_or_empty(self.store.spark, self.path, schema).dropna(subset="token")

    def deposit(self, df: DataFrame, key: str) -> int:
        """Add new PII values in ``df`` to the vault and overwrite its day partitions, tokenized.

        The vault is written first, so a crash cannot leave unrestorable tokens. Returns the
        estimated broadcast size, in bytes, of the added entries.
        """
        if not key:
            raise ValueError("tokens need a key")
        self.store.require_outside(self.path)
        self.store.table.check(df.schema)

        def tokenize(name: Column, value: Column) -> Column:
            return hmac_sha256(concat(name, lit(":"), value), key.encode())

        values = self._per_column(df, "value")
        entries = values.withColumn("token", tokenize(col("column_name"), col("value")))
        added = entries.join(self.entries(), _ENTRY_KEY, "left_anti")
        observation = Observation()
        added = added.observe(
            observation, F.sum(estimate_row_bytes(added.schema)).alias("bytes")
        )
        added.write.partitionBy("column_name").mode("append").parquet(self.path)
        tokens = {name: tokenize(lit(name), col(name)) for name in self.columns}
        # Tokenize after the shuffle, since tokens are longer than values and do not compress.
        table = self.store.table
        table.replace_days(table.balanced(df).withColumns(tokens), regroup=False)
        return observation.get["bytes"] or 0

    def restore(
        self, role: str, min_bytes: int = 0, gaps: Observation | None = None
    ) -> DataFrame:
        """Return the detokenized table. Tokens missing from the vault become null.

        ``min_bytes`` is a lower bound on the vault's size, such as the result of a `deposit`. If it
        is already too large to broadcast, the vault is not measured. ``gaps`` records the number of
        rows in which a token became null.
        """
        if self.store.policy.masked_columns(role):
            raise PermissionError(f"the role {role} may not see personal values")
        spark = self.store.spark
        df = self.store.rows()
        entries = self.entries()
        n_bytes = (
            measure_broadcast_bytes(entries)
            if can_broadcast(spark, min_bytes)
            else min_bytes
        )
        if self.columns and not can_broadcast(spark, n_bytes):
            restored = self._restore_by_place(with_row_positions(df))
        else:
            restored = self._restore_by_column(df, entries, n_bytes)
        if gaps is not None:
            restored = restored.observe(gaps, count_if(_HAS_GAP).alias("rows"))
        return restored.select(df.columns)

    def _restore_by_column(
        self, df: DataFrame, entries: DataFrame, n_bytes: int
    ) -> DataFrame:
        df = df.withColumn(_HAS_GAP, lit(False))
        for name in self.columns:
            lookup = entries.where(col("column_name") == name).select("token", "value")
            joined = lookup_join(
                df, lookup.toDF(name, "_clear"), [name], "left", n_bytes
            )
            has_unmatched = col(_HAS_GAP) | (
                col(name).isNotNull() & col("_clear").isNull()
            )
            df = joined.withColumns(
                {name: col("_clear"), _HAS_GAP: has_unmatched}
            ).drop("_clear")
        return df

    def _restore_by_place(self, df: DataFrame) -> DataFrame:
        """Look up all tokens in one join, so that the non-PII columns are shuffled only once."""
        tokens = _pack_tokens(
            df.select(*ROW_POSITION_COLUMNS, self._cells("token")).dropna(
                subset="token"
            )
        )
        joined = salted_join(tokens, _pack_tokens(self.entries()), _ENTRY_KEY, "left")
        values = [
            F.max(when(col("column_name") == name, col("value"))).alias(name)
            for name in self.columns
        ]
        has_unmatched = bool_or(col("value").isNull()).alias(_HAS_GAP)
        # A row's values are spread across tasks, so map-side aggregation would not help.
        plaintext = (
            joined.repartition(*ROW_POSITION_COLUMNS)
            .groupBy(*ROW_POSITION_COLUMNS)
            .agg(*values, has_unmatched)
        )
        return df.drop(*self.columns).join(plaintext, ROW_POSITION_COLUMNS, "left")

    def count_unrestorable(self, gaps: Observation | None = None) -> int:
        """Count the distinct tokens in the table that are missing from the vault.

        Once all rows of a `restore` have been written, pass its ``gaps``: if every token was
        matched, the table and the vault are not read again.
        """
        if gaps is not None and not gaps.get["rows"]:
            n_missing = 0
        else:
            tokens = _pack_tokens(
                self.store.rows().select(self._cells("token")).dropna()
            ).distinct()
            n_missing = tokens.join(
                _pack_tokens(self.entries()), _ENTRY_KEY, "left_anti"
            ).count()
        log.info("the vault cannot restore %d tokens", n_missing)
        return n_missing

    @scratch_scope()
    def erase(self, erasures: DataFrame, receipts_path: str) -> list[date]:
        """Erase data subjects from the table, then delete unreferenced values from the vault.

        Requests, receipts and the return value are the same as for a plaintext table. No key is
        needed, since the vault maps each variant of an email address to its token. Values shared
        with another person, such as a common name, are retained. The vault is rewritten last, so a
        rerun completes an interrupted job.
        """
        self.store.require_outside(self.path, receipts_path)
        if self.count_unrestorable():
            raise VaultMismatchError(
                f"{self.path} is not the vault of the table {self.store.path}"
            )
        days = erase(
            self.store, materialize(self._with_tokens(erasures)), receipts_path
        )
        self._drop_unused()
        return days

    def _with_tokens(self, erasures: DataFrame) -> DataFrame:
        """Return the requests, plus a copy of each for every token of its email address."""
        emails = self.entries().where(col("column_name") == _EMAIL_COLUMN)
        tokens = emails.select(
            canonical_email(col("value")).alias(_EMAIL_COLUMN), "token"
        )
        requests = erasures.select("erasure_id", "reviewer_id", _EMAIL_COLUMN)
        normalized = requests.withColumn(
            _EMAIL_COLUMN, canonical_email(col(_EMAIL_COLUMN))
        )
        matched = salted_join(
            normalized.where(col(_EMAIL_COLUMN) != ""), tokens, [_EMAIL_COLUMN]
        )
        return requests.union(matched.select("erasure_id", "reviewer_id", "token"))

    def _drop_unused(self) -> None:
        referenced_tokens = self._per_column(self.store.rows(), "token")
        # Placeholder rows make dynamic overwrite also replace partitions that have no values left.
        placeholders = self.store.spark.range(1).select(
            explode(lit(self.columns)).alias("column_name")
        )
        retained = self.entries().join(referenced_tokens, _ENTRY_KEY, "left_semi")
        writer = retained.unionByName(
            placeholders, allowMissingColumns=True
        ).write.partitionBy("column_name")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def _cells(self, value_col: str) -> Column:
        return explode_rows(
            {"column_name": name, value_col: col(name)} for name in self.columns
        )

    def _per_column(self, df: DataFrame, value_col: str) -> DataFrame:
        return df.select(self._cells(value_col)).dropna().distinct()
