"""Upsert new record versions into a table that holds one current row per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    explode,
    lit,
    struct,
    when,
)

from veilhouse.dataset import DAY, LOADED_AT, Dataset
from veilhouse.operators.joins import can_broadcast, estimate_row_bytes
from veilhouse.operators.normalize import has_key
from veilhouse.operators.places import scan_join
from veilhouse.operators.versions import version_order
from veilhouse.sources.day_table import days_of
from veilhouse.sources.scratch import materialize_measuring, scratch_scope
from veilhouse.store import Store


def _compute_changes(
    existing: DataFrame,
    incoming: DataFrame,
    dataset: Dataset,
    whole_days: Sequence[date],
) -> DataFrame:
    """Return the latest row of each changed key, with the day partitions that now contain the key.

    Outside ``whole_days``, existing rows are pruned to their key and time columns. ``_is_open``
    flags keys whose result is unreliable because the pruned payload columns may affect it.
    """
    in_whole_days = col(DAY).isin(whole_days)
    payload_columns = set(existing.columns) - {
        *dataset.key,
        dataset.written_at,
        LOADED_AT,
        DAY,
    }
    pruned = existing.where(~in_whole_days).drop(*payload_columns)
    existing = existing.where(in_whole_days).unionByName(
        pruned, allowMissingColumns=True
    )
    candidates = existing.withColumn("is_held", lit(True)).unionByName(
        incoming.withColumn("is_held", lit(False)), allowMissingColumns=True
    )
    # Break ties in favour of the existing row.
    columns = dataset.stored_schema.names
    order = [
        *version_order(columns, dataset),
        "is_held",
        *existing.drop(*columns).columns,
    ]
    latest = candidates.groupBy(*dataset.key).agg(
        F.max(struct(*order)).alias("winner"),
        count_if("is_held").alias("n_held"),
        collect_set(when(col("is_held"), col(DAY))).alias("held_on"),
        F.max(when(col("is_held"), col(LOADED_AT))).alias("_held_since"),
        bool_or(col("is_held") & ~in_whole_days).alias("_has_brief"),
    )
    has_duplicates = col("n_held") > 1
    # Nulls sort lowest, so a pruned row that ranks highest would also do so with its payload.
    changed = latest.where(~col("winner.is_held") | has_duplicates).select(
        "*", "winner.*"
    )
    is_unresolved = col("_has_brief") & (
        has_duplicates | equal_null("_held_since", LOADED_AT)
    )
    return changed.select(*existing.columns, "held_on", is_unresolved.alias("_is_open"))


@scratch_scope()
def merge_latest(
    store: Store, rows: DataFrame, change_log_path: str | None = None
) -> int:
    """Upsert ``rows``, which must match the stored schema, keeping the latest row per key.

    An older version never overwrites a newer one, so the merge is idempotent and batches may arrive
    in any order. Rows without a key are ignored, and only day partitions that gain or lose a row
    are rewritten. If ``change_log_path`` is set, each changed key is appended there as inserted or
    updated. The log is written first, so a retry after a crash may log a change twice.

    Returns the estimated broadcast size, in bytes, of this merge's change log entries.
    """
    store.table.check(rows.schema)
    incoming = rows.where(has_key(store.dataset))
    key = store.dataset.key
    observation = Observation()
    observed = incoming.select(*key, DAY).observe(
        observation, collect_set(DAY).alias("days")
    )
    existing, has_keys = _read_existing_rows(store, observed.select(*key).distinct())
    # Spark discards the observed metrics of a stage that produces no rows.
    days = observation.get["days"] if has_keys else []
    # Payload columns only break ties between rows with the same load time, which usually share a day.
    return _merge_latest(store, existing, incoming, change_log_path, whole_days=days)


@scratch_scope()
def drop_superseded(store: Store) -> None:
    """Deduplicate to the latest row per key, rewriting only partitions that hold a duplicate key."""
    rows = store.table.read()
    duplicate_keys = (
        rows.groupBy(*store.dataset.key).count().where("count > 1").drop("count")
    )
    existing, _ = _read_existing_rows(store, duplicate_keys)
    _merge_latest(store, existing, rows.limit(0))


def _sum_or_zero(size: Column) -> Column:
    return coalesce(F.sum(size), lit(0))


def _read_existing_rows(store: Store, keys: DataFrame) -> tuple[DataFrame, bool]:
    """Return the stored rows that match ``keys``, and whether ``keys`` is non-empty."""
    keys, n_bytes = materialize_measuring(
        keys, _sum_or_zero(estimate_row_bytes(keys.schema))
    )
    existing = scan_join(
        store.table.read_whole(), keys, store.dataset.key, "left_semi", n_bytes
    )
    return existing, n_bytes > 0


def _merge_latest(
    store: Store,
    existing: DataFrame,
    incoming: DataFrame,
    change_log_path: str | None = None,
    whole_days: Sequence[date] | None = None,
) -> int:
    """Keep the latest row per key across ``existing`` and ``incoming``.

    If ``whole_days`` is set, existing payload columns are read only from those partitions, falling
    back to a full-width read if any key is left unresolved.
    """
    table, key = store.table, store.dataset.key
    if whole_days is None:
        # Scanning the key column is enough to find the partitions that need a full-width read.
        whole_days = days_of(existing)
        existing = existing.where(col(DAY).isin(whole_days))

    is_update = F.size("held_on") > 0
    outcome = when(is_update, "updated").otherwise("inserted")
    changes = _compute_changes(
        existing, incoming, store.dataset, whole_days
    ).withColumn("_outcome", outcome)
    changes, n_unresolved, n_changed_bytes, n_log_bytes = materialize_measuring(
        changes,
        count_if("_is_open"),
        _sum_or_zero(estimate_row_bytes(changes.select(*key).schema)),
        _sum_or_zero(estimate_row_bytes(changes.select(*key, "_outcome").schema)),
    )
    if n_unresolved:
        return _merge_latest(store, existing, incoming, change_log_path)
    if change_log_path:
        entries = changes.select(*key, col("_outcome").alias("outcome"))
        entries.write.mode("append").parquet(change_log_path)

    days = days_of(
        changes.select(explode(array_append("held_on", col(DAY))).alias(DAY))
    )
    updated_keys = changes.where(is_update).select(*key)
    unchanged = scan_join(
        table.read_whole(days), updated_keys, key, "left_anti", n_changed_bytes
    )
    # Small upserts share files with unchanged rows. Large ones fill their own, so shuffle only those.
    upserts = changes.select(*existing.columns)
    is_small = can_broadcast(store.spark, n_changed_bytes)
    rows = unchanged.unionByName(upserts if is_small else table.balanced(upserts))
    table.replace_days(rows, days, regroup=is_small)
    return n_log_bytes
