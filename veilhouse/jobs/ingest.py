"""Daily ingestion: validate, cast, deduplicate, write day partitions and export for a role."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import DAY
from veilhouse.operators.normalize import apply_types, with_day
from veilhouse.operators.policy import mask_for_role
from veilhouse.operators.validation import FAILED_RULES, is_valid, label_failures
from veilhouse.operators.versions import keep_latest_versions
from veilhouse.sources.deliveries import is_single_load, read_deliveries
from veilhouse.sources.exports import (
    require_replaceable,
    write_csv_file,
    write_csv_parts,
)
from veilhouse.sources.scratch import cached
from veilhouse.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for each stage of a load, and the day partitions it overwrote.

    ``rows_read`` and ``rows_typed`` may double-count rows recomputed after an executor is lost.
    """

    rows_read: int
    rows_typed: int
    rows_rejected: int
    rows_stored: int
    days: list[date]


def label_for_load(store: Store, raw: DataFrame) -> DataFrame:
    """Add the day and failed-rules columns to ``raw``. Duplicate keys are allowed here."""
    rules = store.rules.following(store.dataset).allowing_versions()
    return label_failures(with_day(raw), rules, unique_within=[DAY])


def load_batch(store: Store, raw: DataFrame, deduplicate: bool = True) -> LoadReport:
    """Overwrite the day partitions for which ``raw`` has valid rows, and quarantine invalid rows.

    With ``deduplicate``, only the latest version of each key is kept per day. The load is
    idempotent. The input is parsed and validated once, and rows are counted during the write.
    """
    # For a single day, the deduplication shuffle already produces well-sized tasks.
    repartition = not (deduplicate and is_single_load(raw))
    # Without rules there is nothing to quarantine, so the input has one consumer and needs no cache.
    cache_context = cached if store.rules.rules else nullcontext
    with cache_context(label_for_load(store, raw)) as labelled:
        return _write_labelled_rows(store, labelled, deduplicate, repartition)


def _write_labelled_rows(
    store: Store, labelled: DataFrame, deduplicate: bool, repartition: bool
) -> LoadReport:
    dataset = replace(store.dataset, key=store.rules.primary_key or store.dataset.key)
    read_metrics = Observation()
    typed_metrics = Observation()
    row_count = count("*").alias("rows")
    typed = apply_types(labelled.observe(read_metrics, row_count), dataset)
    batch = typed.observe(typed_metrics, row_count).where(is_valid()).drop(FAILED_RULES)
    if deduplicate:
        batch = keep_latest_versions(batch, dataset, per=[DAY])

    store.table.check(batch.schema)
    store.quarantine.check(labelled.schema)
    if labelled.is_cached:
        # Populate the cache first, or both writers would read and validate the input.
        labelled.select().write.format("noop").mode("append").save()
    stored, rejected = run_in_parallel(
        store.spark,
        lambda: store.table.replace_days(batch, regroup=repartition),
        lambda: store.quarantine.replace_days(labelled.where(~is_valid())),
    )
    store.quarantine.clear_days(set(stored.days) - set(rejected.days))

    # Spark drops observed metrics for a stage with no output; in that case all rows were rejected.
    rows_read, rows_typed = (
        obs.get["rows"] if stored.rows else rejected.rows
        for obs in (read_metrics, typed_metrics)
    )
    log.info("read %d rows", rows_read)
    log.info("typed %d rows", rows_typed)
    log.info(
        "rejected %d rows, stored %d on %d days",
        rejected.rows,
        stored.rows,
        len(stored.days),
    )
    return LoadReport(rows_read, rows_typed, rejected.rows, stored.rows, stored.days)


def batch_export_path(export_dir: str, role: str) -> str:
    """Return the path where `ingest` exports the batch masked for ``role``."""
    return f"{export_dir}/{role}_final_output.csv"


def ingest(
    store: Store,
    source: str | DataFrame,
    export_dir: str,
    role: str = "analytics",
    deduplicate: bool = True,
    single_file: bool = True,
) -> LoadReport:
    """Load ``source``, a path to CSV files or a DataFrame of raw rows, and export the batch.

    The export contains the rows stored by this load, masked for ``role``. Set ``single_file=False``
    to write part files in parallel. Unknown roles, rules or columns and unsafe export paths are
    rejected before anything is written.
    """
    store.policy.require(role)
    export_path = batch_export_path(export_dir, role)
    store.require_outside(export_path)
    require_replaceable(store.spark, export_path)
    if isinstance(source, str):
        source = read_deliveries(store.spark, source, store.dataset)

    report = load_batch(store, source, deduplicate)
    batch = store.table.read(report.days).drop(DAY)
    write_csv = write_csv_file if single_file else write_csv_parts
    write_csv(mask_for_role(batch, store.policy, role), export_path)
    return report
