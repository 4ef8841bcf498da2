"""Backfill historical data in resumable batches."""

from datetime import UTC, date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from veilhouse.dataset import LOADED_AT
from veilhouse.functions.times import utc_day
from veilhouse.jobs.ingest import load_batch
from veilhouse.operators.normalize import with_day
from veilhouse.sources.day_table import days_of
from veilhouse.store import Store

_BACKFILLED_MARKER = "backfilled"


def get_pending_days(store: Store, raw: DataFrame) -> list[date]:
    """Return the days in ``raw`` that have not been backfilled yet, oldest first."""
    completed_days = set(store.table.marked(_BACKFILLED_MARKER))
    return [day for day in days_of(with_day(raw)) if day not in completed_days]


def backfill(
    store: Store, raw: DataFrame, days_per_step: int = 30, max_days: int | None = None
) -> list[date]:
    """Load and return the pending days in ``raw``, oldest first and up to ``max_days`` if set.

    A day is marked complete only after its files are committed, so a restart skips completed days
    and overwrites any partial output from an interrupted batch.
    """
    days = get_pending_days(store, raw)[:max_days]
    for batch in batched(days, days_per_step):
        # The range predicate is pushed down to the scan, so each batch skips other days' files.
        in_range = col(LOADED_AT).between(
            datetime.combine(batch[0], time.min, UTC),
            datetime.combine(batch[-1], time.max, UTC),
        )
        load_batch(store, raw.where(in_range & utc_day(LOADED_AT).isin(*batch)))
        store.table.mark(_BACKFILLED_MARKER, batch)
    return days


def read_completed_rows(store: Store) -> DataFrame:
    """Read the completed day partitions, which are safe to query during a backfill."""
    return store.table.read(store.table.marked(_BACKFILLED_MARKER))
