"""Data retention: permanently mask personal data after one period and delete rows after another."""

from datetime import date
from typing import NamedTuple

from pyspark.sql.functions import bool_and, col, lit, when

from veilhouse.dataset import ADDRESS_HASH, DAY, MASKED_AT_REST, VERSION_HASH
from veilhouse.operators.policy import build_masked_columns
from veilhouse.operators.subjects import address_hash
from veilhouse.operators.versions import version_hash
from veilhouse.store import Store

_MASKED = "masked"


class SweepReport(NamedTuple):
    """The day partitions deleted and masked by a retention sweep."""

    expired: list[date]
    masked: list[date]


def get_masked_days(store: Store) -> list[date]:
    """Return the days that have been masked by a retention sweep."""
    return store.table.marked(_MASKED)


def sweep(
    store: Store, today: date, mask_after: int = 30, drop_after: int = 60
) -> SweepReport:
    """Delete partitions older than ``drop_after`` days and mask those older than ``mask_after``.

    Rows are masked and flagged in the same write, so reruns and restarts never hash a value twice,
    and unmasked rows loaded into an old partition later are picked up by the next sweep.
    Masked rows keep two internal hashes so that erasure and compaction behave as before the sweep.
    Quarantined rows may contain PII in any column, so they are deleted after ``mask_after`` days.
    """
    if not 0 <= mask_after <= drop_after:
        raise ValueError("mask_after must lie between 0 and drop_after")
    store.require_table()
    table, quarantine = store.table, store.quarantine

    def filter_older_than(age_days: int, days: list[date]) -> list[date]:
        return [day for day in days if (today - day).days > age_days]

    is_masked = col(MASKED_AT_REST).eqNullSafe(True)
    old_rows = table.read_flagged(filter_older_than(mask_after, table.days()))
    fully_masked_by_day = dict(old_rows.groupBy(DAY).agg(bool_and(is_masked)).collect())
    expired_days = filter_older_than(drop_after, sorted(fully_masked_by_day))
    retained_old_days = sorted(fully_masked_by_day.keys() - expired_days)
    days_to_mask = [day for day in retained_old_days if not fully_masked_by_day[day]]

    table.clear_days(expired_days)
    if days_to_mask:
        df = table.read_whole(days_to_mask)
        hashes = {VERSION_HASH: version_hash(df, store.dataset)}
        if "email_address" in df.columns:
            hashes[ADDRESS_HASH] = address_hash(col("email_address"))
        mask_exprs = {
            name: when(is_masked, col(name)).otherwise(mask)
            for name, mask in (build_masked_columns(df, store.policy) | hashes).items()
        }
        masked = df.withColumns({**mask_exprs, MASKED_AT_REST: lit(True)})
        table.replace_days(masked, regroup=False)
    table.mark(_MASKED, retained_old_days)
    quarantine.clear_days(filter_older_than(mask_after, quarantine.days()))
    return SweepReport(expired_days, days_to_mask)
