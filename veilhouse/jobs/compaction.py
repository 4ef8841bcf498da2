"""Compact the table by deduplicating records that were redelivered unchanged."""

from veilhouse.operators.versions import drop_redelivered_rows
from veilhouse.sources.day_table import WriteResult
from veilhouse.store import Store


def compact(store: Store) -> WriteResult:
    """Deduplicate the table, keeping the first load of each record and every changed version.

    The rewrite also merges small files left by appends. Empty day partitions are removed.
    """
    store.require_table()
    table = store.table
    return table.replace_days(
        drop_redelivered_rows(table.read_whole(), store.dataset), table.days()
    )
