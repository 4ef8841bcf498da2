"""Process data subject erasure requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import DAY
from veilhouse.operators.subjects import (
    ErasureList,
    build_erasure_lookups,
    count_rows_per_erasure,
    count_rows_per_lookup,
)
from veilhouse.sources import files, parquet
from veilhouse.sources.day_table import DayPartitionedTable, days_of
from veilhouse.sources.scratch import materialize, materialize_measuring, scratch_scope
from veilhouse.store import Store


def _exclude_existing_receipts(receipts: DataFrame, *paths: str) -> DataFrame:
    spark = receipts.sparkSession
    for path in paths:
        if files.exists(spark, path):
            existing = spark.read.schema(receipts.schema).parquet(path)
            receipts = receipts.join(existing, "erasure_id", "left_anti")
    return receipts


@scratch_scope()
def erase(store: Store, erasures: DataFrame, receipts_path: str) -> list[date]:
    """Delete all rows for the data subjects in ``erasures`` from the table and its quarantine.

    Rewrites only the affected partitions and returns the days rewritten in the table. Each request
    gets exactly one receipt, with its ``erasure_id`` and the number of table rows it matched
    (``n_rows``). Receipts are staged before the rewrite and published after it, so they remain
    accurate across reruns. A request may span several rows with the same account to list multiple
    email addresses.
    """
    store.require_table()
    store.require_outside(receipts_path)
    spark = store.spark
    table = store.table
    quarantine = store.quarantine
    staging_path = f"{receipts_path}/_pending/receipts"
    lookups = build_erasure_lookups(erasures, hashes_too=True).distinct()
    lookups, erasure_list = run_in_parallel(
        spark,
        lambda: materialize(lookups),
        lambda: ErasureList(erasures, hashes_too=True),
    )

    def rewrite_partitions(
        target: DayPartitionedTable, df: DataFrame, affected_days: list[date]
    ) -> None:
        if affected_days:
            remaining = erasure_list.remove_from(df.where(col(DAY).isin(affected_days)))
            target.replace_days(
                remaining, affected_days, regroup=not erasure_list.is_short
            )

    stored = table.read_whole()
    match_counts, days = materialize_measuring(
        count_rows_per_lookup(stored, lookups), collect_set(DAY)
    )
    receipts = count_rows_per_erasure(erasures, lookups, match_counts)
    _exclude_existing_receipts(receipts, receipts_path, staging_path).write.mode(
        "append"
    ).parquet(staging_path)

    rewrite_partitions(table, stored, days)
    if quarantine.exists():
        rejected = quarantine.read()
        rewrite_partitions(
            quarantine, rejected, days_of(count_rows_per_lookup(rejected, lookups))
        )
    parquet.publish(spark, staging_path, receipts_path)
    return sorted(days)
