"""Data quality jobs: validate a batch, gate its publication and repair quarantined rows."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    regexp_replace,
    struct,
    when,
)

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import DAY
from veilhouse.functions.text import anchor_pattern, strip
from veilhouse.jobs.ingest import label_for_load
from veilhouse.operators.normalize import to_stored, with_day
from veilhouse.operators.validation import (
    FAILED_RULES,
    is_valid,
    label_failures,
    split_valid,
)
from veilhouse.sources.day_table import DayPartitionedTable, days_of
from veilhouse.sources.scratch import materialize, materialize_measuring
from veilhouse.store import Store

# Quarantine reason for a valid row whose day partition was not published.
DAY_HELD = "day_held"


def validate_batch(store: Store, raw: DataFrame, valid_path: str) -> DataFrame:
    """Validate ``raw`` against all rules, including uniqueness across the whole batch.

    Valid rows are written, still as strings, to a day-partitioned table at ``valid_path``, and
    invalid rows are quarantined. Returns all rows with their ``failed_rules``.
    """
    store.require_outside(valid_path)
    validated = label_failures(with_day(raw), store.rules.following(store.dataset))
    labelled, days = materialize_measuring(validated, collect_set(DAY))
    valid, rejected = split_valid(labelled)
    valid_table = DayPartitionedTable(store.spark, valid_path, valid.schema)
    run_in_parallel(
        store.spark,
        lambda: valid_table.replace_days(valid, days),
        lambda: store.quarantine.replace_days(rejected, days),
    )
    return labelled.drop(DAY)


def publish_if_clean(
    store: Store, raw: DataFrame, max_invalid_ratio: float = 0.25
) -> DataFrame:
    """Overwrite each day with its valid rows unless it exceeds ``max_invalid_ratio``.

    Held days keep their existing data, so a bad delivery cannot overwrite a good one. All incoming
    rows for held days are quarantined, as are invalid rows for published days. Returns the outcome
    and the read, invalid and currently stored row counts for each day in the batch or the table.
    """
    labelled = materialize(label_for_load(store, raw))
    within_threshold = col("rows_invalid") <= max_invalid_ratio * col("rows_read")
    daily_stats = (
        labelled.groupBy(DAY)
        .agg(count("*").alias("rows_read"), count_if(~is_valid()).alias("rows_invalid"))
        .withColumn("outcome", when(within_threshold, "published").otherwise("held"))
    )
    outcomes = dict(daily_stats.select(DAY, "outcome").collect())
    publishable = is_valid() & col(DAY).isin(
        [d for d in outcomes if outcomes[d] == "published"]
    )
    rejected = labelled.where(~publishable).withColumn(
        FAILED_RULES, when(is_valid(), DAY_HELD).otherwise(col(FAILED_RULES))
    )
    run_in_parallel(
        store.spark,
        lambda: store.table.replace_days(
            to_stored(labelled.where(publishable), store.dataset)
        ),
        lambda: store.quarantine.replace_days(rejected, outcomes),
    )

    table_counts = (
        store.table.read().groupBy(DAY).agg(count("*").alias("rows_in_table"))
    )
    count_columns = ("rows_read", "rows_invalid", "rows_in_table")
    report = daily_stats.join(table_counts, DAY, "full").select(
        DAY, "outcome", *count_columns
    )
    return report.fillna({"outcome": "untouched", **dict.fromkeys(count_columns, 0)})


def repair_formatting(raw: DataFrame) -> DataFrame:
    """Fix known upstream formatting errors: whitespace around addresses and dd/MM/yyyy dates."""
    day_first_pattern = anchor_pattern(r" *([0-9]{2})/([0-9]{2})/([0-9]{4}) *")
    return raw.withColumns(
        {
            "email_address": strip(col("email_address")),
            "review_ip_address": strip(col("review_ip_address")),
            "review_date": regexp_replace("review_date", day_first_pattern, "$3-$2-$1"),
        }
    )


def replay_quarantine(
    store: Store,
    output_table: DayPartitionedTable | None = None,
    repair: Callable[[DataFrame], DataFrame] = repair_formatting,
) -> None:
    """Cast the quarantined rows that are valid after ``repair`` and move them to ``output_table``.

    ``output_table`` defaults to the store's table. Rows that still fail validation stay in
    quarantine unchanged, as do rows quarantined only because their day was held. Rerunning after a
    crash loses no data. It creates duplicates, which `compact` removes, only if the quarantine has
    partially changed in the meantime.
    """
    quarantined = store.quarantine.read()
    # Derive the idempotency token from the quarantine files so their rows are appended only once.
    token = hashlib.sha256(
        "\n".join(sorted(quarantined.inputFiles())).encode()
    ).hexdigest()
    retried = label_for_load(
        store,
        repair(quarantined.withColumn("original", struct("*")).drop(FAILED_RULES)),
    )
    is_repaired = is_valid() & (col("original")[FAILED_RULES] != DAY_HELD)
    target = output_table or store.table
    target.append_once(
        to_stored(retried.where(is_repaired), store.dataset), f"replay-{token}"
    )
    store.quarantine.replace_days(
        retried.where(~is_repaired).select("original.*"), days_of(quarantined)
    )
