"""Streaming jobs for incoming reviews. Each takes a stream of raw rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, window

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import LOADED_AT, Dataset
from veilhouse.functions.text import row_digest
from veilhouse.jobs.ingest import label_for_load
from veilhouse.jobs.upsert import drop_superseded
from veilhouse.operators.groups import top_n_per_group
from veilhouse.operators.normalize import apply_types, to_stored
from veilhouse.operators.policy import Policy, mask_for_role
from veilhouse.operators.rules import RuleSet
from veilhouse.operators.subjects import ErasureList
from veilhouse.operators.validation import is_valid, label_failures, split_valid
from veilhouse.operators.versions import get_current_records
from veilhouse.sources.deliveries import DeliveryStream
from veilhouse.sources.parquet import append_once, read_or_empty
from veilhouse.sources.scratch import cached
from veilhouse.store import Store
from veilhouse.streaming.runner import StreamJob, parse_batch_id, for_each_batch


def append_valid(source: DataFrame | DeliveryStream, store: Store) -> StreamJob:
    """Cast valid rows and append them to the table; send invalid rows to the quarantine.

    The table stays plain Parquet, so lookups, erasure and retention work on it as usual.
    """
    deliveries = (
        source if isinstance(source, DeliveryStream) else DeliveryStream(source)
    )

    def load_batch(batch_df: DataFrame, token: str) -> None:
        with cached(label_for_load(store, deliveries.to_raw(batch_df))) as labelled_df:
            valid_df, rejected_df = split_valid(labelled_df)
            run_in_parallel(
                store.spark,
                lambda: store.table.append_once(
                    to_stored(valid_df, store.dataset), token
                ),
                lambda: store.quarantine.append_once(rejected_df, token),
            )

    return for_each_batch(deliveries.stream, load_batch, store.table.read)


def upsert_latest(
    raw_df: DataFrame, store: Store, settle_every: int = 1440
) -> StreamJob:
    """Upsert incoming rows by key. The job's output is the latest record for each key.

    Updates span all day partitions, so merging on write would rewrite the table for every batch.
    This uses merge-on-read instead: each batch appends its latest records, and reads select the
    current version. Compaction removes superseded records every ``settle_every`` batches, which
    defaults to once a day at the default trigger interval.
    """

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        store.table.append_once(get_current_records(batch_df, store.dataset), token)
        if (parse_batch_id(token) + 1) % settle_every == 0:
            drop_superseded(store)

    def read_current_records() -> DataFrame:
        return get_current_records(store.table.read(), store.dataset)

    return for_each_batch(
        to_stored(raw_df, store.dataset), upsert_batch, read_current_records
    )


def _deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key`` to avoid shuffling every duplicate of a hot key."""

    def deduplicate(batches):
        for batch in batches:
            yield batch.filter(~batch.column(key).to_pandas().duplicated().to_numpy())

    return df.mapInArrow(deduplicate, df.schema)


def append_deduplicated(raw_df: DataFrame, dataset: Dataset, path: str) -> StreamJob:
    """Append the first occurrence of each distinct record to the Parquet folder ``path``.

    Duplicates can arrive at any time, so state is never evicted; it stores 32 bytes per record.
    """
    hashed_df = raw_df.select(
        *dataset.columns, row_digest(raw_df.schema, dataset.columns).alias("digest")
    )
    deduplicated_df = (
        _deduplicate_within_arrow_batches(hashed_df, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", path)
    spark = raw_df.sparkSession
    return StreamJob(
        spark, writer, partial(read_or_empty, spark, path, deduplicated_df.schema)
    )


def append_masked(
    raw_df: DataFrame,
    read_erasures: Callable[[], DataFrame],
    dataset: Dataset,
    policy: Policy,
    role: str,
    path: str,
) -> StreamJob:
    """Append rows to ``path``, typed and masked for ``role``, excluding erased data subjects.

    ``read_erasures`` is called for every batch, so a new request takes effect without a restart.
    """
    policy.require(role)

    def write_masked_batch(batch_df: DataFrame, token: str) -> None:
        retained_df = apply_types(
            ErasureList(read_erasures()).remove_from(batch_df), dataset
        )
        append_once(mask_for_role(retained_df, policy, role), path, token)

    read_output = partial(
        read_or_empty, raw_df.sparkSession, path, dataset.staged_schema
    )
    return for_each_batch(raw_df, write_masked_batch, read_output)


def monitor_quality(
    raw_df: DataFrame,
    rules: RuleSet,
    path: str,
    window_duration: str = "6 hours",
    slide_duration: str = "3 hours",
    max_invalid_ratio: float = 0.25,
) -> StreamJob:
    """Count total and invalid rows in sliding windows over load time.

    ``alert`` is set as soon as the invalid ratio exceeds ``max_invalid_ratio``, even if the window
    is still open. Each batch appends metrics for the windows it updated to ``path``, and the job's
    output is the latest metrics for each window. The state is one row per window.
    """
    labelled_df = label_failures(raw_df, rules.allowing_versions())
    metrics_df = (
        labelled_df.groupBy(window(LOADED_AT, window_duration, slide_duration))
        .agg(count("*").alias("n_rows"), count_if(~is_valid()).alias("n_invalid"))
        .select(col("window.start").alias("window_start"), "n_rows", "n_invalid")
        .withColumn("alert", col("n_invalid") > max_invalid_ratio * col("n_rows"))
    )

    def read_latest_metrics() -> DataFrame:
        updates_df = read_or_empty(raw_df.sparkSession, path, metrics_df.schema)
        # A window's row count only increases, so its latest update has the highest count.
        latest_df = top_n_per_group(
            updates_df, ["window_start"], [desc("n_rows")], 1, "rank"
        )
        return latest_df.drop("rank")

    def write_metrics(updates_df: DataFrame, _token: str) -> None:
        # A replayed batch must be recomputed to commit its state. Duplicate metrics are harmless.
        updates_df.write.mode("append").parquet(path)

    return for_each_batch(
        metrics_df, write_metrics, read_latest_metrics, output_mode="update"
    )
