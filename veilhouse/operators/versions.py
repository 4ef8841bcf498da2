"""Record versioning: select the latest version, deduplicate redeliveries and build history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    unix_micros,
    when,
)

from veilhouse.dataset import DAY, LOADED_AT, VERSION_HASH, Dataset
from veilhouse.functions.text import row_digest
from veilhouse.operators.groups import top_n_per_group
from veilhouse.operators.joins import lookup_join, estimate_row_bytes
from veilhouse.operators.normalize import has_key
from veilhouse.operators.timeline import (
    RunningAggregate,
    TimeAxis,
    with_running_aggregates,
)
from veilhouse.sources.scratch import materialize_measuring


def version_order(columns: Sequence[str], dataset: Dataset) -> list[Column]:
    """Return the sort keys for a record's versions: write time, load time, then content.

    A null write time falls back to the load time. The content columns break any remaining ties,
    so the result is deterministic regardless of input row order.
    """
    recency = coalesce(dataset.written_at, LOADED_AT)
    content_columns = [
        name for name in columns if name not in (*dataset.key, LOADED_AT)
    ]
    return [recency, *map(col, (LOADED_AT, *content_columns))]


def keep_latest_versions(
    rows: DataFrame, dataset: Dataset, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest typed row for each key and ``per`` group. Null keys form one group."""
    sort_keys = version_order(
        [name for name in rows.columns if name not in per], dataset
    )
    newest_first = [column.desc_nulls_last() for column in sort_keys]
    return top_n_per_group(rows, [*dataset.key, *per], newest_first, 1, "_rank").drop(
        "_rank"
    )


def get_current_records(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version of each record, excluding rows without a key."""
    return keep_latest_versions(rows.where(has_key(dataset)), dataset)


def get_latest_by_timestamps(
    rows: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return the latest ``columns`` per key by write and load time, reading no other columns.

    ``is_tied`` is true if another version with the same timestamps differs in any of ``columns``.
    """
    timestamps = [unix_micros(ts) for ts in version_order([], dataset)]
    values = struct(*columns).alias("values")
    bounds_df = rows.groupBy(*dataset.key).agg(
        F.max(struct(*timestamps, values))["values"].alias("greatest"),
        F.min(struct(*[-ts for ts in timestamps], values))["values"].alias("least"),
    )
    is_tied = (col("greatest") != col("least")).alias("is_tied")
    return bounds_df.select(*dataset.key, "greatest.*", is_tied)


def select_current_columns(
    rows: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of `get_current_records` without shuffling full rows.

    Full rows are compared only for the few keys whose latest versions tie on timestamps.
    """
    keyed_df = rows.where(has_key(dataset))
    key_columns = list(dataset.key)
    tied_bytes_expr = F.sum(
        when(col("is_tied"), estimate_row_bytes(keyed_df.select(key_columns).schema))
    )
    latest_df, tied_bytes = materialize_measuring(
        get_latest_by_timestamps(keyed_df, dataset, columns), tied_bytes_expr
    )
    resolved_df = latest_df.where(~col("is_tied")).drop("is_tied")
    if not tied_bytes:
        return resolved_df
    tied_df = lookup_join(
        keyed_df,
        latest_df.where("is_tied").select(key_columns),
        key_columns,
        "left_semi",
        tied_bytes,
    )
    return resolved_df.unionByName(
        keep_latest_versions(tied_df, dataset).select(resolved_df.columns)
    )


def version_hash(rows: DataFrame, dataset: Dataset) -> Column:
    """Return a hash of a row's values as delivered, before any masking at rest."""
    digest = row_digest(rows.schema, dataset.columns)
    return coalesce(VERSION_HASH, digest) if VERSION_HASH in rows.columns else digest


def drop_redelivered_rows(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate stored rows by their delivered values, keeping the earliest load."""
    hashed_df = rows.withColumn("_version", version_hash(rows, dataset))
    return top_n_per_group(
        hashed_df, ["_version"], [LOADED_AT, DAY], 1, "_rank"
    ).select(rows.columns)


def build_version_history(
    rows: DataFrame, dataset: Dataset, shown: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version.

    Each row has the version number, the ``shown`` columns, the validity period and the changed
    column names. Only a record's latest row in each load is considered. It starts a new version
    if it differs from the previous load, so reverting to earlier values also creates a version.
    """
    keyed_df = rows.where(has_key(dataset)).select(*dataset.columns, LOADED_AT)
    axis = TimeAxis.of(keyed_df, dataset.key, LOADED_AT)
    # All rows of a non-skewed key fit in one task, so every step can reuse a single shuffle.
    non_skewed_df = keyed_df.where(~axis.is_hot()).repartition(*dataset.key)
    history_df = _build_history_rows(
        non_skewed_df, TimeAxis(dataset.key, LOADED_AT), dataset, shown
    )
    if axis.hot:
        history_df = history_df.unionByName(
            _build_history_rows(keyed_df.where(axis.is_hot()), axis, dataset, shown)
        )
    return history_df


def _build_history_rows(
    keyed_df: DataFrame, axis: TimeAxis, dataset: Dataset, shown: Sequence[str]
) -> DataFrame:
    latest_per_load_df = keep_latest_versions(keyed_df, dataset, per=[LOADED_AT])
    # The max (load time, content) struct over the preceding rows is the previous row.
    previous_row = RunningAggregate(
        F.max, struct(LOADED_AT, *dataset.attributes), inclusive=False
    )
    column_diffs = [
        when(~col(name).eqNullSafe(col("before")[name]), name)
        for name in dataset.attributes
    ]
    changed_columns = when(col("before").isNotNull(), concat_ws(",", *column_diffs))
    versions_df = (
        with_running_aggregates(latest_per_load_df, axis, before=previous_row)
        .select(
            *dataset.key, *shown, LOADED_AT, changed_columns.alias("changed_columns")
        )
        .where(~col("changed_columns").eqNullSafe(""))
    )
    numbered_df = with_running_aggregates(
        versions_df,
        axis,
        version_no=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(
            F.min, col(LOADED_AT), backwards=True, inclusive=False
        ),
    )
    return numbered_df.select(
        *dataset.key,
        col("version_no").cast("int"),
        *shown,
        col(LOADED_AT).alias("valid_from"),
        "valid_to",
        "changed_columns",
    )
