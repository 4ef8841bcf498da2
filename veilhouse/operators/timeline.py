"""Per-key time series operations that handle skew by splitting hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    when,
)

from veilhouse.functions.times import to_micros, time_bucket
from veilhouse.operators.joins import HotKeys, find_hot_keys, join_summary, salted_join
from veilhouse.sources.scratch import materialize_measuring

_TIME_BUCKET_COLUMN = "_slot"
_TIME_BUCKET_SECONDS = 600


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the preceding rows of a key.

    ``backwards`` uses the following rows instead; ``inclusive`` includes the current row.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    backwards: bool = False
    inclusive: bool = True

    def over(self, keys: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            desc(order_col) if self.backwards else order_col
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def _time_bucket_start(time_col: str) -> Column:
    return unix_seconds(time_col) - pmod(unix_seconds(time_col), _TIME_BUCKET_SECONDS)


@dataclass(frozen=True)
class TimeAxis:
    """The partition ``keys``, timestamp column ``at`` and skew information of a time series.

    Each ``hot`` key is split into ten-minute buckets. Buckets that are still too large
    (``crowded``) are split into one-second buckets, which hold at most a million distinct
    timestamps.
    """

    keys: Sequence[str]
    at: str
    hot: HotKeys | None = None
    crowded: HotKeys | None = None

    @classmethod
    def of(
        cls,
        scan: DataFrame,
        keys: Sequence[str],
        time_col: str,
        n_rows: int | None = None,
    ) -> "TimeAxis":
        """Build the axis for ``scan``, sampling it with `find_hot_keys` to detect skew."""
        hot_keys = find_hot_keys(scan, keys, n_rows)
        if not hot_keys:
            return cls(keys, time_col)
        bucketed = scan.where(hot_keys.contain_row()).withColumn(
            _TIME_BUCKET_COLUMN, _time_bucket_start(time_col)
        )
        return cls(
            keys,
            time_col,
            hot_keys,
            find_hot_keys(bucketed, [*keys, _TIME_BUCKET_COLUMN]),
        )

    def is_hot(self) -> Column:
        return self.hot.contain_row() if self.hot else lit(False)

    def with_slot(self, rows: DataFrame) -> DataFrame:
        """Add the start of each row's time bucket in epoch seconds, or null if its key is not hot."""
        bucketed = rows.withColumn(
            _TIME_BUCKET_COLUMN, when(self.is_hot(), _time_bucket_start(self.at))
        )
        if not self.crowded:
            return bucketed
        epoch_second = when(
            self.is_hot() & self.crowded.contain_row(), unix_seconds(self.at)
        )
        return bucketed.withColumn(
            _TIME_BUCKET_COLUMN, epoch_second.otherwise(col(_TIME_BUCKET_COLUMN))
        )


def with_running_aggregates(
    rows: DataFrame, axis: TimeAxis, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates. Rows must be unique on the non-null keys and timestamp of ``axis``.

    Each time bucket of a hot key is aggregated separately. One summary row per bucket then supplies
    the carry-over from all preceding buckets.
    """
    keys, time_col = axis.keys, axis.at
    if not axis.hot:
        return rows.withColumns(
            {name: agg.over(keys, time_col) for name, agg in aggs.items()}
        )

    bucket_keys = [*keys, _TIME_BUCKET_COLUMN]
    bucketed = axis.with_slot(rows)
    bucket_aggs = []
    partial_exprs = {}
    carry_exprs = {}
    merge_exprs = {}
    for name, agg in aggs.items():
        carry_col = f"_carried_{name}"
        bucket_aggs.append(agg.aggregate(agg.value).alias(carry_col))
        partial_exprs[name] = agg.over(bucket_keys, time_col)
        carry_exprs[carry_col] = agg._replace(
            value=col(carry_col), inclusive=False
        ).over(keys, _TIME_BUCKET_COLUMN)
        merge_exprs[name] = _MERGE_FUNCTIONS[agg.aggregate](col(name), col(carry_col))
    carryovers = (
        bucketed.where(axis.is_hot())
        .groupBy(*bucket_keys)
        .agg(*bucket_aggs)
        .withColumns(carry_exprs)
    )
    joined = bucketed.withColumns(partial_exprs).join(carryovers, bucket_keys, "left")
    return joined.withColumns(merge_exprs).drop(_TIME_BUCKET_COLUMN, *carry_exprs)


def aggregate_as_of(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggs: RunningAggregate,
) -> DataFrame:
    """For each row of ``points``, aggregate its key's events up to, or from, its timestamp.

    Points and events are merged into one timeline with a row per key and timestamp, so cost scales
    with the sum of their sizes rather than the product. An aggregate over no events is null.
    """
    timeline_keys = [*keys, time_col]
    event_values = events.select(
        *timeline_keys, *[agg.value.alias(name) for name, agg in aggs.items()]
    )
    query_points = points.select(*timeline_keys, lit(True).alias("_asked"))
    timestamp_aggs = [
        agg.aggregate(col(name)).alias(name) for name, agg in aggs.items()
    ]
    merged = (
        event_values.unionByName(query_points, allowMissingColumns=True)
        .groupBy(*timeline_keys)
        .agg(count("_asked").alias("_points"), *timestamp_aggs)
    )
    timeline, n_timestamps, max_points = materialize_measuring(
        merged, count("*"), F.max("_points")
    )
    running_aggs = {name: agg._replace(value=col(name)) for name, agg in aggs.items()}
    aggregated = with_running_aggregates(
        timeline, TimeAxis.of(timeline, keys, time_col, n_timestamps), **running_aggs
    )
    as_of_values = aggregated.where(col("_points") > 0).drop("_points")
    return salted_join(points, as_of_values, timeline_keys, "left", max_points)


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    min_rows: int = 1,
) -> DataFrame:
    """Add ``run_start`` and ``run_end``, the bounds of the session that each row belongs to.

    Each row spans ``start_col`` to ``end_col``, and inactivity longer than ``gap`` ends a key's
    session. Sessions with fewer than ``min_rows`` rows are dropped. Rows that start in the same
    ``gap``-sized time bucket always share a session, so only one summary row per bucket is sorted,
    however many rows a key has.
    """
    bucketed = rows.withColumn(_TIME_BUCKET_COLUMN, time_bucket(start_col, gap))
    buckets = bucketed.groupBy(*keys, _TIME_BUCKET_COLUMN).agg(
        F.min(start_col).alias("first"),
        F.max(end_col).alias("last"),
        count("*").alias("_size"),
    )
    prev_max_end = RunningAggregate(F.max, col("last"), inclusive=False).over(
        keys, _TIME_BUCKET_COLUMN
    )
    is_same_session = unix_micros("first") - unix_micros(prev_max_end) <= to_micros(gap)
    session_window = Window.partitionBy(*keys, "run_start")
    sessions = (
        buckets.withColumn(
            "opening", when(is_same_session, None).otherwise(col("first"))
        )
        .withColumn(
            "run_start",
            RunningAggregate(F.max, col("opening")).over(keys, _TIME_BUCKET_COLUMN),
        )
        .withColumn("run_end", F.max("last").over(session_window))
        .withColumn("run_rows", F.sum("_size").over(session_window))
        .where(col("run_rows") >= min_rows)
        .select(*keys, _TIME_BUCKET_COLUMN, "_size", "run_start", "run_end")
    )
    return join_summary(bucketed, sessions, [*keys, _TIME_BUCKET_COLUMN], "_size").drop(
        _TIME_BUCKET_COLUMN, "_size"
    )
