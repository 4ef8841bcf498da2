"""Data profiling reports and comparisons of incoming batches with stored data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from veilhouse.dataset import DAY, Dataset
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.text import row_digest
from veilhouse.operators.normalize import to_stored, with_day
from veilhouse.sources.day_table import days_of

_BASELINE_DAYS = 7


def _count_values(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per ``col_name`` and ``value`` (cast to string) in a single pass."""
    unpivoted = explode_rows(
        {"col_name": c, "value": col(c).cast("string")} for c in columns
    )
    return (
        df.select(*per, unpivoted)
        .groupBy(*per, "col_name", "value")
        .agg(count("*").alias("n"))
    )


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, blanks, cardinality and lengths per load day and column, exposing no values."""
    value, n = col("value"), col("n")
    length = F.length(value)
    counts_df = _count_values(with_day(raw_df), columns, per=[DAY])
    return counts_df.groupBy(DAY, "col_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(when(trim(value) == "", n).otherwise(0)).alias("n_blank"),
        count(value).alias("n_distinct"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        (F.sum(length * n) / F.sum(when(value.isNotNull(), n))).alias("avg_length"),
    )


def find_attribute_conflicts(df: DataFrame, id_columns: Mapping[str, str]) -> DataFrame:
    """Find ids with multiple values for an attribute that should be functionally dependent on them.

    ``id_columns`` maps each attribute column to its id column. ``n_minority`` counts the rows that
    differ from the id's most frequent value.
    """
    unpivoted = explode_rows(
        {"col_name": column, "owner_id": col(id_col), "value": col(column)}
        for column, id_col in id_columns.items()
    )
    counts_df = (
        df.select(unpivoted).dropna().groupBy("col_name", "owner_id", "value").count()
    )
    per_id_df = counts_df.groupBy("col_name", "owner_id").agg(
        count("*").alias("n_values"),
        F.sum("count").alias("n_rows"),
        (F.sum("count") - F.max("count")).alias("n_minority"),
    )
    return per_id_df.where(col("n_values") > 1)


def compute_volume_alerts(stored_df: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each day's row count with the preceding week's median, including missing days."""
    daily_counts_df = stored_df.groupBy(DAY).count()
    # The whole calendar fits in one row, since it does not grow with the number of records.
    calendar_df = daily_counts_df.agg(
        sequence(F.min(DAY), F.max(DAY)).alias("days"),
        map_from_entries(collect_list(struct(DAY, "count"))).alias("loaded"),
    ).withColumn(
        "volumes", transform("days", lambda d: coalesce(col("loaded")[d], lit(0)))
    )
    position = col("position")
    prior_week_counts = F.slice(
        "volumes", position - _BASELINE_DAYS + 1, _BASELINE_DAYS
    )
    median = sort_array(prior_week_counts)[_BASELINE_DAYS // 2]
    volumes_df = calendar_df.select(
        "volumes", posexplode("days").alias("position", DAY)
    ).select(
        DAY,
        col("volumes")[position].alias("n_rows"),
        when(position >= _BASELINE_DAYS, median).alias("baseline"),
    )
    n_rows = col("n_rows")
    baseline = col("baseline")
    alert = (
        when(n_rows == 0, "missing")
        .when(n_rows > factor * baseline, "high")
        .when(factor * n_rows < baseline, "low")
        .otherwise("ok")
    )
    return volumes_df.withColumn("alert", alert)


def compute_distribution_drift(
    raw_df: DataFrame, stored_df: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance from the stored distribution, per new day and column.

    The distance is the sum of the positive differences between a value's share of the day and its
    stored share, so values absent from the day need no row. The sum uses exact integer arithmetic.
    """
    n_stored = stored_df.count()
    batch_df = to_stored(raw_df, dataset)
    new_counts_df = _count_values(batch_df, columns, per=[DAY])
    old_counts_df = _count_values(stored_df, columns).toDF(
        "old_col_name", "old_value", "old_n"
    )
    join_condition = (
        new_counts_df.col_name == old_counts_df.old_col_name
    ) & new_counts_df.value.eqNullSafe(old_counts_df.old_value)
    # Safe to broadcast: there is only one row per calendar day.
    daily_counts_df = broadcast(batch_df.groupBy(DAY).agg(count("*").alias("n_rows")))

    decimal_type = "decimal(18, 0)"
    n = col("n").cast(decimal_type)
    n_rows = col("n_rows").cast(decimal_type)
    excess = greatest(n * n_stored - coalesce("old_n", lit(0)) * n_rows, lit(0))
    distance = try_divide(
        F.sum(excess).cast("double"), (n_rows * n_stored).cast("double")
    )
    joined_df = new_counts_df.join(old_counts_df, join_condition, "left").join(
        daily_counts_df, DAY
    )
    return joined_df.groupBy(DAY, "col_name", "n_rows").agg(distance.alias("distance"))


def compute_reload_diff(
    raw_df: DataFrame, stored_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Classify each key as lost, added, changed or same if ``raw_df`` overwrote its stored days."""
    batch_df = to_stored(raw_df, dataset)
    overlapping_days = days_of(stored_df.where(col(DAY).isin(days_of(batch_df))))
    combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    variants_df = (
        combined_df.where(col(DAY).isin(overlapping_days))
        .groupBy(DAY, *dataset.key, row_digest(combined_df.schema, dataset.attributes))
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    change_type = (
        when(F.sum("new") == 0, "lost")
        .when(F.sum("old") == 0, "added")
        .when(bool_and(least("old", "new") > 0), "same")
        .otherwise("changed")
    )
    return variants_df.groupBy(DAY, *dataset.key).agg(
        change_type.alias("effect"),
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
    )
