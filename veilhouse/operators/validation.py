"""Validate DataFrames against a data quality rule set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, when

from veilhouse.dataset import LOADED_AT
from veilhouse.functions.times import utc_day
from veilhouse.operators.joins import join_summary
from veilhouse.operators.rules import RuleSet

FAILED_RULES = "failed_rules"


def flag_failures(
    df: DataFrame,
    rule_set: RuleSet,
    today: Column | None = None,
    unique_within: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Add a boolean failure flag per rule; return the DataFrame and the flag names in rule order.

    ``today`` defaults to each row's UTC load date. Uniqueness is checked within groups defined by
    ``unique_within``. An invalid rule raises `RuleError` before any data is read.
    """
    today = utc_day(LOADED_AT) if today is None else today
    flags = {f"_fails_{index}": rule for index, rule in enumerate(rule_set.rules)}
    flagged = df.withColumns(
        {f: rule.broken(df.schema, today) for f, rule in flags.items()}
    )
    for flag, rule in flags.items():
        if rule.forbids_repeats:
            # Aggregate and join back instead of using a window, so that hot keys can be salted.
            keys = [*rule.columns, *unique_within]
            counts = df.groupBy(*keys).agg(count("*").alias("_copies"))
            flagged = (
                join_summary(
                    flagged, counts.where(col("_copies") > 1), keys, "_copies", "left"
                )
                .withColumn(flag, col(flag) | col("_copies").isNotNull())
                .drop("_copies")
            )
    return flagged, list(flags)


def label_failures(
    df: DataFrame,
    rule_set: RuleSet,
    today: Column | None = None,
    unique_within: Sequence[str] = (),
) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the rules a row fails, empty if none."""
    flagged, flags = flag_failures(df, rule_set, today, unique_within)
    failed_names = [
        when(col(flag), rule.name) for flag, rule in zip(flags, rule_set.rules)
    ]
    return flagged.select(
        *df.columns, concat_ws(",", *failed_names).alias(FAILED_RULES)
    )


def is_valid() -> Column:
    """Return whether a row from `label_failures` passes all rules."""
    return col(FAILED_RULES) == ""


def split_valid(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames. Only the latter keeps ``failed_rules``."""
    return labelled.where(is_valid()).drop(FAILED_RULES), labelled.where(~is_valid())


def keep_valid(
    df: DataFrame, rule_set: RuleSet, today: Column | None = None
) -> DataFrame:
    """Return the rows that pass all rules."""
    return split_valid(label_failures(df, rule_set, today))[0]
