"""Data quality reports on type casts, validation rules and key constraints."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from veilhouse.dataset import DAY, LOADED_AT, Dataset
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.parsing import parse_as
from veilhouse.functions.text import row_digest, shape_of
from veilhouse.functions.times import utc_day
from veilhouse.operators.normalize import has_key, with_day
from veilhouse.operators.rules import Rule, RuleError, RuleSet
from veilhouse.operators.validation import flag_failures, is_valid, label_failures
from veilhouse.sources.config_tables import collect_config_rows

log = logging.getLogger(__name__)


def reconcile_row_counts(
    raw_df: DataFrame, dataset: Dataset, rules: RuleSet
) -> DataFrame:
    """Reconcile daily row counts: every row read is either rejected, superseded or stored."""
    labelled_df = label_failures(
        with_day(raw_df), rules.allowing_versions(), unique_within=[DAY]
    )
    stored_key = when(is_valid(), struct(*dataset.key)).alias("stored_as")
    per_key_df = labelled_df.groupBy(DAY, stored_key).agg(count("*").alias("n"))
    is_rejected = col("stored_as").isNull()
    return per_key_df.groupBy(DAY).agg(
        F.sum("n").alias("rows_read"),
        # Casting turns unparseable values into null and never drops rows.
        F.sum("n").alias("rows_typed"),
        F.sum(when(is_rejected, col("n")).otherwise(0)).alias("rows_rejected"),
        F.sum(when(is_rejected, 0).otherwise(col("n") - 1)).alias("rows_superseded"),
        count("stored_as").alias("rows_stored"),
    )


def find_lossy_casts(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Find string patterns that casting nulls or truncates, with row counts and date ranges."""
    cast_results = []
    for field in dataset.fields:
        if isinstance(field.type, StringType):
            continue
        raw_value = col(field.name)
        loss_type = when(raw_value.isNull(), None).when(
            parse_as(raw_value, field.type).isNull(), "nulled"
        )
        if isinstance(field.type, IntegerType):
            loss_type = loss_type.when(raw_value.rlike(r"\.[0-9]*[1-9]"), "truncated")
        cast_results.append(
            {"col_name": field.name, "loss": loss_type, "text": raw_value}
        )
    lossy_df = (
        with_day(raw_df)
        .select(DAY, explode_rows(cast_results))
        .where(col("loss").isNotNull())
    )
    return lossy_df.groupBy(
        "col_name", "loss", shape_of(col("text")).alias("shape")
    ).agg(
        count("*").alias("n_rows"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )


def count_failures_per_rule(raw_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per load day."""
    flagged_df, flags = flag_failures(with_day(raw_df), rules, unique_within=[DAY])
    has_single_failure = sum(col(flag).cast("int") for flag in flags) == 1
    daily_df = flagged_df.groupBy(DAY).agg(
        count("*").alias("rows_checked"),
        *[count_if(flag).alias(flag) for flag in flags],
        *[
            count_if(col(flag) & has_single_failure).alias(f"{flag}_alone")
            for flag in flags
        ],
    )
    unpivoted = explode_rows(
        {"rule_name": rule.name, "failed": col(flag), "alone": col(f"{flag}_alone")}
        for flag, rule in zip(flags, rules.rules)
    )
    return daily_df.select(DAY, "rows_checked", unpivoted).select(
        DAY,
        "rule_name",
        "rows_checked",
        col("failed").alias("rows_failed"),
        col("alone").alias("rows_failed_alone"),
        (col("failed") / col("rows_checked")).alias("fail_share"),
    )


def dry_run_rules(
    raw_df: DataFrame, rules_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count the rows each rule in ``rules_df`` would reject. Invalid rules get a null count.

    Regardless of the number of rules, all row-level rules are evaluated in one pass, and all
    uniqueness rules in one aggregation over their values.
    """
    raw_schema = StructType([dataset.raw_schema[name] for name in dataset.columns])
    failure_conditions, unique_columns = {}, {}
    definitions_df = rules_df.select("rule_id", "rule_name", "col_name", "rule_arg")
    for rule_id, rule_type, column, argument in collect_config_rows(definitions_df):
        try:
            rule = Rule.from_text(str(rule_id), rule_type, column, argument)
            failure_conditions[rule_id] = rule.broken(raw_schema, utc_day(LOADED_AT))
        except RuleError as error:
            log.warning("skipping %s", error)
        else:
            if rule.forbids_repeats:
                unique_columns[rule_id] = column

    counts_df = rules_df.select("rule_id", lit(None).cast("long").alias("n"))
    if failure_conditions:
        totals = [
            struct(lit(rule_id), count_if(condition))
            for rule_id, condition in failure_conditions.items()
        ]
        counts_df = counts_df.union(
            raw_df.agg(array(*totals).alias("totals")).select(inline("totals"))
        )
    if unique_columns:
        unpivoted = explode_rows(
            {"rule_id": i, "value": col(name)} for i, name in unique_columns.items()
        )
        value_counts_df = (
            raw_df.select(unpivoted).dropna().groupBy("rule_id", "value").count()
        )
        counts_df = counts_df.union(
            value_counts_df.where(col("count") > 1).drop("value")
        )
    failures_df = counts_df.groupBy("rule_id").agg(F.sum("n").alias("rows_failed"))
    return rules_df.select("rule_id", "rule_set").join(failures_df, "rule_id")


def find_key_violations(stored_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Find keys that are null or duplicated within a day, as identical ``copies`` or a ``conflict``."""
    row_hash = row_digest(stored_df.schema, dataset.attributes)
    per_key_df = stored_df.groupBy(*dataset.key, DAY).agg(
        count("*").alias("n_rows"), count_distinct(row_hash).alias("n_variants")
    )
    violation = (
        when(~has_key(dataset), "null_key")
        .when(col("n_variants") > 1, "conflict")
        .when(col("n_rows") > 1, "copies")
    )
    classified_df = per_key_df.select(
        *dataset.key, DAY, violation.alias("problem"), "n_rows", "n_variants"
    )
    return classified_df.where(col("problem").isNotNull())
