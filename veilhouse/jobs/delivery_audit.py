"""Audit archived deliveries (``file_id``, ``csv_text``) before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from veilhouse.dataset import Dataset
from veilhouse.functions.text import EMAIL_PATTERN, IPV4_PATTERN, matches
from veilhouse.operators.joins import salted_join
from veilhouse.operators.policy import Policy
from veilhouse.sources.csv_text import (
    split_fields,
    split_records,
    parse_values_by_position,
)
from veilhouse.sources.scratch import materialize_and_count


def _classify_header(header: Column, dataset: Dataset) -> Column:
    return (
        when(header.isNull(), "empty")
        .when(header == lit(dataset.headers), "standard")
        .when(sort_array(header) == lit(sorted(dataset.headers)), "reordered")
        .otherwise("other")
    )


def _profile_files(archive: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each file for the audit in a single pass over its text, without a shuffle."""

    def profile_record(record: Column, position: Column) -> Column:
        extra_fields = size(split_fields(record)) - size("header")
        return struct(
            position.cast("long").alias("record_no"),
            extra_fields.alias("extra_fields"),
            record.alias("record"),
        )

    files = archive.select(
        "file_id",
        sha2("csv_text", 256).alias("digest"),
        split_records(col("csv_text")).alias("records"),
    ).withColumn("header", split_fields(get("records", 0)))
    return files.select(
        "file_id",
        "digest",
        _classify_header(col("header"), dataset).alias("header_state"),
        greatest(size("records") - 1, lit(0)).cast("long").alias("n_records"),
        F.filter(
            transform("records", profile_record), lambda r: r.extra_fields != 0
        ).alias("misfits"),
    )


def audit_deliveries(
    archive: DataFrame, dataset: Dataset, quarantine_path: str
) -> DataFrame:
    """Report each file's header state, record counts and the earliest file it duplicates.

    Records whose field count differs from the header's are written, with their file ID and
    position, to a new Parquet directory at ``quarantine_path``.
    """
    files, n_files = materialize_and_count(_profile_files(archive, dataset))
    files.select("file_id", inline("misfits")).write.parquet(quarantine_path)

    n_short = size(F.filter("misfits.extra_fields", lambda extra: extra < 0))
    file_stats = files.withColumns(
        {
            "n_short": n_short.cast("long"),
            "n_long": (size("misfits") - n_short).cast("long"),
        }
    ).drop("misfits")
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original"))
    copy_of = when(col("original") < col("file_id"), col("original"))
    return salted_join(file_stats, originals, ["digest"], n_rows=n_files).select(
        "file_id",
        "header_state",
        "n_records",
        "n_short",
        "n_long",
        copy_of.alias("copy_of"),
    )


def find_misplaced_pii(
    archive: DataFrame, dataset: Dataset, policy: Policy
) -> DataFrame:
    """Count the email and IP addresses that each file would load into each unmasked column."""
    unmasked = [None if policy.mask_of(name) else name for name in dataset.columns]
    value = trim("value")
    kind = when(matches(value, EMAIL_PATTERN), "email").when(
        matches(value, IPV4_PATTERN), "ip"
    )
    findings = (
        parse_values_by_position(archive)
        .withColumn(
            "col_name", get(lit(unmasked).cast("array<string>"), col("field_no") - 1)
        )
        .withColumn("pii_kind", when(col("col_name").isNotNull(), kind))
        .where(col("pii_kind").isNotNull())
    )
    return findings.groupBy("file_id", "col_name", "pii_kind").agg(
        count("*").alias("n_values"), F.min("record_no").alias("first_record_no")
    )
