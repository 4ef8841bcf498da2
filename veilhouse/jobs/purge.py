"""Purge erased data subjects from archived deliveries so that a refresh cannot reload them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    rtrim,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from veilhouse.functions.logic import explode_rows
from veilhouse.functions.text import canonical_email, null_if_empty
from veilhouse.functions.times import utc_day
from veilhouse.operators.joins import lookup_join
from veilhouse.sources import files
from veilhouse.sources.csv_text import (
    field_value,
    is_well_quoted,
    extract_bom,
    split_fields,
    split_verbatim,
)
from veilhouse.sources.day_table import DayPartitionedTable
from veilhouse.sources.scratch import materialize, materialize_measuring, scratch_scope

_DAY = "arrived_on"


def archive_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the raw delivery archive: one row per ``file_id``, partitioned by arrival date."""
    columns = "file_id bigint, file_name string, arrived_at timestamp, csv_text string"
    return DayPartitionedTable(
        spark, path, StructType.fromDDL(f"{columns}, {_DAY} date"), _DAY
    )


def archive_deliveries(archive: DayPartitionedTable, deliveries: DataFrame) -> None:
    """Write ``deliveries`` to the archive, overwriting the partitions for their arrival dates."""
    archive.replace_days(deliveries.withColumn(_DAY, utc_day("arrived_at")))


@scratch_scope()
def purge_deliveries(
    archive: DayPartitionedTable, erasures: DataFrame, report_path: str
) -> DataFrame:
    """Remove records in which any field matches an account ID or email address in ``erasures``.

    Email matching ignores surrounding whitespace and ASCII case. Each record is removed with its
    line terminator; all other characters are preserved, and only affected partitions are rewritten.

    Writes and returns the ``n_erased`` and ``n_kept`` record counts per ``file_id``. Files flagged
    ``is_misquoted`` are purged only as far as their fields can be parsed and should be reviewed.
    """
    spark = archive.spark
    files.require_disjoint_paths(spark, archive.path, report_path)
    records = _parse_records(archive.read())
    field = explode_outer(split_fields(col("record"))).alias("value")
    fields = records.where("is_data").select("file_id", "part", field)
    values = fields.withColumn("value", field_value(col("value"))).where(
        "value IS NOT NULL"
    )
    values = values.withColumn("canonical", canonical_email(col("value")))
    erased = (
        lookup_join(values, materialize(_identifiers(erasures)), ["canonical"])
        .where(col("exactly").isNull() | (col("exactly") == col("value")))
        .groupBy("file_id")
        .agg(collect_set("part").alias("erased"))
    )
    erased, n_bytes = materialize_measuring(erased, F.sum(64 + 8 * size("erased")))

    file_stats = records.groupBy("file_id", _DAY).agg(
        count_if("is_data").alias("n_records"),
        (count_if(~is_well_quoted(col("record"))) > 0).alias("is_misquoted"),
    )
    n_erased = coalesce(array_size("erased"), lit(0)).cast("long")
    counts = {"n_erased": n_erased, "n_kept": col("n_records") - n_erased}
    report, days = materialize_measuring(
        file_stats.join(erased, "file_id", "left").withColumns(counts).drop("erased"),
        collect_set(when(col("n_erased") > 0, col(_DAY))),
    )
    report = report.select("file_id", *counts, "is_misquoted")
    report.write.parquet(report_path)

    if days:
        joined = lookup_join(
            archive.read(days), erased, ["file_id"], "left", n_bytes, n_rows=1
        )
        archive.replace_days(
            _remove_erased_records(joined).select(archive.schema.names)
        )
    return spark.read.schema(report.schema).parquet(report_path)


def _identifiers(erasures: DataFrame) -> DataFrame:
    """Return each identifier's ``canonical`` join key, with exact account IDs in ``exactly``."""
    account_id = null_if_empty(col("reviewer_id"))
    email = canonical_email(col("email_address"))
    lookup_keys = [
        {"canonical": canonical_email(account_id), "exactly": account_id},
        {"canonical": null_if_empty(email), "exactly": lit(None).cast("string")},
    ]
    return (
        erasures.select(explode_rows(lookup_keys))
        .where("canonical IS NOT NULL")
        .distinct()
    )


def _parse_records(deliveries: DataFrame) -> DataFrame:
    """Explode `split_verbatim` into one row per ``part``, trim line endings and add ``is_data``."""
    with_parts = deliveries.withColumn("parts", split_verbatim(col("csv_text")))
    header_index = get("parts", 0).rlike(r"\A[\r\n]").cast("int").alias("header")
    parts = with_parts.select("file_id", _DAY, header_index, "parts").select(
        "file_id", _DAY, "header", posexplode_outer("parts").alias("part", "record")
    )
    return parts.withColumn("record", rtrim("record", lit("\r\n"))).withColumn(
        "is_data", (col("part") > col("header")) & (col("record") != "")
    )


def _remove_erased_records(deliveries: DataFrame) -> DataFrame:
    text = col("csv_text")
    is_affected = col("erased").isNotNull()
    with_parts = deliveries.withColumn("parts", when(is_affected, split_verbatim(text)))
    retained_indices = array_except(sequence(lit(0), array_size("parts") - 1), "erased")
    retained_text = array_join(
        transform(retained_indices, lambda i: col("parts")[i]), ""
    )
    purged_text = when(is_affected, concat(extract_bom(text), retained_text)).otherwise(
        text
    )
    return with_parts.withColumn("csv_text", purged_text)
