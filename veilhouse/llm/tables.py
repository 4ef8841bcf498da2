"""Read the tables of a corpus folder, each stored at ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from veilhouse.concurrency import repartition_across_cores

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_compute_heavy_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def prepare_compute_heavy_scan(df: DataFrame) -> DataFrame:
    """Prepare a scan for processing that costs far more per row than reading it.

    Unless the session already sets the Arrow batch size, lower it to limit Python worker memory.
    Repartition the table if it has too few partitions to use every core.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    needs_repartition = (
        df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df) if needs_repartition else df


def in_fold(doc_id: Column, fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five assigned by the CRC-32 of its id.

    A null id belongs to no fold.
    """
    return (crc32(doc_id.cast("string")) % _N_FOLDS).eqNullSafe(fold)
