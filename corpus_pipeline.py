"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last return the columns of ``documents``. Null and blank texts are never
flagged as toxic or duplicate, pass through unchanged, and produce no tokens. Duplicate rows with
non-blank text are reduced to one row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from veilhouse.llm.bpe import ByteBpe
from veilhouse.llm.jaccard import drop_near_duplicates
from veilhouse.llm.mixing import mix_sources
from veilhouse.llm.pii import redact_pii
from veilhouse.llm.queries import SOURCE_WEIGHTS, toxicity_classifier
from veilhouse.llm.tables import prepare_compute_heavy_scan
from veilhouse.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``data_dir``."""
    return toxicity_classifier(spark, data_dir).drop_toxic(
        prepare_compute_heavy_scan(docs)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(prepare_compute_heavy_scan(docs))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    text_length = length("text").cast("long")
    return redact_pii(prepare_compute_heavy_scan(docs)).withColumn(
        "n_chars", text_length
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their original ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, adding the ``token_ids`` and ``n_tokens`` columns."""
    encoded_df = ByteBpe.from_file().encode(prepare_compute_heavy_scan(docs))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("pii", redact),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_name, stage in STAGES:
        output_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            result_df = stage(spark, docs, data_dir)
            result_df.write.mode("append").parquet(output_dir)
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
    return docs
