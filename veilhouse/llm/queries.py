"""Queries that apply each operator to a full corpus table. Each takes (spark, data_dir).

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Large outputs are reported
as digests.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from veilhouse.llm.batches import to_binary_array, apply_kernel, flatten_lists
from veilhouse.llm.bpe import ByteBpe
from veilhouse.llm.jaccard import near_duplicates
from veilhouse.llm.language_model import LanguageModel
from veilhouse.llm.mixing import plan_mix
from veilhouse.llm.neighbours import PostingIndex
from veilhouse.llm.passages import remove_duplicate_passages
from veilhouse.llm.pii import PII_TYPES, find_pii
from veilhouse.llm.tables import in_fold, read_corpus_table
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.llm.vector_dedup import find_near_duplicate_vectors
from veilhouse.llm.warc import WebArchive, resolve_revisits
from veilhouse.sources.scratch import create_scratch_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

_TOXICITY_TEST_FOLD = 0
_LANGUAGE_TEST_FOLD = 1


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    docs = _read_document_texts(spark, data_dir)
    held_out = in_fold(col("doc_id"), _LANGUAGE_TEST_FOLD)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the corpus labels, holding out 20% for testing."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    train_labels_df = labels_df.where(~in_fold(col("doc_id"), _TOXICITY_TEST_FOLD))
    return ToxicityClassifier.fit(
        _read_document_texts(spark, data_dir), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out."""
    scored_df = toxicity_classifier(spark, data_dir).score(
        _read_document_texts(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        in_fold(col("doc_id"), _TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded text."""
    tokenizer = ByteBpe.from_file()
    return tokenizer.encode(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_kernel(col("token_ids"), _hash_token_ids, "string").alias("ids_sha256"),
        sha2(tokenizer.text_of(col("token_ids")), 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with sampled recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = PostingIndex.build(vectors)
    queries = vectors.where(col("vec_id") % 20 == 0)
    probe_settings = index.calibrate(queries, k=20)
    recall = lit(probe_settings.recall).cast("double")
    return index.search(queries, k=20, reach=probe_settings).withColumn(
        "sampled_recall", recall
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus and report the sampled word count per document."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    clusters_df = near_duplicates(_read_document_texts(spark, data_dir))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plain PII spans and list all spans, including obfuscated ones."""
    plain_spans = F.filter("pii", lambda span: ~span["disguised"])

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_pii(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *[count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        (size("pii") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and flag the first per cluster as kept."""
    clusters_df = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters_df.select("vec_id", "n_links", "component_id", is_representative)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the records back via the index, and report payload metadata."""
    archive = WebArchive(spark, create_scratch_folder(spark, "warc"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records_df = resolve_revisits(
        archive.read().withColumns(payload_columns).drop("payload"), *payload_columns
    )
    return records_df.select("page_id", *payload_columns, "record_type", "refers_to")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 100-byte substring and summarise the result per document."""
    deduplicated_df = remove_duplicate_passages(_read_document_texts(spark, data_dir))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_df.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    values, offsets = flatten_lists(ids)
    packed = to_binary_array(values.astype("<u4"), offsets).to_pylist()
    return pa.array([hashlib.sha256(row).hexdigest() for row in packed])
