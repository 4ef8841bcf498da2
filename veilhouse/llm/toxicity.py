"""Detect toxic text with a classifier trained on labelled examples."""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from veilhouse.llm.batches import to_binary_array, flatten_bytes, apply_kernel
from veilhouse.llm.saved import load_model, save_model
from veilhouse.llm.window_network import NetworkSettings, WindowNetwork

# Texts larger than this fraction of a label's byte budget are selected last.
_BULKY_SHARE = 1 / 64


@dataclass(frozen=True)
class ToxicityClassifier:
    """A classifier that scores every overlapping window of a text, using no other features."""

    network: WindowNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: NetworkSettings = NetworkSettings(),
        max_texts_per_label: int = 2000,
        max_bytes_per_label: int = 8 * 2**20,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityClassifier":
        """Train on the full texts of ``docs`` that are labelled 0 or 1 in ``labels``.

        Examples are sampled by hash, up to ``max_texts_per_label`` and ``max_bytes_per_label``;
        only the sample is collected to the driver. Very long texts are selected last, so that they
        do not displace shorter ones. Null ids, texts and labels are ignored. Duplicate texts count
        once, as toxic if any copy is labelled toxic. With no examples, the model classifies no
        text as toxic.
        """
        labels_df = labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        labels_df = labels_df.where(col("id").isNotNull() & col("label").isin(0, 1))
        sampled_labels = _sample_per_label(labels_df, "id", max_texts_per_label)

        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        labelled_texts = texts.join(broadcast(sampled_labels), "id")
        valid_texts = labelled_texts.where(
            octet_length("text").between(1, max_bytes_per_label)
        )
        is_large = octet_length("text") > _BULKY_SHARE * max_bytes_per_label
        cumulative_window = Window.partitionBy("label").orderBy(
            is_large, xxhash64("text")
        )
        examples = (
            _sample_per_label(valid_texts, "text", max_texts_per_label)
            .withColumn("n_bytes", F.sum(octet_length("text")).over(cumulative_window))
            .where(col("n_bytes") <= max_bytes_per_label)
            .select(make_valid_utf8("text").alias("text"), "label", "n_bytes")
            .toArrow()
            .sort_by([("label", "ascending"), ("n_bytes", "ascending")])
        )
        is_toxic = examples["label"].to_numpy() == 1
        return cls(
            WindowNetwork.fit(examples["text"].combine_chunks(), is_toxic, settings)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder that `load` can read."""
        word_bytes, offsets = flatten_bytes(self.network.words)
        arrays = {
            "spellings": word_bytes,
            "offsets": offsets,
            "grams": self.network.grams.to_numpy(),
            "weights": self.network.weights.values,
        }
        save_model(spark, folder, self.network.settings, arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityClassifier":
        """Load a classifier written by `save`. It produces the same scores as the original."""
        settings, arrays = load_model(spark, folder, NetworkSettings)
        words = to_binary_array(arrays["spellings"], arrays["offsets"]).cast(
            pa.string()
        )
        network = WindowNetwork(words, pa.array(arrays["grams"]), settings)
        network.weights.values = arrays["weights"]
        return cls(network)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability, from 0 to 1, that the text is toxic.

        Each row is scored independently and without truncation. A null or blank text scores 0.
        """
        return docs.withColumn("score", self._score_of(text_column))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that `score` below ``threshold``, unchanged."""
        return docs.where(self._score_of(text_column) < threshold)

    def _score_of(self, text_column: str) -> Column:
        network = self.network
        text = make_valid_utf8(text_column)
        return apply_kernel(
            text, lambda texts: pa.array(network.score(texts)), "double"
        )


def _sample_per_label(df: DataFrame, column: str, n_per_label: int) -> DataFrame:
    """Return the ``n_per_label`` distinct ``column`` values with the smallest hashes per label."""
    deduplicated_df = df.groupBy(column).agg(F.max("label").alias("label"))
    samples = [
        deduplicated_df.where(col("label") == label)
        .orderBy(xxhash64(column))
        .limit(n_per_label)
        for label in (0, 1)
    ]
    return reduce(DataFrame.union, samples)
