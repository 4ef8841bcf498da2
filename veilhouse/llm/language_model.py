"""Score texts with a recurrent language model trained on the whole corpus.

A text is tokenised into ASCII-lowercased words plus an end-of-sequence (EOS) token. The network
predicts *symbols*: each frequent word has a dedicated symbol, and all other words are hashed by
prefix into shared symbols. A shared symbol's probability is split among its words by count, with
additive smoothing of 0.5 and another 0.5 reserved for unseen words. The model is therefore a
probability distribution over all texts.

Word counts are exact and stored in a table. Tasks keep a bounded in-memory lexicon of the most
frequent words, which are also the hot keys; counts for all other words are looked up with a join.
"""

import copy
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from veilhouse.llm.arrays import lengths_to_offsets
from veilhouse.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    slice_by_bytes,
    flatten_lists,
)
from veilhouse.llm.recurrent import Adam
from veilhouse.llm.saved import load_model, save_model
from veilhouse.llm.word_network import WordNetwork
from veilhouse.llm.words import TokenizedTexts, split_words, hash_words
from veilhouse.operators.joins import salted_join
from veilhouse.sources.scratch import materialize

_SMOOTHING = 0.5
_EOS_TOKEN = b""
_PREFIX_BYTES = 3
# Longer words are excluded from the lexicon, which bounds the size of the data sent to tasks.
_MAX_LEXICON_WORD_BYTES = 64
_SLICE_BYTES = 4 * 2**20
_TOKENS_PER_BATCH = 3_000_000
_WEIGHTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    own_symbols: int = 3072
    shared_symbols: int = 1024
    held_words: int = 2**18
    embedding_size: int = 16
    hidden_size: int = 24
    classes: int = 40
    window: int = 24
    shares: int = 4
    learning_rate: float = 0.05
    seed: int = 0


class _Lexicon(NamedTuple):
    """The EOS token and the most frequent words. The first ``n_own`` have dedicated symbols."""

    hashes: pd.Index
    counts: np.ndarray
    n_own: int
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> dict:
        """Return each text's symbols, out-of-lexicon words and aggregated token statistics."""
        unique_words, codes, offsets = _tokenise(texts)
        ranks = self.hashes.get_indexer(hash_words(unique_words))
        shared_symbols = self.n_own + _prefix_buckets(
            unique_words, len(self.masses) - self.n_own
        )
        symbols = np.where(
            (ranks >= 0) & (ranks < self.n_own), ranks, shared_symbols
        ).astype(np.int16)
        counts = self.counts[ranks] * (ranks >= 0)
        is_rare = (ranks < 0)[codes]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[codes], offsets[:-1])

        return {
            "symbols": to_list_array(symbols[codes], offsets),
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "log_counts": sum_per_text(np.log10(counts + _SMOOTHING)),
            "log_masses": sum_per_text(np.log10(self.masses[symbols])),
            "rare_words": to_list_array(
                unique_words.take(codes[is_rare]), lengths_to_offsets(is_rare)[offsets]
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """Word counts and a trained network. Create an instance with `fit` or `load`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    network: WordNetwork
    settings: ModelSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: ModelSettings = ModelSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LanguageModel":
        """Count the tokens in ``docs`` and train for one epoch. Rows are not deduplicated.

        Documents are hashed into ``settings.shares`` shards. For each shard, every task trains a
        replica of the network on its partition, and the replicas are averaged, weighted by token
        count (McDonald, Hall and Mann, 2010). The weights therefore depend slightly on the
        partitioning. With empty input, the model assigns equal probability to all symbols.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word binary, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "counts"
        )
        lexicon, n_tokens, n_distinct = _build_lexicon(counts, settings)

        network = _init_network(lexicon, settings)
        shard = pmod(xxhash64(lit(settings.seed), "id", "text"), lit(settings.shares))
        for shard_index in range(settings.shares):
            rate = settings.learning_rate * (1 - shard_index / (settings.shares + 1))
            train = partial(_train_local_model, lexicon, network, settings.window, rate)
            local_weights = (
                texts.where(shard == shard_index)
                .select("text")
                .mapInArrow(train, _WEIGHT_BLOCK_SCHEMA)
            )
            totals = (
                local_weights.repartition("block")
                .mapInArrow(_sum_weight_blocks, _WEIGHT_BLOCK_SCHEMA)
                .collect()
            )
            if totals:
                means = [
                    np.frombuffer(sums, np.float32) / n for _, n, sums in sorted(totals)
                ]
                network.weights.values = np.concatenate(means)
        return cls(counts, n_tokens, n_distinct, lexicon, network, settings)

    def save(self, folder: str) -> None:
        """Write the model, including all word counts, to a new folder that `load` can read."""
        arrays = {
            "sizes": [self.n_tokens, self.n_distinct, self.lexicon.n_own],
            "hashes": self.lexicon.hashes.to_numpy(),
            "counts": self.lexicon.counts,
            "masses": self.lexicon.masses,
            "weights": self.network.weights.values,
        }
        save_model(
            self.counts.sparkSession, folder, self.settings, arrays, counts=self.counts
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by `save`. It scores identically and reads its counts in place."""
        settings, arrays = load_model(spark, folder, ModelSettings)
        n_tokens, n_distinct, n_dedicated = arrays["sizes"].tolist()
        lexicon = _Lexicon(
            pd.Index(arrays["hashes"]), arrays["counts"], n_dedicated, arrays["masses"]
        )
        network = _init_network(lexicon, settings)
        network.weights.values = arrays["weights"]
        counts = spark.read.parquet(f"{folder}/counts")
        return cls(counts, n_tokens, n_distinct, lexicon, network, settings)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score every row of ``docs``, including rows with null or duplicate ids.

        Each output row has the document's id and:

        - ``n_tokens`` and ``n_known``: the token count, and how many were seen in training;
        - ``base_score``: the text's log10 probability under the smoothed unigram counts;
        - ``score``: its log10 probability under the network, evaluated from start to end.

        A null or empty text contains only the EOS token. Other columns are not returned.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        schema = (
            f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
            "log_counts double, log_masses double, rare_words array<binary>, log_symbols double"
        )
        score_partition = partial(
            _score_texts, self.lexicon, self.network, self.settings.window
        )
        keyed_scores = texts.mapInArrow(score_partition, schema).withColumn(
            "key", monotonically_increasing_id()
        )
        scored = materialize(keyed_scores, "scores")

        # Out-of-lexicon words were scored as unseen; join their actual counts to correct that.
        rare_words = scored.select("key", explode("rare_words").alias("word"))
        corrections = (
            salted_join(rare_words, self.counts, ["word"])
            .groupBy("key")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(log10(col("count") / _SMOOTHING + 1)).alias("log_rare"),
            )
        )
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        log_total = math.log10(self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        return scored.join(corrections, "key", "left").select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts - col("log_masses") + col("log_symbols")).alias("score"),
        )


def _init_network(lexicon: _Lexicon, settings: ModelSettings) -> WordNetwork:
    sizes = settings.embedding_size, settings.hidden_size, settings.classes
    return WordNetwork(lexicon.masses, *sizes, settings.seed)


def _tokenise(texts: pa.Array) -> TokenizedTexts:
    unique_words, codes, offsets = split_words(texts)
    return TokenizedTexts(
        pa.concat_arrays([unique_words.cast(pa.binary()), pa.array([_EOS_TOKEN])]),
        np.insert(codes, offsets[1:], len(unique_words)).astype(np.intp),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            unique_words, codes, _ = _tokenise(batch["text"][chunk])
            yield pa.record_batch({"word": unique_words, "count": np.bincount(codes)})


def _prefix_buckets(words: pa.Array, n_shared: int) -> np.ndarray:
    """Hash each word's prefix to one of the ``n_shared`` shared symbols."""
    prefixes = pc.binary_slice(words, 0, _PREFIX_BYTES).dictionary_encode()
    checksums = np.fromiter(map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64)
    return (checksums % n_shared)[prefixes.indices.to_numpy()]


def _build_lexicon(
    counts: DataFrame, settings: ModelSettings
) -> tuple[_Lexicon, int, int]:
    """Return the lexicon, the total token count and the distinct token count."""
    n_shared = settings.shared_symbols
    if settings.own_symbols + n_shared > 2**15:
        raise ValueError("a model can have 32,768 symbols at most")
    # A global top-k sort would send every partition's top words to a single task. Derive the count
    # cutoff from a histogram of word counts instead, since there are few distinct counts.
    short_words = counts.where(length("word") <= _MAX_LEXICON_WORD_BYTES)
    count = col("count")
    histogram = sorted(
        short_words.groupBy(count).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    excluded_counts = (
        n
        for (n, _), rank in zip(histogram, cumulative_words)
        if rank > settings.held_words
    )
    is_eos = length("word") == 0
    top_words = (
        short_words.where((count > next(excluded_counts, 0)) | is_eos)
        .withColumn("is_end", is_eos)
        .toArrow()
    )
    top_words = top_words.sort_by(
        [(name, "descending") for name in ("is_end", "count", "word")]
    )
    if not len(top_words):
        top_words = pa.table({"word": [_EOS_TOKEN], "count": [0]})
    words = top_words["word"].combine_chunks().cast(pa.binary())
    top_counts = top_words["count"].to_numpy()
    n_dedicated = min(settings.own_symbols, len(words))

    prefix_bucket = crc32(substring("word", 1, _PREFIX_BYTES)) % n_shared
    token_counts, distinct_counts = np.zeros((2, n_shared), np.int64)
    for symbol, *totals in (
        counts.groupBy(prefix_bucket).agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[symbol], distinct_counts[symbol] = totals
    dedicated_masses = top_counts[:n_dedicated] + _SMOOTHING
    observed_masses = dedicated_masses * (top_counts[:n_dedicated] > 0)
    dedicated_per_bucket = np.bincount(
        _prefix_buckets(words[:n_dedicated], n_shared), observed_masses, n_shared
    )
    masses = np.concatenate(
        [
            dedicated_masses,
            token_counts + _SMOOTHING * (distinct_counts + 1) - dedicated_per_bucket,
        ]
    )
    lexicon = _Lexicon(pd.Index(hash_words(words)), top_counts, n_dedicated, masses)
    return lexicon, int(token_counts.sum()), int(distinct_counts.sum())


def _encode_batches(lexicon: _Lexicon, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield encoded rows in batches large enough to fill the network's batch dimension."""
    buffer, n_tokens = [], 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            passthrough = {
                name: batch[name][chunk]
                for name in batch.schema.names
                if name != "text"
            }
            buffer.append(
                pa.record_batch(passthrough | lexicon.encode(batch["text"][chunk]))
            )
            n_tokens += len(buffer[-1]["symbols"].values)
            if n_tokens >= _TOKENS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _score_texts(
    lexicon: _Lexicon, network: WordNetwork, window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _encode_batches(lexicon, batches):
        scores = network.log_likelihoods(
            *flatten_lists(batch["symbols"]), window
        ) / math.log(10)
        yield batch.drop_columns("symbols").append_column(
            "log_symbols", pa.array(scores)
        )


# Weights are scaled by token count and shuffled in blocks to distribute the averaging across tasks.
_WEIGHT_BLOCK_SCHEMA = "block long, n_tokens long, sums binary"


def _train_local_model(
    lexicon: _Lexicon, network: WordNetwork, window: int, rate: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = copy.deepcopy(network), 0
    optimiser = Adam(network.weights, floor=1e-5)
    for batch in _encode_batches(lexicon, batches):
        symbols, _ = flatten_lists(batch["symbols"])
        network.learn(symbols, window, optimiser, rate)
        n_tokens += len(symbols)
    if n_tokens:
        weights = network.weights.values
        offsets = np.append(
            np.arange(0, len(weights), _WEIGHTS_PER_BLOCK), len(weights)
        )
        sums = to_binary_array(weights * np.float32(n_tokens), offsets)
        block_ids = np.arange(len(sums))
        yield pa.record_batch(
            {"block": block_ids, "n_tokens": [n_tokens] * len(sums), "sums": sums}
        )


def _sum_weight_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    token_counts, sums = {}, {}
    for batch in batches:
        for block, n_tokens, values in zip(*batch.to_pydict().values()):
            token_counts[block] = token_counts.get(block, 0) + n_tokens
            sums[block] = sums.get(block, np.float64(0)) + np.frombuffer(
                values, np.float32
            )
    if sums:
        packed = [values.astype(np.float32).tobytes() for values in sums.values()]
        yield pa.record_batch(
            {"block": [*sums], "n_tokens": [*token_counts.values()], "sums": packed}
        )
