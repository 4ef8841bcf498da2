"""A bidirectional GRU with attention pooling that scores overlapping windows of words.

Each word is represented by its embedding concatenated with the pooled embeddings of its character
n-grams, so out-of-vocabulary spellings are still recognised. Every window is scored, and only the
top k contribute to the text's score, so clean text of any length neither dilutes nor inflates it.
Labels apply to whole texts, so training alternates between selecting each text's top-k windows
and training on them (multiple-instance learning).
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilhouse.llm.arrays import (
    slice_by_count,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from veilhouse.llm.batches import flatten_bytes, lookup_indices, slice_by_bytes
from veilhouse.llm.recurrent import Adam, Gru, Weights, add_to_rows
from veilhouse.llm.words import TokenizedTexts, split_words

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_GRAM_BYTES = np.array([4, 5, 6, 8])
_GRAM_MASKS = np.array([256**n - 1 for n in _GRAM_BYTES.tolist()], np.uint64)
_WINDOW_BATCH_SIZE = 1024
_WORD_BATCH_SIZE = 8192
_NGRAM_BATCH_SIZE = 2**19
# Cap on one text's contribution to an n-gram's count during feature selection.
_VOTES_PER_TEXT = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. ``window`` and ``stride`` are measured in words.

    ``features`` is the maximum vocabulary size, applied separately to words and n-grams.
    """

    window: int = 32
    stride: int = 27
    worst_windows: int = 4
    features: int = 4096
    embedding_size: int = 8
    hidden_size: int = 12
    passes: int = 3
    steps_per_pass: int = 80
    texts_per_step: int = 48
    learning_rate: float = 0.02
    embedding_decay: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and no longer than the window"
            )


class EncodedTexts(NamedTuple):
    """Texts encoded as model input. Word embedding row 0 is for out-of-vocabulary words."""

    codes: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray
    window_starts: np.ndarray
    window_stops: np.ndarray
    window_offsets: np.ndarray

    def grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-vocabulary n-grams of the distinct words ``codes``, and per-word counts."""
        lengths = self.gram_offsets[codes + 1] - self.gram_offsets[codes]
        return self.gram_rows[concat_ranges(self.gram_offsets[codes], lengths)], lengths


class WindowNetwork:
    """A text classifier with embeddings for the given ``words`` and ``grams``. See `fit`."""

    def __init__(self, words: pa.Array, grams: pa.Array, settings: NetworkSettings):
        self.words = words
        self.grams = grams
        self.settings = settings
        embedding_size = settings.embedding_size
        hidden_size = settings.hidden_size
        self._layers = Gru("onward", 2 * embedding_size, hidden_size), Gru(
            "backward", 2 * embedding_size, hidden_size
        )
        self.weights = Weights(
            {
                "words": (len(words) + 1, embedding_size),
                "grams": (len(grams), embedding_size),
                **self._layers[0].shapes,
                **self._layers[1].shapes,
                "heads": (2, hidden_size, 2),
                "window_bias": (1,),
                "text_bias": (1,),
            }
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
    ) -> "WindowNetwork":
        """Select the words and n-grams that best separate the boolean ``labels``, then train."""
        words = _tokenize(texts)
        word_batches = [
            words.distinct[batch]
            for batch in slice_by_bytes(words.distinct, _NGRAM_BATCH_SIZE)
        ]
        gram_batches = [pc.unique(_extract_ngrams(batch)[0]) for batch in word_batches]
        grams = pc.unique(pa.chunked_array(gram_batches, pa.uint64()))
        word_features, gram_features = (
            _select_top_features(counts, labels, settings.features)
            for counts in _count_votes(words, grams, labels, settings)
        )
        network = cls(
            words.distinct.take(word_features.kept),
            grams.take(gram_features.kept),
            settings,
        )

        weights = network.weights
        rng = np.random.default_rng(settings.seed)
        for layer in network._layers:
            layer.initialise(weights, rng, memory=0.5)
        weights["heads"] = rng.normal(0, 0.1, weights["heads"].shape)
        weights["window_bias"], weights["text_bias"] = -1, -4
        # Without a warm start, attention rarely finds the few predictive words in a long text.
        weights["words"][1:, 0], weights["grams"][:, 0] = (
            word_features.weight,
            gram_features.weight,
        )
        decay = weights.zeros_like()
        decay["words"][1:], decay["grams"][:] = (
            word_features.doubt[:, None],
            gram_features.doubt[:, None],
        )
        encoded = _read(words, network.words, network.grams, settings)
        network._train(encoded, labels, settings.embedding_decay * decay.values, rng)
        return network

    def read(self, texts: pa.Array) -> EncodedTexts:
        return _read(_tokenize(texts), self.words, self.grams, self.settings)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a text with no words."""
        encoded = self.read(texts)
        scores = self._rate_all(encoded)
        top_windows, offsets = self._worst(encoded, scores)
        totals = np.bincount(
            offsets_to_row_indices(offsets),
            np.logaddexp(0, scores[top_windows]),
            len(texts),
        )
        return _sigmoid(totals + self.weights["text_bias"]) * (np.diff(offsets) > 0)

    def loss(
        self,
        encoded: EncodedTexts,
        windows: np.ndarray,
        text_indices: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy and its gradient, scoring each text by its ``windows``."""
        codes, mask = self._grid(encoded, windows)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        gradient = self.weights.zeros_like()
        tapes = ([], [])
        inputs = self._embed(encoded, unique_codes)
        scores, states, attention, values = self._forward(inputs[inverse], mask, tapes)
        logits = (
            np.bincount(text_indices, np.logaddexp(0, scores))
            + self.weights["text_bias"]
        )

        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(scores.dtype)
        d_scores = d_logits[text_indices] * _sigmoid(scores)
        gradient["text_bias"], gradient["window_bias"] = d_logits.sum(), d_scores.sum()
        d_values = attention * d_scores
        d_heads = np.stack(
            [d_values * (values - (attention * values).sum(axis=0)), d_values], axis=2
        )
        d_inputs = np.zeros_like(inputs)
        for i, (layer, direction) in enumerate(zip(self._layers, (1, -1))):
            gradient["heads"][i] = np.tensordot(states[i], d_heads, ([0, 1], [0, 1]))
            d_states = (d_heads @ self.weights["heads"][i].T)[::direction]
            d_steps = layer.backward(self.weights, tapes[i], d_states, gradient)
            add_to_rows(d_inputs, inverse[::direction].ravel(), d_steps)

        d_words, d_grams = np.split(d_inputs, 2, axis=1)
        grams, lengths = encoded.grams(unique_codes)
        d_grams /= np.sqrt(1 + lengths)[:, None]
        add_to_rows(gradient["words"], encoded.word_rows[unique_codes], d_words)
        add_to_rows(gradient["grams"], grams, d_grams.repeat(lengths, axis=0))
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean(), gradient

    def _grid(
        self, encoded: EncodedTexts, windows: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes with shape (step, window) and a mask of the non-padding positions."""
        positions = (
            encoded.window_starts[windows] + np.arange(self.settings.window)[:, None]
        )
        stops = encoded.window_stops[windows]
        return encoded.codes[np.minimum(positions, stops - 1)], positions < stops

    def _embed(self, encoded: EncodedTexts, codes: np.ndarray) -> np.ndarray:
        word_embeddings = self.weights["words"].take(encoded.word_rows[codes], axis=0)
        gram_embeddings = np.zeros_like(word_embeddings)
        for batch in slice_by_count(len(codes), _WORD_BATCH_SIZE):
            grams, lengths = encoded.grams(codes[batch])
            vectors = self.weights["grams"].take(grams, axis=0)
            add_to_rows(
                gram_embeddings[batch],
                offsets_to_row_indices(lengths_to_offsets(lengths)),
                vectors,
            )
            gram_embeddings[batch] /= np.sqrt(1 + lengths)[:, None]
        return np.hstack([word_embeddings, gram_embeddings])

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, tapes: tuple = (None, None)
    ) -> tuple:
        forward, _ = self._layers[0].forward(self.weights, inputs, mask, tape=tapes[0])
        # A reversed window starts with padding, whose hidden state must not be carried over.
        carry_mask = np.roll(mask[::-1], 1, axis=0)
        backward, _ = self._layers[1].forward(
            self.weights, inputs[::-1], carry_mask, tape=tapes[1]
        )
        heads = (
            forward @ self.weights["heads"][0]
            + (backward @ self.weights["heads"][1])[::-1]
        )
        attention_logits = np.where(mask, heads[..., 0], -np.inf)
        values = heads[..., 1]
        attention = np.exp(attention_logits - attention_logits.max(axis=0))
        attention /= attention.sum(axis=0)
        scores = (attention * values).sum(axis=0) + self.weights["window_bias"]
        return scores, (forward, backward[::-1]), attention, values

    def _rate_all(
        self, encoded: EncodedTexts, by_head_start: bool = False
    ) -> np.ndarray:
        """Score every window. With ``by_head_start``, use its highest warm-start word weight."""
        embeddings = self._embed(encoded, np.arange(len(encoded.word_rows)))
        scores = np.empty(len(encoded.window_starts), embeddings.dtype)
        for batch in slice_by_count(len(scores), _WINDOW_BATCH_SIZE):
            codes, mask = self._grid(encoded, batch)
            inputs = embeddings.take(codes, axis=0)
            if by_head_start:
                scores[batch] = inputs.sum(axis=2).max(axis=0)
            else:
                scores[batch] = self._forward(inputs, mask)[0]
        return scores

    def _worst(
        self, encoded: EncodedTexts, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each text's top-scoring windows, with per-text offsets."""
        order = np.lexsort([-scores, offsets_to_row_indices(encoded.window_offsets)])
        lengths = np.minimum(
            np.diff(encoded.window_offsets), self.settings.worst_windows
        )
        return order[
            concat_ranges(encoded.window_offsets[:-1], lengths)
        ], lengths_to_offsets(lengths)

    def _train(
        self,
        encoded: EncodedTexts,
        labels: np.ndarray,
        decay: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        has_words = np.diff(encoded.window_offsets) > 0
        if not has_words.any():
            return
        # Sample clean texts twice as often as toxic ones, regardless of class sizes.
        sample_weights = (
            has_words * (2 - labels) / np.bincount(labels)[labels.astype(int)]
        )
        optimiser = Adam(self.weights, floor=1e-3)
        for epoch in range(settings.passes):
            top_windows, offsets = self._worst(
                encoded, self._rate_all(encoded, by_head_start=epoch == 0)
            )
            for _ in range(settings.steps_per_pass):
                batch = rng.choice(
                    len(labels),
                    settings.texts_per_step,
                    p=sample_weights / sample_weights.sum(),
                )
                lengths = offsets[batch + 1] - offsets[batch]
                windows = top_windows[concat_ranges(offsets[batch], lengths)]
                text_indices = offsets_to_row_indices(lengths_to_offsets(lengths))
                _, gradient = self.loss(encoded, windows, text_indices, labels[batch])
                optimiser.step(
                    gradient, settings.learning_rate * (1 - epoch / settings.passes)
                )
                self.weights.values *= 1 - decay


def _read(
    words: TokenizedTexts,
    word_vocab: pa.Array,
    gram_vocab: pa.Array,
    settings: NetworkSettings,
) -> EncodedTexts:
    gram_rows = [np.empty(0, np.int32)]
    n_grams = np.zeros(len(words.distinct), np.int64)
    for batch in slice_by_bytes(words.distinct, _NGRAM_BATCH_SIZE):
        grams, word_indices = _extract_ngrams(words.distinct[batch])
        rows = lookup_indices(grams, gram_vocab)
        gram_rows.append(rows[rows >= 0])
        n_grams[batch] = np.bincount(
            word_indices[rows >= 0], minlength=batch.stop - batch.start
        )

    window, stride = settings.window, settings.stride
    lengths = np.diff(words.offsets)
    n_windows = (lengths > 0) + -(-np.maximum(lengths - window, 0) // stride)
    text_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
    starts = words.offsets[text_indices] + stride * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    return EncodedTexts(
        words.codes,
        lookup_indices(words.distinct, word_vocab) + 1,
        np.concatenate(gram_rows),
        lengths_to_offsets(n_grams),
        starts,
        np.minimum(starts + window, words.offsets[text_indices + 1]),
        lengths_to_offsets(n_windows),
    )


def _count_votes(
    words: TokenizedTexts,
    gram_vocab: pa.Array,
    labels: np.ndarray,
    settings: NetworkSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each word and n-gram per label.

    A word counts once per text. An n-gram counts once per distinct word containing it, up to
    `_VOTES_PER_TEXT` per text, so a stem with many suffixes stands out even with few examples.
    """
    encoded = _read(words, words.distinct, gram_vocab, settings)
    word_counts = np.zeros((2, len(words.distinct)), np.int32)
    gram_counts = np.zeros((2, len(gram_vocab)), np.int32)
    for label, codes in zip(
        labels.astype(int), np.split(words.codes, words.offsets[1:-1])
    ):
        word_counts[label][codes] += 1
        grams, n_words = np.unique(
            encoded.grams(np.unique(codes))[0], return_counts=True
        )
        gram_counts[label][grams] += np.minimum(n_words, _VOTES_PER_TEXT)
    return word_counts, gram_counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase words and strip their surrounding punctuation."""
    batches = [split_words(texts[batch]) for batch in slice_by_bytes(texts)] or [
        split_words(texts)
    ]
    raw_words = pa.concat_arrays([batch.distinct for batch in batches])
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words), _PUNCTUATION
    ).dictionary_encode()
    code_maps = np.split(
        normalized.indices.to_numpy(),
        np.cumsum([len(batch.distinct) for batch in batches]),
    )
    codes = np.concatenate(
        [code_map[batch.codes] for code_map, batch in zip(code_maps, batches)]
    )
    lengths = np.concatenate([np.diff(batch.offsets) for batch in batches])
    return TokenizedTexts(normalized.dictionary, codes, lengths_to_offsets(lengths))


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the space-padded words, and the word index of each n-gram."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    word_indices = offsets_to_row_indices(offsets)
    in_bounds = (offsets[word_indices + 1] - np.arange(len(data)))[
        :, None
    ] >= _GRAM_BYTES
    n_grams = np.maximum(np.diff(offsets)[:, None] - _GRAM_BYTES + 1, 0).sum(axis=1)
    return (byte_windows[:, None] & _GRAM_MASKS)[in_bounds], offsets_to_row_indices(
        lengths_to_offsets(n_grams)
    )


class _SelectedFeatures(NamedTuple):
    kept: np.ndarray
    weight: np.ndarray
    doubt: np.ndarray


def _select_top_features(
    counts: np.ndarray, labels: np.ndarray, n_features: int
) -> _SelectedFeatures:
    """Select the features whose counts differ most between the labels, by likelihood ratio.

    ``doubt`` is near 1 when the difference could be due to chance, given the number of features
    tested. ``weight`` is the strength of association with label 1, discounted by ``doubt``.
    """
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, candidates]
    class_sizes = np.bincount(labels, minlength=2)[:, None] + 1.0
    expected = counts.sum(axis=0) * class_sizes / class_sizes.sum()
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[:n_features]
    noise_prob = _sigmoid(
        math.log(len(candidates) + 1) - log_likelihood_ratio[top_indices]
    )
    clean_rate, toxic_rate = (counts[:, top_indices] + 0.5) / class_sizes
    weight = np.clip(np.log(toxic_rate / clean_rate) - 1, 0, 3) * (1 - noise_prob)
    return _SelectedFeatures(candidates[top_indices], weight, noise_prob)
