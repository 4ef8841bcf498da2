"""A GRU language model that predicts a document's next token using a class-factored softmax.

A token's probability is that of its frequency class times that of the token within the class
(Goodman, 2001), so the cost per step scales roughly with the square root of the vocabulary size.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from veilhouse.llm.arrays import (
    slice_by_count,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from veilhouse.llm.recurrent import Adam, Gru, Weights, add_to_rows

# End-of-document token. As an input, it marks the start of the next document.
END = 0

_MAX_LANES = 384
# Small datasets use fewer lanes (parallel sequences) so that they still yield this many updates.
_MIN_UPDATES = 48
# Well above any trained logit. Clipping prevents overflow more cheaply than subtracting the max.
_MAX_LOGIT = np.float32(70)


class WordNetwork:
    """A GRU language model, initialised to predict tokens in proportion to ``masses``."""

    def __init__(
        self,
        masses: np.ndarray,
        embedding_size: int,
        hidden_size: int,
        n_classes: int,
        seed: int,
    ):
        frequency_order = np.argsort(-masses, kind="stable")
        # Giving each class an equal sum of sqrt(mass) minimises the expected class size.
        cum_sqrt_mass = lengths_to_offsets(
            np.ceil(np.sqrt(masses[frequency_order])).astype(np.int64)
        )
        self._class_offsets = run_offsets(
            cum_sqrt_mass[:-1] * n_classes // cum_sqrt_mass[-1]
        )
        self._row_of = np.argsort(frequency_order)
        self._class_of = offsets_to_row_indices(self._class_offsets)[
            self._row_of
        ].astype(np.uint16)

        vocab_size = len(masses)
        n_classes = len(self._class_offsets) - 1
        self._gru = Gru("gru", embedding_size, hidden_size)
        self.weights = Weights(
            {
                "embedding": (vocab_size, embedding_size),
                **self._gru.shapes,
                "classes": (n_classes, hidden_size + 1),
                "symbols": (vocab_size, hidden_size + 1),
            }
        )
        rng = np.random.default_rng(seed)
        self._gru.initialise(self.weights, rng, memory=1.5)
        self.weights["embedding"] = rng.normal(0, 0.3, (vocab_size, embedding_size))
        self.weights["symbols"][:, -1] = np.log(masses[frequency_order])
        self.weights["classes"][:, -1] = np.log(np.bincount(self._class_of, masses))

    def log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document, which must end with `END`.

        Each document stays in one lane, and the hidden state is carried across windows, so the
        result does not depend on ``window``.
        """
        lengths = np.diff(offsets)
        lanes, starts = _assign_lanes(lengths)
        packed = np.full(((starts + lengths).max(), lanes.max() + 1), END, tokens.dtype)
        spans = [
            (slice(start, start + n), lane)
            for start, n, lane in zip(starts, lengths, lanes)
        ]
        for span, document in zip(spans, np.split(tokens, offsets[1:-1])):
            packed[span] = document
        log_probs = np.empty(packed.shape, self.weights.values.dtype)
        state = None
        for steps, inputs in _iter_windows(packed, window):
            log_probs[steps], state = self.run(inputs, packed[steps], state)
        return np.array([log_probs[span].sum(dtype=np.float64) for span in spans])

    def learn(
        self, tokens: np.ndarray, window: int, optimiser: Adam, learning_rate: float
    ) -> None:
        """Train for one epoch on ``tokens`` using truncated backpropagation through time."""
        n_lanes = int(np.clip(len(tokens) // (window * _MIN_UPDATES), 1, _MAX_LANES))
        packed = np.resize(tokens, (n_lanes, -(-len(tokens) // n_lanes))).T.copy()
        # Fewer lanes give noisier gradients, so scale down the learning rate.
        learning_rate *= (n_lanes / _MAX_LANES) ** 0.25
        state = None
        for steps, inputs in _iter_windows(packed, window):
            gradient = self.weights.zeros_like()
            _, state = self.run(inputs, packed[steps], state, gradient)
            gradient.values /= inputs.size
            optimiser.step(gradient, learning_rate)

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray | None = None,
        gradient: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one window's target log-probabilities, shaped (step, lane), and the final state.

        If given, ``gradient`` accumulates the gradient of the total negative log-likelihood.
        """
        weights = self.weights
        tape = None if gradient is None else []
        embedded = weights["embedding"].take(inputs, axis=0)
        outputs, state = self._gru.forward(
            weights, embedded, inputs != END, state, tape
        )

        order = np.argsort(self._class_of[targets.ravel()], kind="stable")
        sorted_targets = targets.ravel()[order]
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        classes = self._class_of[sorted_targets]
        rows = self._row_of[sorted_targets]
        features = np.ones((len(order), outputs.shape[2] + 1), outputs.dtype)
        features[:, :-1] = outputs.reshape(len(order), -1).take(order, axis=0)

        log_probs, d_logits = _softmax(
            weights["classes"], features, classes, tape is not None
        )
        if gradient is not None:
            gradient["classes"] += d_logits @ features
            d_features = d_logits.T @ weights["classes"]
            d_token_weights = gradient["symbols"]
        bounds = run_offsets(classes).tolist()
        token_weights = weights["symbols"]
        for group in map(slice, bounds, bounds[1:]):
            class_rows = slice(*self._class_offsets[classes[group.start] :][:2])
            local_targets = rows[group] - class_rows.start
            token_log_probs, d_logits = _softmax(
                token_weights[class_rows],
                features[group],
                local_targets,
                tape is not None,
            )
            log_probs[group] += token_log_probs
            if gradient is not None:
                d_token_weights[class_rows] += d_logits @ features[group]
                d_features[group] += d_logits.T @ token_weights[class_rows]

        if gradient is not None:
            d_outputs = d_features.take(inverse, axis=0)[:, :-1].reshape(outputs.shape)
            d_embedded = self._gru.backward(weights, tape, d_outputs, gradient)
            add_to_rows(gradient["embedding"], inputs.ravel(), d_embedded)
        return log_probs[inverse].reshape(targets.shape), state


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    return_gradient: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log-probabilities and, optionally, the loss gradient w.r.t. the logits."""
    logits = weights @ features.T
    target_indices = (targets, np.arange(len(targets)))
    target_logits = logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if return_gradient:
        logits /= sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits if return_gradient else None


def _iter_windows(
    packed: np.ndarray, window: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each window's time slice and its inputs, which are the tokens shifted by one step."""
    inputs = np.vstack([np.full_like(packed[:1], END), packed[:-1]])
    return ((steps, inputs[steps]) for steps in slice_by_count(len(packed), window))


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each document a lane and a start step, greedily balancing the lane lengths."""
    n_lanes = min(_MAX_LANES, -(-lengths.sum() // lengths.max()))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    lanes, starts = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable"):
        starts[doc_index], lanes[doc_index] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[doc_index]), lane))
    return lanes, starts
