import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    random_words,
    create_df_with_conflicting_columns,
    tokenize_words,
)
from tests.support import create_df, records
from veilhouse.llm.language_model import LanguageModel, ModelSettings
from veilhouse.llm.word_network import END, WordNetwork

# Keep the in-memory vocabulary small so that most word counts require a join.
SMALL_MODEL_SETTINGS = ModelSettings(
    own_symbols=24, shared_symbols=8, held_words=40, classes=5, shares=2
)


@pytest.fixture
def network() -> WordNetwork:
    network = WordNetwork(np.array([5.0, 9, 1, 2, 7, 3, 4]), 3, 4, 3, seed=0)
    noise = np.random.default_rng(0).normal(0, 0.4, len(network.weights.values))
    network.weights.values = network.weights.values + noise
    return network


def test_gradient_matches_finite_differences(network):
    inputs, targets = np.random.default_rng(1).integers(0, 7, (2, 6, 3))
    gradient = network.weights.zeros_like()
    weights = network.weights.values
    baseline = network.run(inputs, targets, gradient=gradient)[0].sum()
    for n in range(len(weights)):
        weights[n] += 1e-7
        numerical_gradient = (baseline - network.run(inputs, targets)[0].sum()) / 1e-7
        weights[n] -= 1e-7
        assert gradient.values[n] == pytest.approx(numerical_gradient, abs=1e-4)


def test_factored_softmax_sums_to_one(network):
    inputs = np.tile([[END], [3], [5]], 7)
    log_probs, _ = network.run(inputs, np.tile(np.arange(7), (3, 1)))
    assert np.exp(log_probs).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("window", [1, 5, 64])
def test_document_score_is_independent_of_window_size_and_batching(network, window):
    rng = np.random.default_rng(2)
    docs = [np.append(rng.integers(1, 7, n), END) for n in (0, 40, 3, 17, 3, 9)]
    unbatched_scores = [
        network.run(np.roll(doc, 1)[:, None], doc[:, None])[0].sum() for doc in docs
    ]
    offsets = np.cumsum([0, *map(len, docs)])
    assert network.log_likelihoods(
        np.concatenate(docs), offsets, window
    ) == pytest.approx(unbatched_scores)


def test_counts_and_base_scores_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    train_docs = [
        (n, " ".join(random_words(rng, 60)).title()) for n in range(30)
    ] + EDGE_CASE_DOCS
    train_docs += [(40, "x" * 500), (41, "x" * 500)]
    eval_docs = [
        *train_docs,
        (50, " ".join(random_words(rng, 30_000))),
        (51, "never seen"),
    ]
    counts = Counter(
        token for _, text in train_docs for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 5),
        )

    model = LanguageModel.fit(
        create_df_with_conflicting_columns(spark, train_docs), SMALL_MODEL_SETTINGS
    )
    rows = records(model.score(create_df_with_conflicting_columns(spark, eval_docs)))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.lexicon.masses.sum() == smoothed_total + 0.5 * (
        SMALL_MODEL_SETTINGS.shared_symbols - 1
    )
    assert all(-math.inf < row["score"] < 0 for row in rows)
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["n_known"], round(row["base_score"], 5))
        for row in rows
    ) == Counter(build_expected_row(*row) for row in eval_docs)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    cycle = "red orange yellow green blue violet".split()
    train_docs = [(n, " ".join((cycle * 40)[n % 6 :])) for n in range(200)]
    eval_docs = [(0, " ".join(cycle * 7)), (1, " ".join(cycle[::-1] * 7))]
    model = LanguageModel.fit(
        create_df(spark, train_docs, DOCS_SCHEMA), SMALL_MODEL_SETTINGS
    )
    forward_row, reversed_row = records(
        model.score(create_df(spark, eval_docs, DOCS_SCHEMA)).orderBy("doc_id")
    )
    assert forward_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert reversed_row["score"] < forward_row["base_score"] < 3 * forward_row["score"]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = create_df(spark, [], DOCS_SCHEMA)
    model = LanguageModel.fit(empty_df, SMALL_MODEL_SETTINGS)
    (row,) = records(model.score(create_df(spark, [(1, "a b")], DOCS_SCHEMA)))
    assert (row["n_tokens"], row["n_known"]) == (3, 0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / 9))
    assert model.score(empty_df).isEmpty()
