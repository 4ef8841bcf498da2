"""Toxicity classifier tests. Texts are synthetic; words starting with "grzx" represent insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import row_multiset, create_df, records
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.llm.window_network import NetworkSettings, WindowNetwork

LABELS_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, n_insults: int, n_words: int = 90) -> str:
    words = random_words(rng, n_words)
    for suffix in random_words(rng, n_insults):
        words.insert(rng.randrange(n_words), f"grzx{suffix}")
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    rng = random.Random(0)
    docs = [(n, text(rng, rng.randint(1, 3) * (n % 4 == 0))) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 1), (900, 1), (901, 0), (902, 0), (903, None), (None, 1), (5000, 1)]
    return ToxicityClassifier.fit(
        create_df_with_conflicting_columns(spark, docs + EDGE_CASE_DOCS),
        create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA),
    )


def test_gradient_matches_finite_differences():
    texts = pa.array(["abba cd abba ef gh", "cd ef abba"])
    labels = np.array([True, False])
    settings = NetworkSettings(
        window=4, stride=2, embedding_size=2, hidden_size=3, passes=0
    )
    network = WindowNetwork.fit(texts, labels, settings)
    weights = np.random.default_rng(0).normal(0, 0.5, len(network.weights.values))
    network.weights.values = weights
    loss_args = network.read(texts), np.arange(3), np.array([0, 0, 1]), labels
    base_loss, gradient = network.loss(*loss_args)
    for i in range(len(weights)):
        weights[i] += 1e-7
        numerical_gradient = (network.loss(*loss_args)[0] - base_loss) / 1e-7
        weights[i] -= 1e-7
        assert gradient.values[i] == pytest.approx(numerical_gradient, abs=1e-5)


def test_windows_overlap_and_cover_every_word(classifier):
    features = classifier.network.read(pa.array(["w " * 60, None, "w " * 32, "w"]))
    windows = list(zip(features.window_starts, features.window_stops))
    assert windows == [(0, 32), (27, 59), (54, 60), (60, 92), (92, 93)]


def test_classifies_held_out_texts_accurately(spark, classifier):
    rng = random.Random(1)
    docs_df = create_df(
        spark, [(n, text(rng, 2 * (n % 2))) for n in range(200)], DOCS_SCHEMA
    )
    is_correct = [
        (row["score"] >= 0.5) == row["doc_id"] % 2
        for row in records(classifier.score(docs_df))
    ]
    assert sum(is_correct) >= 196


def test_learns_stem_with_varied_suffixes_from_two_examples():
    rng = random.Random(3)
    labels = np.arange(30) < 2
    texts = pa.array([text(rng, 6 * int(label)) for label in labels])
    network = WindowNetwork.fit(texts, labels, NetworkSettings())
    scores = network.score(pa.array([text(rng, 6 * (n % 2)) for n in range(100)]))
    assert np.mean((scores >= 0.5) == np.arange(100) % 2) >= 0.9


def test_very_long_examples_do_not_dominate_training_sample(spark):
    rng = random.Random(4)
    short_texts = [text(rng, 2 * (n % 2)) for n in range(200)]
    long_texts = [f"{n} {'x' * 130_000}" for n in range(100)]
    docs_df = create_df(spark, list(enumerate(short_texts + long_texts)), DOCS_SCHEMA)
    labels_df = create_df(spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    network = ToxicityClassifier.fit(
        docs_df, labels_df, max_bytes_per_label=2**17
    ).network
    scores = network.score(pa.array([text(rng, 2 * (n % 2)) for n in range(100)]))
    assert np.mean((scores >= 0.5) == np.arange(100) % 2) >= 0.97


def test_detects_toxicity_at_end_of_very_long_text(spark, classifier):
    clean_text = text(random.Random(2), 0, 200_000)
    docs_df = create_df(
        spark, [(0, clean_text), (1, f"{clean_text} GRZXunseen, grzxnew!")], DOCS_SCHEMA
    )
    assert row_multiset(classifier.drop_toxic(docs_df), "doc_id") == {(0,): 1}


def test_edge_case_rows_are_scored_and_preserved(spark, classifier):
    docs_df = create_df_with_conflicting_columns(spark, EDGE_CASE_DOCS)
    scores = {row["doc_id"]: row["score"] for row in records(classifier.score(docs_df))}
    assert scores[900] == scores[901] == scores[902] == 0
    assert row_multiset(classifier.drop_toxic(docs_df)) == row_multiset(docs_df)


def test_untrained_classifier_flags_nothing_as_toxic(spark):
    empty_df = create_df(spark, [], DOCS_SCHEMA)
    untrained = ToxicityClassifier.fit(empty_df, create_df(spark, [], LABELS_SCHEMA))
    assert (
        untrained.drop_toxic(
            create_df(spark, [(1, "grzx " * 500)], DOCS_SCHEMA)
        ).count()
        == 1
    )
    assert untrained.score(empty_df).isEmpty()
