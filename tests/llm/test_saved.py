"""Tests for model persistence. Texts are synthetic; words starting with "grzx" represent insults."""

import random

import numpy as np
import pytest

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, VECTORS_SCHEMA
from tests.llm.test_language_model import SMALL_MODEL_SETTINGS
from tests.llm.test_toxicity import LABELS_SCHEMA, text
from tests.support import row_multiset, create_df
from veilhouse.llm.language_model import LanguageModel
from veilhouse.llm.neighbours import PostingIndex
from veilhouse.llm.saved import save_model
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.sources.scratch import scratch_scope


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    return create_df(
        spark,
        [(n, text(rng, 2 * (n % 2))) for n in range(40)] + EDGE_CASE_DOCS,
        DOCS_SCHEMA,
    )


def test_saved_language_model_gives_same_scores_after_scratch_cleanup(
    spark, docs, tmp_path
):
    def collect_scores(model: LanguageModel) -> list[float]:
        return sorted(row["score"] for row in model.score(docs).collect())

    with scratch_scope():
        model = LanguageModel.fit(docs.where("doc_id < 30"), SMALL_MODEL_SETTINGS)
        model.save(str(tmp_path))
        expected = collect_scores(model)
    assert collect_scores(LanguageModel.load(spark, str(tmp_path))) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("n_labels", [40, 0])
def test_loaded_classifier_gives_same_scores(spark, docs, tmp_path, n_labels):
    labels_df = create_df(spark, [(n, n % 2) for n in range(n_labels)], LABELS_SCHEMA)
    classifier = ToxicityClassifier.fit(docs, labels_df)
    classifier.save(spark, str(tmp_path))
    loaded = ToxicityClassifier.load(spark, str(tmp_path))
    assert row_multiset(loaded.score(docs)) == row_multiset(classifier.score(docs))


def test_saved_index_gives_same_results_after_scratch_cleanup(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(200, 8))
    vectors_df = create_df(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    ).toDF("number", "direction")
    with scratch_scope():
        index = PostingIndex.build(
            vectors_df, id_column="number", vector_column="direction"
        )
        index.save(str(tmp_path))
        expected = row_multiset(index.search(vectors_df, 3))
    assert (
        row_multiset(PostingIndex.load(spark, str(tmp_path)).search(vectors_df, 3))
        == expected
    )


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, tmp_path):
    save_model(spark, str(tmp_path), SMALL_MODEL_SETTINGS, {})
    with pytest.raises(FileExistsError):
        save_model(spark, str(tmp_path), SMALL_MODEL_SETTINGS, {})
    with pytest.raises(ValueError, match="another kind"):
        PostingIndex.load(spark, str(tmp_path))
