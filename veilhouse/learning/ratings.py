"""Impute missing ratings from the public text of reviews."""

import logging
from collections.abc import Mapping
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    right,
)

from veilhouse.concurrency import repartition_if_skewed
from veilhouse.learning.bayes import hash_feature, fit_feature_weights
from veilhouse.presets import RATING_SCALE
from veilhouse.reports.ratings import valid_rating
from veilhouse.sources.scratch import materialize_measuring

log = logging.getLogger(__name__)


class ImputationResult(NamedTuple):
    """The predictions, and the mean absolute errors on the held-out reviews, if there are any."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def _extract_features(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one ``bucket`` per unigram and bigram. Bigrams capture negation, as in "no trouble"."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}']+|\p{So}"), 0)
    per_word = reviews.withColumn("words", words).select(
        *passthrough_cols, "words", posexplode_outer("words").alias("position", "word")
    )
    next_word = get("words", col("position") + 1)
    buckets = array(
        hash_feature("word", "word"), hash_feature("pair", "word", next_word)
    )
    return per_word.select(*passthrough_cols, explode(buckets).alias("bucket"))


def _predict(
    targets: DataFrame, training: DataFrame, counts: Mapping[int, int]
) -> DataFrame:
    """Predict the posterior mean rating given the text, using ``counts`` as the class priors."""
    label = array_position(lit(list(counts)), col("known_rating")) - 1
    examples = _extract_features(
        repartition_if_skewed(training).withColumn("label", label), "label"
    )
    features, scores = fit_feature_weights(
        _extract_features(targets, "review_id", "known_rating"), examples, len(counts)
    )
    score_cols = [f"score_{stars}" for stars in counts]
    scored = features.groupBy("review_id", "known_rating").agg(
        *[
            coalesce(score, lit(0.0)).alias(name)
            for score, name in zip(scores, score_cols)
        ]
    )
    max_score = array_max(array(*score_cols))
    weights = {
        stars: counts[stars] * exp(col(name) - max_score)
        for stars, name in zip(counts, score_cols)
    }
    expected = sum(stars * weight for stars, weight in weights.items()) / sum(
        weights.values()
    )
    return scored.withColumn("predicted_rating", F.round(expected, 6))


def impute(current_reviews: DataFrame) -> ImputationResult:
    """Predict a rating for each review that lacks a valid one, and for each held-out review.

    Rated reviews whose id ends in 0 or 1 are held out of training, to compare the model with a
    baseline that always predicts the training mean. A prediction is the expected rating given
    the title and content, or the midpoint of the scale if there is no training data.
    """
    min_rating, max_rating = RATING_SCALE
    known_rating = col("known_rating")
    is_training = known_rating.isNotNull() & ~right("review_id", lit(1)).isin("0", "1")
    texts = current_reviews.select(
        "review_id",
        valid_rating().alias("known_rating"),
        concat_ws(" ", "review_title", "review_content").alias("text"),
    )
    scale = range(min_rating, max_rating + 1)
    reviews, *class_counts = materialize_measuring(
        texts, *[count_if(is_training & (known_rating == stars)) for stars in scale]
    )
    targets = reviews.where(~is_training)
    if counts := {stars: n for stars, n in zip(scale, class_counts) if n}:
        baseline = fmean(scale, weights=class_counts)
        predicted = _predict(targets, reviews.where(is_training), counts)
    else:
        baseline = fmean(scale)
        predicted = targets.withColumn("predicted_rating", lit(baseline))

    predictions, model_error, baseline_error = materialize_measuring(
        predicted.select("review_id", known_rating, "predicted_rating"),
        avg(F.abs(known_rating - col("predicted_rating"))),
        avg(F.abs(known_rating - baseline)),
    )
    log.info(
        "held-out mean absolute error: model %s, baseline %s",
        model_error,
        baseline_error,
    )
    return ImputationResult(predictions, model_error, baseline_error)
