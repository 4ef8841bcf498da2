"""Infer the semantic tag of a source column from its values, regardless of header or position."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from veilhouse.concurrency import repartition_if_skewed
from veilhouse.dataset import Dataset
from veilhouse.functions.logic import explode_rows
from veilhouse.functions.text import is_non_empty
from veilhouse.learning.bayes import hash_feature, fit_feature_weights
from veilhouse.sources.csv_text import parse_values_by_position

# Bucket of a constant feature shared by all values, so exactly the tags seen in training get a score.
_ANY_VALUE = -1


def _first_char_class(text: Column) -> Column:
    """Classify the first character by ASCII range: 0 symbol, 1 digit, 2 upper, 3 lower, else 4."""
    code = F.ascii(text)
    return sum((code >= ord(range_start)).cast("int") for range_start in "0Aa\x80")


def _extract_features(cells: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one ``bucket`` per feature of ``value``: punctuation, length, first and last word."""
    words = cells.withColumns(
        {
            "first_word": substring_index("value", " ", 1),
            "last_word": substring_index("value", " ", -1),
        }
    )
    char_classes = [
        _first_char_class(col(word)) for word in ("first_word", "last_word")
    ]
    buckets = array(
        lit(_ANY_VALUE),
        hash_feature(
            "punctuation",
            *char_classes,
            regexp_replace("value", r"[^\p{Punct}\s]++", "")
        ),
        hash_feature("length", *char_classes, floor(2 * log2(octet_length("value")))),
        hash_feature("first", "first_word"),
        hash_feature("last", "last_word"),
    )
    return words.select(*passthrough_cols, explode(buckets).alias("bucket"))


def predict_tags(
    archive: DataFrame,
    raw: DataFrame,
    dataset: Dataset,
    tags: Mapping[str, str],
    min_values: int = 20,
) -> DataFrame:
    """Predict a tag per archived file and field position with ``min_values`` or more values.

    Only non-empty values count. The model is trained on the values of the tagged columns of
    ``raw``. ``predicted_tag`` is null if there is no training data.
    """
    tagged_columns = [name for name in dataset.columns if name in tags]
    candidates = sorted({tags[name] for name in tagged_columns})
    features = _extract_features(
        parse_values_by_position(archive), "file_id", "field_no"
    )
    best_tag = lit(None).cast("string")
    if candidates:
        labelled = explode_rows(
            {"label": candidates.index(tags[name]), "value": col(name)}
            for name in tagged_columns
        )
        examples = (
            repartition_if_skewed(raw)
            .select(labelled)
            .where(is_non_empty(col("value")))
        )
        features, scores = fit_feature_weights(
            features, _extract_features(examples, "label"), len(candidates)
        )
        scored_tags = [
            when(score.isNotNull(), struct(score, lit(tag).alias("tag")))
            for score, tag in zip(scores, candidates)
        ]
        best_tag = array_max(array(*scored_tags))["tag"]
    fields = features.groupBy("file_id", "field_no").agg(
        count_if(col("bucket") == _ANY_VALUE).alias("n_values"),
        best_tag.alias("predicted_tag"),
    )
    return fields.where(col("n_values") >= min_values)
