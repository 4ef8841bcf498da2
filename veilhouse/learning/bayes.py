"""Naive Bayes over hashed features, implemented with DataFrame aggregations.

The input has one row per feature, holding the feature's hash ``bucket``. Training is a grouped
count and scoring is a join to the model, so both run in Spark's generated code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, log1p, pmod, when

# The model has at most one row per bucket regardless of training set size, so it can be broadcast.
_N_BUCKETS = 2**17
# Cap on the odds that one feature contributes to a label, so noisy features cannot dominate.
_MAX_ODDS = 100
# Log-odds are stored as integer thousandths, so that their sums do not depend on row order.
_SCALE = 1000


def hash_feature(kind: str, *parts: Column | str) -> Column:
    """Hash a feature of the given kind to a non-negative bucket index."""
    return pmod(F.hash(lit(kind), *parts), _N_BUCKETS)


def _train(examples: DataFrame, n_labels: int) -> DataFrame:
    counts = examples.groupBy("label", "bucket").count()
    likelihood = col("count") / F.sum("count").over(Window.partitionBy("label"))

    def compute_weight(label: int) -> Column:
        posterior = F.sum(when(col("label") == label, col("share"))) / F.sum("share")
        return ceil(_SCALE * log1p(_MAX_ODDS * posterior)).alias(f"weight_{label}")

    return (
        counts.withColumn("share", likelihood)
        .groupBy("bucket")
        .agg(*map(compute_weight, range(n_labels)))
    )


def fit_feature_weights(
    features: DataFrame, examples: DataFrame, n_labels: int
) -> tuple[DataFrame, list[Column]]:
    """Fit weights on ``examples`` (``bucket``, zero-based ``label``) and join them to ``features``.

    Returns the weighted features and one aggregate expression per label that scores a group of
    features. The score is the log-likelihood up to a shared constant, or null if none of the
    features occurred with that label in training. Class priors are uniform.
    """
    weighted = features.join(broadcast(_train(examples, n_labels)), "bucket", "left")
    return weighted, [F.sum(f"weight_{label}") / _SCALE for label in range(n_labels)]
