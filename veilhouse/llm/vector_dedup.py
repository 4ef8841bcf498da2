"""Find near-duplicate embeddings using lattice LSH candidates and exact cosine verification."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    explode,
    lit,
    sqrt,
    xxhash64,
    zip_with,
)

from veilhouse.llm.batches import apply_kernel, to_list_array
from veilhouse.llm.lattice import LatticeHash
from veilhouse.llm.linking import (
    SimilarityMeasure,
    get_cluster_columns,
    group_exact_duplicates,
    find_duplicate_clusters,
)
from veilhouse.llm.rows import join_annotations, with_unique_key, unpack_rows
from veilhouse.llm.vectors import (
    compute_vector_stats,
    is_valid_vector,
    to_matrix,
    squared_norm,
    normalize_rows,
)

# Tolerance well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link rows with a cosine similarity of at least ``threshold`` and add cluster columns.

    - ``n_links``: the number of other rows linked directly.
    - ``component_id``: the smallest id in the row's connected component, including its own.
    - ``is_first``: true for exactly one row per component, whose id is the ``component_id``.

    No pair below the threshold is linked. A pair exactly at it is found with probability
    ``recall``, and more similar pairs almost surely. Each hash table assigns a vector to
    ``probes`` cells.

    Vectors that are null, zero, contain a null or non-finite element, or do not have the most
    common dimension are never linked. Rows with duplicate or null ids are processed normally;
    null ids sort last.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and a probe at least")
    keyed_df = with_unique_key(vectors, id_column, col(vector_column))
    vector = col("value")
    dimension, n_vectors, _ = compute_vector_stats(keyed_df, vector)
    valid_df = keyed_df.where(is_valid_vector(vector, dimension)).select("key", "value")
    digest = concat_ws(":", xxhash64(vector), xxhash64(lit(1), vector))
    duplicate_groups = group_exact_duplicates(valid_df.withColumn("digest", digest))

    lattice = LatticeHash(dimension, n_vectors, threshold, recall, probes, seed)
    cells = apply_kernel(vector, partial(_hash_to_cells, lattice), "array<long>")
    memberships = duplicate_groups.where("key = node").select(
        "key", "weight", explode(cells).alias("group")
    )
    half_angle = math.acos(threshold) / 2
    measure = SimilarityMeasure(
        features=lambda value: value,
        find_links=partial(_find_similar_vector_pairs, threshold),
        joins_clique=lambda left, right: _cosine_similarity(left, right)
        >= math.cos(half_angle) + _MARGIN,
        clique_from=2,
    )
    clusters = find_duplicate_clusters(keyed_df, duplicate_groups, memberships, measure)
    return unpack_rows(
        join_annotations(keyed_df, clusters, "left"), **get_cluster_columns()
    )


def _hash_to_cells(lattice: LatticeHash, vectors: pa.Array) -> pa.Array:
    cells = lattice.cells(normalize_rows(to_matrix(vectors)))
    return to_list_array(cells.ravel(), np.arange(0, cells.size + 1, cells.shape[1]))


def _find_similar_vector_pairs(
    threshold: float, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    matrix = to_matrix(vectors)
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    left, right = np.nonzero(np.triu(cosines >= threshold - _MARGIN, 1))
    # Rounding in a matrix product depends on position, so recompute borderline pairs individually.
    is_similar = cosines[left, right] >= threshold + _MARGIN
    for pair in np.flatnonzero(~is_similar):
        a, b = matrix[left[pair]], matrix[right[pair]]
        is_similar[pair] = (a * b).sum() / (
            math.hypot(*a) * math.hypot(*b)
        ) >= threshold
    return left[is_similar], right[is_similar]


def _cosine_similarity(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return dot / sqrt(squared_norm(left)) / sqrt(squared_norm(right))
