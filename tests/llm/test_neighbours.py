from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    create_df_with_conflicting_columns,
)
from tests.support import create_df, records, sorted_tuples
from veilhouse.llm.centroids import CentroidGraph, fit_balanced_centroids
from veilhouse.llm.neighbours import IndexSettings, PostingIndex
from veilhouse.llm.vectors import normalize_rows


def test_clusters_stay_balanced_on_skewed_data():
    rng = np.random.default_rng(0)
    points = normalize_rows(
        np.vstack([rng.normal(5, 0.3, (3000, 8)), rng.normal(size=(1000, 8))])
    )
    cluster_sizes = np.bincount(
        (points @ fit_balanced_centroids(points, 40, seed=0).T).argmax(axis=1)
    )
    assert len(cluster_sizes) == 40 and cluster_sizes.max() <= 200


def test_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(600, 12)))
    points = normalize_rows(rng.normal(size=(200, 12)))
    graph = CentroidGraph(centroids)
    ground_truth = np.argsort(-points @ centroids.T, axis=1)
    assert (graph.nearest(points, 16)[0][:, 0] == ground_truth[:, 0]).mean() >= 0.99
    assert (graph.nearest(points[:5], 600)[0] == ground_truth[:5]).all()


def test_recall_against_brute_force_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(3000, 16)) * rng.uniform(0.2, 3, (3000, 1))).astype(
        np.float32
    )
    matrix[1::3] = matrix[1]
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = PostingIndex.build(vectors_df, IndexSettings(block_size=128))
    queries_df = vectors_df.where(col("vec_id") % 5 == 0)
    calibration = index.calibrate(queries_df, 10, n_sampled=100)
    results_by_query = defaultdict(list)
    for row in records(index.search(queries_df, 10, calibration).orderBy("rank")):
        results_by_query[row["query_id"]].append(row)

    hits, matrix_f64 = 0, matrix.astype(np.float64)
    for query_id in range(0, 3000, 5):
        scores = (matrix_f64 * matrix_f64[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ids = [row["vec_id"] for row in results_by_query[query_id]]
        assert [row["rank"] for row in results_by_query[query_id]] == list(range(1, 11))
        assert [row["score"] for row in results_by_query[query_id]] == scores[
            ids
        ].tolist()
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += np.isin(ids, np.argsort(-scores, kind="stable")[:10]).sum()
    assert hits / 6000 >= 0.9 and calibration.recall >= 0.97
    assert index.own_sizes.sum() == 3000 < index.list_sizes.sum()


def test_search_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    def make_axis_vector(scale: float) -> list[float]:
        return [scale] + [0.0] * 15

    valid_rows = [
        (1, make_axis_vector(1)),
        (3, make_axis_vector(2)),
        (2, make_axis_vector(2)),
        (2, make_axis_vector(2)),
        (4, make_axis_vector(-1)),
    ]
    vectors_df = create_df_with_conflicting_columns(
        spark,
        [*valid_rows, (None, make_axis_vector(9)), *EDGE_CASE_VECTORS],
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.where("vec_id IS NULL OR vec_id NOT IN (3, 4)")
    assert sorted_tuples(PostingIndex.build(vectors_df).search(queries_df, 20)) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, 4, -2.0)],
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert PostingIndex.build(empty_df).search(empty_df, 5).isEmpty()
