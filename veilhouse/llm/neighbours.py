"""Approximate maximum inner product search (MIPS) using balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Only the centroids and their graph are held in
memory. A vector near the boundary of several clusters is replicated to each, and a query probes the
lists whose centroids are within a distance ratio of its nearest one. An extra coordinate maps all
vectors onto the unit sphere, where maximising the inner product minimises the distance.

The number of lists to probe depends on the data, so each search calibrates the ratio needed for the
target recall on a sample of its own queries, using brute force as the ground truth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from veilhouse.llm.arrays import (
    slice_by_count,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from veilhouse.llm.batches import Batches, apply_kernel, to_list_array
from veilhouse.llm.centroids import CentroidGraph, fit_balanced_centroids
from veilhouse.llm.saved import load_model, save_model
from veilhouse.llm.vectors import (
    compute_vector_stats,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from veilhouse.sources.scratch import materialize

_HITS_SCHEMA = "query_id long, id long, score double"
_VECTORS_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building and searching the index.

    Centroids are fitted on ``sample_per_list`` vectors per list, capped at ``max_sample_numbers``
    components in total. Every vector is then assigned to up to ``replicas`` lists whose squared
    distance is at most ``replica_ratio`` times the minimum. A task compares about ``block_size``
    queries with the same number of vectors at a time.
    """

    max_lists: int = 4096
    sample_per_list: int = 64
    max_sample_numbers: int = 2**22
    replicas: int = 8
    replica_ratio: float = 1.5
    block_size: int = 2048
    seed: int = 0


class ProbeSettings(NamedTuple):
    """Probe limits and their measured ``recall``, which is None if there are no neighbours."""

    width: int
    ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class PostingIndex:
    """An index of valid vectors and their posting ``lists``. Create it with `build` or `load`."""

    postings: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    own_sizes: np.ndarray
    settings: IndexSettings
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: IndexSettings = IndexSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PostingIndex":
        """Index the rows of ``vectors``.

        Rows are skipped, both here and as queries, if their id is null or their vector is null,
        zero, contains a null or non-finite component, or does not have the most common dimension.
        """
        dimension, n_vectors, max_norm = compute_vector_stats(
            vectors, col(vector_column)
        )
        valid_df = _filter_valid_vectors(vectors, id_column, vector_column, dimension)
        n_lists = min(settings.max_lists, math.ceil(2 * math.sqrt(n_vectors)))
        n_sampled = min(
            n_lists * settings.sample_per_list, settings.max_sample_numbers // dimension
        )
        sample = _sample_by_hash(valid_df, n_sampled, settings.seed, n_vectors)
        points = (
            _augment_vectors(sample["vector"], max_norm)
            if len(sample)
            else np.eye(1, dimension + 1)
        )
        graph = CentroidGraph(
            fit_balanced_centroids(points, max(1, n_lists), settings.seed)
        )

        assign_lists = partial(_assign_inverted_lists, graph, max_norm, settings)
        list_ids = apply_kernel(
            col("vector"), assign_lists, "array<long>", _VECTORS_SLICE_BYTES
        )
        postings = materialize(valid_df.withColumn("lists", list_ids), "postings")
        sizes = np.zeros((2, len(graph.centroids)), np.int64)
        by_list = postings.select(posexplode("lists").alias("choice", "list")).groupBy(
            "list"
        )
        is_nearest = col("choice") == 0
        for list_id, *counts in by_list.agg(
            F.count("*"), count_if(is_nearest)
        ).collect():
            sizes[:, list_id] = counts
        return cls(postings, graph, *sizes, settings, id_column, vector_column)

    def save(self, folder: str) -> None:
        """Write the index to a new folder that `load` can read."""
        arrays = {
            "centroids": self.graph.centroids,
            "sizes": [self.list_sizes, self.own_sizes],
            "columns": [self.id_column, self.vector_column],
        }
        spark = self.postings.sparkSession
        save_model(spark, folder, self.settings, arrays, postings=self.postings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PostingIndex":
        """Load an index written by `save`. Results are identical; postings are read in place."""
        settings, arrays = load_model(spark, folder, IndexSettings)
        postings = spark.read.parquet(f"{folder}/postings")
        graph = CentroidGraph(arrays["centroids"])
        return cls(
            postings, graph, *arrays["sizes"], settings, *arrays["columns"].tolist()
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.97, n_sampled: int = 256
    ) -> ProbeSettings:
        """Find the smallest probe limits that achieve the recall@k on ``n_sampled`` queries."""
        queries_df = self._queries(queries).dropDuplicates(["id"])
        sample = _sample_by_hash(
            queries_df, n_sampled, self.settings.seed, queries_df.count()
        )
        if not len(sample):
            return ProbeSettings(k + 1, 1.0)
        scan = partial(_brute_force_search, sample, k, self.settings.block_size)
        exact_df = _keep_top_k_per_query(
            self.postings.drop("lists").mapInArrow(scan, _HITS_SCHEMA), k
        )
        lists_df = self.postings.join(broadcast(exact_df), "id").withColumn(
            "list", explode("lists")
        )
        ground_truth = (
            lists_df.groupBy("query_id", "rank").agg(collect_set("list")).collect()
        )
        if not ground_truth:
            return ProbeSettings(k + 1, 1.0)

        row_by_id = {
            query_id: row for row, query_id in enumerate(sample["id"].to_pylist())
        }
        width = k + 1
        while True:
            list_ids, ratios = _rank_inverted_lists(
                self.graph, self.own_sizes, k, width, sample["vector"]
            )
            min_ratios = [
                ratios[row_by_id[query_id]][
                    np.isin(list_ids[row_by_id[query_id]], true_lists)
                ].min(initial=np.inf)
                for query_id, _, true_lists in ground_truth
            ]
            ratio = float(np.quantile(min_ratios, recall, method="higher"))
            if math.isfinite(ratio):
                return ProbeSettings(
                    width, ratio, float(np.mean(np.array(min_ratios) <= ratio))
                )
            width = math.ceil(1.25 * width)

    def search(
        self, queries: DataFrame, k: int, reach: ProbeSettings | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, id and exact ``score`` for each query's top ``k`` hits.

        Ties are broken by the smaller id, and a query never matches its own id. It returns ``k``
        rows if that many other vectors exist. Rows are deduplicated by id and vector, and queries
        with the same id share one result list. If ``reach`` is omitted, `calibrate` computes it.
        """
        reach = reach or self.calibrate(queries, k)
        size = self.settings.block_size
        select_lists = partial(
            _select_probe_lists, self.graph, self.own_sizes, k, reach
        )
        list_ids = apply_kernel(
            col("vector"), select_lists, "array<long>", _VECTORS_SLICE_BYTES
        )
        probes_df = materialize(
            self._queries(queries).withColumn("lists", list_ids), "probes"
        )

        # Salt skewed lists: split vectors into shards and queries into blocks; cogroup each pair.
        probe_counts = (
            probes_df.select(explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .collect()
        )
        grid = [
            (i, -(-int(self.list_sizes[i]) // size), -(-count // size))
            for i, count in probe_counts
        ]
        grid = queries.sparkSession.createDataFrame(
            grid, "list long, n_shard long, n_block long"
        )
        grid = broadcast(grid.where("n_shard > 0").coalesce(1))

        def salt_and_group(df: DataFrame, hash_col: str, explode_col: str):
            return (
                df.select("id", "vector", explode("lists").alias("list"))
                .join(grid, "list")
                .withColumn(
                    hash_col, pmod(xxhash64("id", "vector"), col(f"n_{hash_col}"))
                )
                .withColumn(
                    explode_col, explode(sequence(lit(0), col(f"n_{explode_col}") - 1))
                )
                .drop("n_shard", "n_block")
                .groupBy("list", "shard", "block")
            )

        def search_shard(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_top_k(query_table, candidates, k, size)

        cogrouped = salt_and_group(probes_df, "block", "shard").cogroup(
            salt_and_group(self.postings, "shard", "block")
        )
        hits_df = _keep_top_k_per_query(
            cogrouped.applyInArrow(search_shard, _HITS_SCHEMA), k
        )
        return hits_df.select(
            "query_id", "rank", col("id").alias(self.id_column), "score"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        dimension = self.graph.centroids.shape[1] - 1
        return _filter_valid_vectors(
            queries, self.id_column, self.vector_column, dimension
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, dimension: int
) -> DataFrame:
    df = vectors.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    df = df.where(col("id").isNotNull())
    if not df.groupBy("id").count().where("count > 1").isEmpty():
        df = df.distinct()
    return df.where(is_valid_vector(col("vector"), dimension))


def _sample_by_hash(df: DataFrame, n: int, seed: int, n_rows: int) -> pa.Table:
    """Return the ``n`` rows with the smallest hashes, using ``n_rows`` to prefilter the input."""
    uniform = pmod(xxhash64(lit(seed), "id", "vector"), lit(2**53)) / 2**53
    candidates_df = df.where(uniform * n_rows <= 2 * n + 64)
    return candidates_df.orderBy(uniform).limit(n).toArrow()


def _augment_vectors(vectors: pa.Array, longest: float) -> np.ndarray:
    scaled = to_matrix(vectors) / longest
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate])


def _assign_inverted_lists(
    graph: CentroidGraph, longest: float, settings: IndexSettings, vectors: pa.Array
) -> pa.Array:
    """Assign each vector to its nearest list and to nearby lists in directions not yet covered."""
    list_ids, distances = graph.nearest(
        _augment_vectors(vectors, longest), 2 * settings.replicas
    )
    centroids = graph.centroids[list_ids]
    centroid_distances = 2 - 2 * centroids @ centroids.transpose(0, 2, 1)
    selected = distances <= settings.replica_ratio * distances[:, :1]
    for i in range(1, list_ids.shape[1]):
        covered = selected[:, :i] & (
            centroid_distances[:, i, :i] < distances[:, i, None]
        )
        selected[:, i] &= ~covered.any(axis=1) & (
            selected[:, :i].sum(axis=1) < settings.replicas
        )
    return to_list_array(list_ids[selected], lengths_to_offsets(selected.sum(axis=1)))


def _rank_inverted_lists(
    graph: CentroidGraph, own_sizes: np.ndarray, k: int, width: int, queries: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest lists and their distance ratios.

    The ratio is set to 1 until the lists cover ``k`` rows besides the query itself.
    """
    list_ids, distances = graph.nearest(
        np.pad(normalize_rows(to_matrix(queries)), [(0, 0), (0, 1)]), width
    )
    n_preceding = own_sizes[list_ids].cumsum(axis=1) - own_sizes[list_ids]
    return list_ids, np.where(n_preceding <= k, 1, distances / distances[:, :1])


def _select_probe_lists(
    graph: CentroidGraph,
    own_sizes: np.ndarray,
    k: int,
    reach: ProbeSettings,
    queries: pa.Array,
) -> pa.Array:
    list_ids, ratios = _rank_inverted_lists(graph, own_sizes, k, reach.width, queries)
    selected = ratios <= reach.ratio * (1 + 1e-12)
    return to_list_array(list_ids[selected], lengths_to_offsets(selected.sum(axis=1)))


def _search_top_k(
    query_table: pa.Table, candidates: pa.Table, k: int, block_size: int
) -> pa.Table:
    """Return the top ``k`` vectors in ``candidates`` for each query."""
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(candidates):
        query_ids = query_table["id"].to_numpy()
        queries = to_matrix(query_table["vector"])
        ids = candidates["id"].to_numpy()
        vectors = to_matrix(candidates["vector"])
        tolerances = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        for block in slice_by_count(len(queries), block_size // 8):
            scores = queries[block] @ vectors.T
            scores[query_ids[block, None] == ids] = -np.inf
            kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[
                :, -min(k, len(ids))
            ]
            rows, columns = np.nonzero(
                (scores >= (kth_score - tolerances[block])[:, None])
                & (scores > -np.inf)
            )
            # Matrix product rounding depends on position, so rescore each pair deterministically.
            exact = np.empty(len(rows))
            for pairs in slice_by_count(len(rows), block_size):
                exact[pairs] = (
                    queries[block][rows[pairs]] * vectors[columns[pairs]]
                ).sum(axis=1)
            hits.append(
                _select_top_hits(query_ids[block][rows], ids[columns], exact, k)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], ["query_id", "id", "score"]
    )


def _select_top_hits(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    order = np.lexsort([ids, -scores, queries])
    offsets = run_offsets(queries[order])
    top_indices = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return queries[top_indices], ids[top_indices], scores[top_indices]


def _brute_force_search(
    queries: pa.Table, k: int, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Scan a whole partition for the exact top ``k`` hits of each query in a small set."""
    top_hits = _search_top_k(queries, queries[:0], k, size)
    for batch in batches:
        for block in slice_by_count(len(batch), size):
            merged = pa.concat_tables(
                [top_hits, _search_top_k(queries, pa.table(batch[block]), k, size)]
            )
            top_arrays = _select_top_hits(
                *(column.to_numpy() for column in merged.columns), k
            )
            top_hits = pa.table(top_arrays, merged.column_names)
    yield from top_hits.to_batches()


def _keep_top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct hits per query.

    Spark also applies the rank limit before the shuffle. Replicas of a hit get the same rank.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits_df.withColumn("rank", rank).where(col("rank") <= k).distinct()
