"""Build clusters of linked rows from candidate groups without emitting the matching pairs.

Both near-duplicate operators assign each row to candidate *groups* so that similar rows share a
group. This module implements the remaining steps for both:

1. Exact duplicates are collapsed into a single weighted *node*.
2. Nodes within half the distance threshold of the same leader are all linked with each other. They
   form a *clique*, whose links are counted without pairwise comparison. This keeps large sets of
   near duplicates cheap.
3. A large group is split into blocks, and each pair of blocks is a *tile* compared by one task.
   The blocks of the group's largest clique are not paired with each other.
4. A pair that shares several groups is counted only in the one with the lowest id. A tile returns
   only a link count per node and a spanning forest, whose connected components are then computed
   in a distributed step.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from veilhouse.llm.arrays import (
    intersection_sizes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from veilhouse.llm.batches import Batches, flatten_lists, rebatch_by_group
from veilhouse.llm.rows import join_annotations
from veilhouse.operators.graph import connected_components
from veilhouse.operators.joins import join_summary, salted_join
from veilhouse.settings import Setting
from veilhouse.sources.scratch import materialize, materialize_and_count

# Target load per block. A node contributes one unit for roughly every thousand features.
BLOCK_LOAD = Setting("spark.veilhouse.blockLoad", 384)
_FEATURES_PER_LOAD = 1024


class SimilarityMeasure(NamedTuple):
    """A strategy for comparing rows.

    ``features`` converts a row's value to a feature array. ``find_links`` takes those arrays and
    returns the indices of every linked pair, once each. ``joins_clique`` checks whether an array is
    close enough to a leader's to join its clique. Clique detection runs only on groups of at least
    ``clique_from`` nodes.
    """

    features: Callable[[Column], Column]
    find_links: Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray]]
    joins_clique: Callable[[Column, Column], Column]
    clique_from: int


def group_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Replace each row's ``digest`` with that digest's minimum key and row count.

    The minimum ``key`` is returned as ``node`` and the row count as ``weight``.
    """
    digest_stats = digests.groupBy("digest").agg(
        F.min("key").alias("node"), count("*").alias("weight")
    )
    annotated = join_summary(
        digests, digest_stats.where("weight > 1"), ["digest"], "weight", "left"
    )
    singleton_defaults = {
        "node": coalesce("node", "key"),
        "weight": coalesce("weight", lit(1)),
    }
    return annotated.withColumns(singleton_defaults).drop("digest")


def find_duplicate_clusters(
    rows: DataFrame,
    exact_duplicates: DataFrame,
    memberships: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and ``is_first`` for every linked row.

    ``rows`` comes from `with_unique_key` and ``exact_duplicates`` from `group_exact_duplicates`.
    ``memberships`` has one row of ``key``, ``weight`` and ``group`` per node and candidate group.
    """
    nodes, n_nodes = _find_candidate_nodes(
        rows, materialize(memberships, "groups"), measure
    )
    cliques = materialize(_assign_cliques(nodes, n_nodes, measure), "cliques")
    block_load = BLOCK_LOAD.of(rows.sparkSession)
    compare_tiles = partial(_find_links_in_tiles, measure.find_links, block_load)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_links = (
        _replicate_to_tiles(nodes, cliques, block_load)
        .repartition(n_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_tiles, "key long, partner long, n_links long")
    )

    clique_sizes = cliques.groupBy("clique").agg(
        count("*").alias("n"), F.sum("weight").alias("total")
    )
    clique_links = join_summary(
        cliques.drop("groups"), clique_sizes.where("n > 1"), ["clique"], "n"
    ).select(
        "key",
        col("clique").alias("partner"),
        (col("total") - col("weight")).alias("n_links"),
    )
    exact_links = exact_duplicates.where("key = node AND weight > 1").select(
        "key", "node", col("weight") - 1
    )
    links, n_links = materialize_and_count(
        tile_links.union(clique_links).union(exact_links)
    )

    components = connected_components(links.select("key", "partner").toDF("src", "dst"))
    node_totals = (
        links.groupBy(col("key").alias("vertex"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "vertex", "left")
        .select(col("vertex").alias("node"), "n_links", coalesce("component", "vertex"))
        .toDF("node", "n_links", "first")
    )
    id_lookup = rows.select(col("key").alias("first"), col("id").alias("component_id"))
    node_clusters = salted_join(
        materialize(node_totals), id_lookup, ["first"], n_rows=n_links
    )
    return salted_join(
        exact_duplicates.select("key", "node"), node_clusters, ["node"]
    ).select(
        "key", "n_links", "component_id", (col("key") == col("first")).alias("is_first")
    )


def get_cluster_columns() -> dict[str, Column]:
    """Return the columns to select after left-joining the output of `find_duplicate_clusters`.

    Unlinked rows default to singleton clusters.
    """
    return {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
        "is_first": coalesce("is_first", lit(True)),
    }


def _find_candidate_nodes(
    rows: DataFrame, memberships: DataFrame, measure: SimilarityMeasure
) -> tuple:
    """Return the nodes that share a group with another node, and their count.

    Each node has its features and the ``leader`` of its largest group, which is null if that group
    is too small for clique detection.
    """
    group_stats = memberships.groupBy("group").agg(
        count("*").alias("n"), F.min("key").alias("leader")
    )
    candidates = join_summary(memberships, group_stats.where("n > 1"), ["group"], "n")
    largest_group_leader = F.min(struct(-col("n"), "leader"))["leader"]
    nodes = candidates.groupBy("key", "weight").agg(
        collect_list("group").alias("groups"),
        when(F.max("n") >= measure.clique_from, largest_group_leader).alias("leader"),
    )
    with_features = join_annotations(rows.select("key", "value"), nodes).withColumn(
        "features", measure.features(col("value"))
    )
    load = ceil(size("features") / _FEATURES_PER_LOAD)
    return materialize_and_count(with_features.drop("value").withColumn("load", load))


def _assign_cliques(
    nodes: DataFrame, n_nodes: int, measure: SimilarityMeasure
) -> DataFrame:
    """Add ``clique``, the key of each node's clique leader or else its own, and drop features."""
    non_leaders = nodes.where("leader != key").select("key", "leader", "features")
    leaders = nodes.select(col("key").alias("leader"), col("features").alias("centre"))
    clique_members = salted_join(
        non_leaders, leaders, ["leader"], n_rows=n_nodes
    ).where(measure.joins_clique(col("features"), col("centre")))
    return (
        nodes.drop("features", "leader")
        .join(
            clique_members.select("key", col("leader").alias("clique")), "key", "left"
        )
        .withColumn("clique", coalesce("clique", "key"))
    )


_TILE_KEYS = ("group", "low", "high")


def _replicate_to_tiles(
    nodes: DataFrame, cliques: DataFrame, block_load: int
) -> DataFrame:
    """Replicate each node to every tile it belongs to."""
    memberships = cliques.select(
        "key", "clique", "load", explode("groups").alias("group")
    )
    core_load = when(col("total") > block_load, col("largest.load")).otherwise(0)
    layouts = (
        memberships.groupBy("group", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.sum("load").alias("total"),
            F.max(struct("load", "clique")).alias("largest"),
        )
        .where("total > largest.load")
        .select(
            "group",
            "total",
            col("largest.clique").alias("core"),
            ceil(core_load / block_load).alias("n_core"),
            ceil((col("total") - core_load) / block_load).alias("n_rest"),
        )
    )
    in_core = (col("clique") == col("core")) & (col("n_core") > 0)
    n_core = col("n_core")
    n_rest = col("n_rest")
    key_hash = xxhash64("key")
    block_assignment = struct(
        "group",
        when(in_core, n_rest + pmod(key_hash, n_core))
        .otherwise(pmod(key_hash, n_rest))
        .alias("block"),
        when(in_core, n_rest).otherwise(n_rest + n_core).alias("n_partners"),
    )
    with_layouts = join_summary(memberships, layouts, ["group"], "total")
    assignments = with_layouts.groupBy("key", "clique").agg(
        collect_list(block_assignment).alias("seats")
    )
    node_columns = "key", "clique", "weight", "load", "features"
    return (
        nodes.drop("groups")
        .join(assignments, "key")
        .select(*node_columns, col("seats.group").alias("groups"), inline("seats"))
        .withColumn("other", explode(sequence(lit(0), col("n_partners") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_partners", "other")
    )


def _find_links_in_tiles(
    find_links: Callable, block_load: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Find links within each tile, processing several small tiles or one large tile at a time."""
    for batch, offsets in rebatch_by_group(
        batches, _TILE_KEYS, "load", block_load // 2
    ):
        key, clique, weight, block, group, low, high = (
            batch[name].to_numpy()
            for name in ("key", "clique", "weight", "block", *_TILE_KEYS)
        )
        left, right = find_links(batch["features"])
        tile = offsets_to_row_indices(offsets)
        is_tile_pair = (tile[left] == tile[right]) & (clique[left] != clique[right])
        is_tile_pair &= (low == high)[left] | (block[left] != block[right])
        left = left[is_tile_pair]
        right = right[is_tile_pair]

        groups, group_offsets = flatten_lists(batch["groups"])
        is_earlier = groups < group[offsets_to_row_indices(group_offsets)]
        n_earlier_shared = intersection_sizes(
            groups[is_earlier],
            lengths_to_offsets(is_earlier)[group_offsets],
            left,
            right,
        )
        left = left[n_earlier_shared == 0]
        right = right[n_earlier_shared == 0]
        if len(left):
            n_links = np.bincount(
                np.r_[left, right], np.r_[weight[right], weight[left]], len(key)
            )
            root_keys = key[_find_component_roots(len(key), left, right)]
            columns = {
                "key": key,
                "partner": root_keys,
                "n_links": n_links.astype(np.int64),
            }
            yield pa.record_batch(columns).filter(n_links > 0)


def _find_component_roots(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component."""
    roots = np.arange(n_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
