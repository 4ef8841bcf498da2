"""Connected components and shortest paths for an undirected graph of ``(src, dst)`` edges.

Each iteration is materialized to shared scratch storage, so losing an executor costs at most that
iteration. The number of iterations is logarithmic rather than linear in the length of a chain.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, xxhash64

from veilhouse.functions.logic import explode_rows
from veilhouse.operators.joins import lookup_join, estimate_row_bytes, salted_join
from veilhouse.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_measuring,
)

# A search that has not converged after this many iterations recurses on the core graph, provided
# the core retains at most this fraction of the arcs. Neither setting affects the result.
_STEPS_BEFORE_SHORTCUTS = 4
_MAX_CORE_FRACTION = 0.75


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = col("src"), col("dst")
    directions = [{"src": src, "dst": dst}, {"src": dst, "dst": src}]
    return edges.where(src != dst).select(explode_rows(directions)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``vertex`` with its ``component`` (minimum vertex ID) and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every vertex into the neighbour with the lowest hash,
    shrinking the graph by a constant factor, until no edges remain.
    """
    arcs, n_arcs = materialize_and_count(_symmetrize_edges(edges))
    n_rows, levels = n_arcs, []
    while n_arcs or not levels:
        ranked = [
            struct(
                xxhash64(lit(len(levels)), endpoint).alias("rank"),
                col(endpoint).alias("id"),
            )
            for endpoint in ("src", "dst")
        ]
        leader = F.min(least(*ranked))["id"].alias("leader")
        leaders = arcs.groupBy(col("src").alias("vertex")).agg(leader)
        size_expr = coalesce(F.sum(estimate_row_bytes(leaders.schema)), lit(0))
        leaders, n_bytes = materialize_measuring(leaders, size_expr)
        levels.append((leaders, n_bytes))
        joined = arcs.where(col("src") < col("dst"))
        for endpoint in ("src", "dst"):
            lookup = leaders.toDF(endpoint, f"{endpoint}_leader")
            joined = lookup_join(joined, lookup, [endpoint], "inner", n_bytes, n_arcs)
        contracted = joined.select("src_leader", "dst_leader").toDF("src", "dst")
        arcs, n_arcs = materialize_and_count(_symmetrize_edges(contracted))

    roots, n_bytes = levels.pop()
    for leaders, n_level_bytes in reversed(levels):
        lookup = roots.toDF("leader", "root")
        resolved = lookup_join(leaders, lookup, ["leader"], "left", n_bytes, n_rows)
        roots = resolved.select("vertex", coalesce("root", "leader").alias("leader"))
        n_bytes = n_level_bytes
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    # There are at most half as many components as vertices, so n_bytes is still an upper bound.
    return lookup_join(roots, components, ["leader"], "inner", n_bytes, n_rows).drop(
        "leader"
    )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``vertex`` with the ``distance`` and ``label`` of its nearest source.

    ``sources`` has one ``label`` per ``vertex``. Ties are broken by the smallest label.
    Chains and trees of any depth converge in few iterations; only meshes need one per BFS level.
    """
    initial_distances = materialize(
        sources.select("vertex", lit(0).alias("distance"), "label")
    )
    arcs, n_arcs = materialize_and_count(
        _symmetrize_edges(edges).withColumn("length", lit(1))
    )
    return _search(arcs, n_arcs, initial_distances)


def _search(arcs: DataFrame, n_arcs: int, initial_distances: DataFrame) -> DataFrame:
    """Propagate distances along shortcut arcs until they converge."""
    sources = initial_distances.select("vertex")
    shortcuts = _build_shortcuts(arcs, n_arcs, sources)
    distances = initial_distances.withColumn("improved", lit(True))
    for iteration in count(1):
        distances, n_improved = _relax(distances, shortcuts, n_arcs)
        if not n_improved:
            return distances.drop("improved")
        if iteration == _STEPS_BEFORE_SHORTCUTS:
            # Pruning leaves reduces many branch vertices to degree 2, forming new chains.
            core, n_core_arcs = materialize_and_count(
                _build_core_graph(shortcuts, n_arcs, sources)
            )
            if n_core_arcs <= _MAX_CORE_FRACTION * n_arcs:
                distances = _search(core, n_core_arcs, initial_distances).withColumn(
                    "improved", lit(True)
                )


def _relax(
    distances: DataFrame, shortcuts: DataFrame, n_arcs: int
) -> tuple[DataFrame, int]:
    """Relax the arcs of ``improved`` vertices; return the new distances and how many improved."""
    frontier = distances.where("improved").withColumnRenamed("vertex", "dst")
    candidates = salted_join(shortcuts, frontier, ["dst"], n_rows=n_arcs).select(
        col("src").alias("vertex"),
        (col("distance") + col("length")).alias("distance"),
        "label",
        "improved",
    )
    current = distances.withColumn("improved", lit(False))
    shortest = F.min(struct("distance", "label", "improved")).alias("winner")
    updated = current.unionByName(candidates).groupBy("vertex").agg(shortest)
    return materialize_measuring(
        updated.select("vertex", "winner.*"), count_if("improved")
    )


def _find_vertices_by_degree(
    arcs: DataFrame, degree: int, excluded: DataFrame
) -> DataFrame:
    """Return ``vertex`` and ``count`` for vertices of the given ``degree`` not in ``excluded``."""
    degrees = arcs.groupBy(col("src").alias("vertex")).count()
    return degrees.where(col("count") == degree).join(excluded, "vertex", "left_anti")


def _build_core_graph(
    shortcuts: DataFrame, n_arcs: int, sources: DataFrame
) -> DataFrame:
    """Return the shortest arcs between branch vertices and sources, preserving their distances."""
    endpoint_arcs = shortcuts.where(~col("src_inner") & (col("src") != col("dst")))
    core = materialize(
        endpoint_arcs.groupBy("src", "dst").agg(F.min("length").alias("length"))
    )
    leaves = _find_vertices_by_degree(core, 1, sources)
    for endpoint in ("src", "dst"):
        core = salted_join(
            core, leaves.toDF(endpoint, "degree"), [endpoint], "left_anti", n_arcs
        )
    return core


def _build_shortcuts(arcs: DataFrame, n_arcs: int, sources: DataFrame) -> DataFrame:
    """Extend every arc to the end of its chain by path doubling.

    A chain is a path through inner vertices, which have degree 2 and are not in ``sources``.
    Each arc extends to a single path, so the row count never grows.
    """
    inner_vertices = _find_vertices_by_degree(arcs, 2, sources)
    for endpoint in ("src", "dst"):
        joined = salted_join(
            arcs, inner_vertices.toDF(endpoint, "degree"), [endpoint], "left", n_arcs
        )
        arcs = joined.withColumn(f"{endpoint}_inner", col("degree").isNotNull()).drop(
            "degree"
        )
    single_hop_cols = {"second": col("dst"), "penultimate": col("src")}
    paths, n_active = materialize_measuring(
        arcs.withColumns(single_hop_cols), count_if("dst_inner")
    )

    while n_active:
        head = paths.where("dst_inner").alias("head")
        tail = paths.where("src_inner").alias("tail")
        join_condition = (col("head.dst") == col("tail.src")) & (
            col("head.penultimate") != col("tail.second")
        )
        extended = head.join(tail, join_condition).select(
            *[f"head.{name}" for name in ("src", "src_inner", "second")],
            *[f"tail.{name}" for name in ("dst", "dst_inner", "penultimate")],
            (col("head.length") + col("tail.length")).alias("length"),
        )
        prev_n_active = n_active
        paths, n_active = materialize_measuring(
            paths.where("NOT dst_inner").unionByName(extended), count_if("dst_inner")
        )
        if n_active == prev_n_active:
            # Only cycles of inner vertices remain, and they are unreachable from any source.
            break
    return paths.where("NOT dst_inner").select("src", "src_inner", "dst", "length")
