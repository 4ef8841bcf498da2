import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    brute_force_components,
    create_df_with_conflicting_columns,
)
from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    create_df,
    records,
    session_with_conf,
)
from veilhouse.llm.lattice import ROOT_VECTORS, LatticeHash, find_nearest_lattice_points
from veilhouse.llm.vector_dedup import find_near_duplicate_vectors
from veilhouse.llm.vectors import normalize_rows


def make_vectors_with_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_lattice_points(points)
    assert len(ROOT_VECTORS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOT_VECTORS.T).max() <= 1


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(64, 500), (64, 50_000), (300, 10**6)]
)
def test_pairs_at_threshold_collide_and_unrelated_pairs_rarely_do(dimension, n_vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeHash(
        dimension, n_vectors, threshold=0.9, recall=0.99, probes=4, seed=0
    )
    vectors = normalize_rows(rng.normal(size=(1000, dimension)))
    cells = lattice.cells(vectors)
    neighbour_cells = lattice.cells(make_vectors_with_cosine(rng, vectors, 0.9))
    assert (
        np.mean([np.isin(a, b).any() for a, b in zip(cells, neighbour_cells)]) >= 0.975
    )
    assert (
        np.mean([np.isin(a, b).any() for a, b in zip(cells, neighbour_cells[1:])])
        <= 0.03
    )


@pytest.mark.parametrize(
    "session", [{}, LARGE_TABLE_CONF | {"spark.veilhouse.blockLoad": "24"}]
)
def test_components_and_link_counts_match_brute_force(spark, session):
    rng = np.random.default_rng(2)
    random_vectors = normalize_rows(rng.normal(size=(150, 16)))
    chain = [random_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.93))
    duplicates = random_vectors[[1] * 60]
    parts = [
        make_vectors_with_cosine(rng, duplicates, 0.995),
        make_vectors_with_cosine(rng, duplicates[:10], 0.96),
        duplicates[:20] * 3,
    ]
    parts += [
        random_vectors,
        *chain,
        make_vectors_with_cosine(rng, random_vectors[20:50], 0.8999),
    ]
    matrix = rng.permutation(np.vstack(parts)).astype(np.float32)
    ids = [*range(len(matrix))]
    if session:
        ids, matrix = [*ids, 7, None], matrix[[*ids, 7, 8]]

    unit_vectors = normalize_rows(matrix.astype(np.float64))
    adjacency = np.pad(
        unit_vectors @ unit_vectors.T >= 0.9, (0, len(EDGE_CASE_VECTORS))
    )
    rows = [*zip(ids, matrix.tolist()), *EDGE_CASE_VECTORS]
    expected = brute_force_components(
        [row[0] for row in rows], lambda a, b: adjacency[a, b]
    )
    actual = records(
        find_near_duplicate_vectors(
            create_df_with_conflicting_columns(
                session_with_conf(spark, session), rows, VECTORS_SCHEMA
            )
        )
    )
    assert row_multiset(actual, "vec_id", "n_links", "component_id") == expected
    assert sum(row["is_first"] for row in actual) == len({row[2] for row in expected})
    assert {row["key"] for row in actual} == {"x"}


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()
