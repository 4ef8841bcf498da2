import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    brute_force_components,
    edited,
    random_words,
    create_df_with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    create_df,
    records,
    session_with_conf,
)
from veilhouse.llm.batches import flatten_lists
from veilhouse.llm.jaccard import drop_near_duplicates, near_duplicates
from veilhouse.llm.signature_tree import find_candidate_pairs, find_similar_pairs


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def is_similar(a: set, b: set, threshold: Fraction = Fraction(4, 5)) -> bool:
    return bool(a) and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_doc = random_words(rng, 150)
    passage = random_words(rng, 70)
    long_doc = random_words(rng, 60_000)
    texts = [edited(rng, base_doc, rng.randint(0, 4)) for _ in range(330)]
    texts += [passage + random_words(rng, rng.randint(0, 30)) for _ in range(40)]
    texts += [long_doc[start : start + 100] for start in range(0, 400, 10)]
    texts += [long_doc, edited(rng, long_doc, 500), ["again"] * 50, ["AGAIN"] * 5]
    # Boundary cases: a Jaccard similarity of 4/5 meets the threshold; 79/99 falls just below it.
    texts += [
        long_doc[1000:1008],
        long_doc[1000:1009],
        long_doc[2000:2083],
        long_doc[2000:2103],
    ]
    texts += [random_words(rng, rng.randint(1, 80)) for _ in range(60)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@settings(max_examples=150, deadline=None)
@given(
    sets=st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    threshold=st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_signature_tree_pairs_match_brute_force(sets, threshold):
    actual = find_similar_pairs(*flatten_lists(pa.array(map(sorted, sets))), threshold)
    pairs = combinations(range(len(sets)), 2)
    expected = [[a, b] for a, b in pairs if is_similar(sets[a], sets[b], threshold)]
    assert sorted(map(sorted, zip(*actual))) == expected


def test_signature_tree_prunes_disjoint_sets():
    left, _ = find_candidate_pairs(
        np.arange(30_000), np.arange(0, 30_001, 100), Fraction(4, 5)
    )
    assert not len(left)


@pytest.mark.parametrize(
    ("odd_rows", "session"),
    [
        ([], {}),
        (EDGE_CASE_DOCS, LARGE_TABLE_CONF | {"spark.veilhouse.blockLoad": "40"}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, odd_rows, session):
    docs = build_corpus() + odd_rows
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text) for _, text in docs]
    expected = brute_force_components(
        ids, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    rows = records(
        near_duplicates(
            create_df_with_conflicting_columns(session_with_conf(spark, session), docs)
        )
    )
    assert row_multiset(rows, "doc_id", "n_links", "component_id") == expected
    assert set(row_multiset(rows, "doc_id", "n_shingles")) == set(
        zip(ids, map(len, shingle_sets))
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_docs = [*EDGE_CASE_DOCS]
    expected_docs.remove((904, "word "))
    expected_docs.remove((905, "a row that comes twice"))
    assert row_multiset(
        drop_near_duplicates(create_df_with_conflicting_columns(spark, EDGE_CASE_DOCS))
    ) == row_multiset(create_df_with_conflicting_columns(spark, expected_docs))


def test_empty_input_has_no_components(spark):
    assert near_duplicates(create_df(spark, [], DOCS_SCHEMA)).isEmpty()
