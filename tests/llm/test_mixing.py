from collections import Counter

import pytest

from tests.llm.corpus import create_df_with_conflicting_columns
from tests.support import (
    LARGE_TABLE_CONF,
    row_multiset,
    create_df,
    records,
    session_with_conf,
)
from veilhouse.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"


def values_by_source(rows: list[dict], column: str) -> dict:
    return {row["source"]: row[column] for row in rows}


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF])
def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, settings):
    # Weights are assigned in code point order: Z=1, a=2, b=3, é=1, null=2. Source "a" only
    # exceeds its cap after the excess from "b" is redistributed.
    sizes = {"a": 80, "Z": 400, "b": 10, "é": 210, None: 300}
    docs = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    spark = session_with_conf(spark, settings | {"spark.sql.adaptive.enabled": "false"})
    plan = records(
        plan_mix(create_df_with_conflicting_columns(spark, docs, SCHEMA), (1, 2, 3))
    )
    assert values_by_source(plan, "source_size") == sizes
    assert values_by_source(plan, "target") == {
        "Z": 182.5,
        "a": 240,
        "b": 30,
        "é": 182.5,
        None: 365,
    }
    assert (
        values_by_source(plan, "copies")["a"]
        == values_by_source(plan, "copies")["b"]
        == 3
    )


def test_copy_counts_match_sampling_rate_and_are_deterministic(spark):
    docs_df = create_df(
        spark,
        [(n, "a b c", "rare" if n % 5 == 0 else "hot") for n in range(9000)],
        SCHEMA,
    )
    weights = {"rare": 1, "hot": 1}
    plan = records(plan_mix(docs_df, weights))
    assert set(row_multiset(plan, "source", "copies")) == {
        ("rare", 2),
        ("rare", 3),
        ("hot", 0),
        ("hot", 1),
    }
    mixed_rows = records(mix_sources(docs_df.repartition(5), weights))
    assert row_multiset(mixed_rows, "doc_id") == +Counter(
        {(row["doc_id"],): row["copies"] for row in plan}
    )
    assert [*row_multiset(mixed_rows, "source").values()] == pytest.approx(
        [4500, 4500], rel=0.03
    )
    assert row_multiset(
        mix_sources(docs_df, weights, seed=1), "doc_id"
    ) != row_multiset(mixed_rows, "doc_id")


def test_small_sources_are_within_tolerance_of_targets(spark):
    docs_df = create_df(
        spark, [(n, "w " * (1 + n % 37), f"s{n % 30}") for n in range(1200)], SCHEMA
    )
    plan = records(plan_mix(docs_df, (1, 2, 3)))
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert dict(sampled_sizes) == pytest.approx(
        values_by_source(plan, "target"), rel=0.1
    )


def test_handles_edge_case_rows_and_sources(spark):
    docs = [(1, None, "a"), (None, "w " * 10**6, "a"), (2, "", "a"), (2, "", "a")]
    excluded_docs = [(3, " ", "wordless"), (4, "w " * 10**6, "unnamed")]
    mixed_df = mix_sources(
        create_df_with_conflicting_columns(spark, docs + excluded_docs, SCHEMA),
        {"a": 1, "wordless": 5, None: 1},
    )
    assert row_multiset(mixed_df) == row_multiset(
        create_df_with_conflicting_columns(spark, docs * 2, SCHEMA)
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert mix_sources(empty_df, (1, 2)).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(empty_df, {"a": -1})
