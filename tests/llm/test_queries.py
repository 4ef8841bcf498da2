"""Check every query on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import brute_force_components
from tests.llm.test_passages import reference_passage_dedup
from tests.llm.test_pii import reference_pii_spans
from tests.support import row_multiset, records, session_with_conf
from veilhouse.llm import queries, queries_sql

QUERIES_WITH_SQL = {
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.near_duplicate_texts: queries_sql.NEAR_DUPLICATE_TEXTS,
    queries.archive_round_trip: queries_sql.ARCHIVE_ROUND_TRIP,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.nearest_neighbours,
    queries.personal_data_spans,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
]


@pytest.fixture(scope="module")
def folder(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def result(spark, data_root, folder):
    """Run the queries concurrently. The classifier needs the labels from the larger sample."""

    def run_query(query) -> list[dict]:
        data_dir = data_root / "sf0.1" if query is queries.toxicity_scores else folder
        return records(query(session_with_conf(spark, {}), str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
        }
        yield lambda query: futures[query].result()


def column(folder: Path, table: str, key_column: str, value_column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(
                folder / f"{table}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result, folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = connection.sql(QUERIES_WITH_SQL[query]).to_arrow_table()
    columns = expected.column_names
    assert sorted(row_multiset(result(query), *columns).elements()) == [
        tuple(
            pytest.approx(value, rel=1e-9) if type(value) is float else value
            for value in row
        )
        for row in sorted(row_multiset(expected.to_pylist(), *columns))
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(result):
    held_out = [row for row in result(queries.language_model_scores) if row["held_out"]]
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) >= 0.9


def test_toxicity_classifier_meets_held_out_recall_and_precision_targets(
    result, data_root
):
    labels = column(data_root / "sf0.1", "labels", "doc_id", "toxic")
    held_out = [row for row in result(queries.toxicity_scores) if row["held_out"]]
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in held_out
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) >= 0.85
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) >= 0.85


def test_tokens_match_reference_tokenizer(result, folder, library):
    expected = Counter()
    for doc_id, text in column(folder, "documents", "doc_id", "text").items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected[doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode())] += 1
    columns = "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    assert row_multiset(result(queries.token_round_trip), *columns) == expected


def test_nearest_neighbours_meet_recall_target(result, folder):
    vectors = column(folder, "embeddings", "vec_id", "embedding")
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()])
    scores = np.where(np.eye(len(ids)), -np.inf, matrix @ matrix.T)
    nearest = zip(ids, ids[np.argsort(-scores, axis=1)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in nearest
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    actual = row_multiset(result(queries.nearest_neighbours), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_plain_pii_spans_match_reference_patterns(result, folder):
    expected = Counter()
    for doc_id, text in column(folder, "documents", "doc_id", "text").items():
        spans_text = ",".join(
            f"{span.kind}:{span.start}:{span.end}" for span in reference_pii_spans(text)
        )
        counts = map(spans_text.count, ("email", "ip", "card", "phone"))
        expected[doc_id, *counts, sha256(spans_text.encode()), spans_text] += 1
    columns = "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    assert row_multiset(result(queries.personal_data_spans), *columns) == expected


def test_embedding_components_match_brute_force(result, folder):
    vectors = column(folder, "embeddings", "vec_id", "embedding")
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    actual = row_multiset(
        result(queries.near_duplicate_embeddings), "vec_id", "n_links", "component_id"
    )
    assert actual == brute_force_components([*vectors], lambda a, b: adjacency[a, b])


def test_repeated_passages_match_brute_force(result, folder):
    texts = column(folder, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, spans, deduplicated in reference_passage_dedup(
            [*texts.items()], 100
        )
    )
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert row_multiset(result(queries.repeated_passages), *columns) == expected
