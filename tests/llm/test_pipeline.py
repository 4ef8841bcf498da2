"""End-to-end pipeline tests on a synthetic corpus. The "grzx" prefix marks placeholder toxic words."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    edited,
    random_words,
    tokenize_words,
    write_table,
)
from tests.support import records
from veilhouse.llm.bpe import ByteBpe

pytestmark = pytest.mark.usefixtures("library")

EXTRA_COLUMNS = [name for name in CONFLICTING_COLUMNS if name != "token_ids"]
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in EXTRA_COLUMNS)
)


def run(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> list[dict]:
    write_table(data_dir, "labels", labels, "doc_id long, toxic int")
    return records(
        corpus_pipeline.run(
            spark, write_table(data_dir, "documents", docs, DOCUMENTS_SCHEMA)
        )
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    texts = [random_words(rng, 100) for _ in range(600)]
    toxic_ids = set(range(0, 600, 7))
    for n in toxic_ids:
        texts[n][20:22] = (f"grzx{suffix}" for suffix in random_words(rng, 2))
    texts[9], texts[13] = texts[5], edited(rng, texts[5], 1)
    texts[17][50] = "ada [at] post [dot] example"
    # Document 21 is dropped as toxic before deduplication, so its near-duplicate 29 is retained.
    texts[29] = texts[21][:20] + texts[21][22:]
    docs = [
        (n, " ".join(words), None, "ab"[n % 2], None) for n, words in enumerate(texts)
    ]
    docs += [(*doc, None, None, None) for doc in EDGE_CASE_DOCS]

    rows = run(spark, tmp_path, docs, [(n, int(n in toxic_ids)) for n in range(500)])
    rows_by_id = {row["doc_id"]: row for row in rows}
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(tokenize_words(row["text"]))
    assert not rows_by_id.keys() & {*toxic_ids, 9, 13}
    assert rows_by_id.keys() >= set(range(1, 600, 2)) - toxic_ids - {9, 13}
    assert "[EMAIL]" in rows_by_id[17]["text"] and rows_by_id[17]["n_chars"] == len(
        rows_by_id[17]["text"]
    )
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.15)
    assert [row["n_tokens"] for row in rows if row["doc_id"] == 900] == [0, 0, 0]
    assert sum(row["doc_id"] == 905 for row in rows) == 3
    decoded = ByteBpe.from_file().decode_ids(
        pa.array([row["token_ids"] for row in rows])
    )
    assert decoded.to_pylist() == [row["text"] or "" for row in rows]
    assert list(rows[0])[5:] == [*EXTRA_COLUMNS, "token_ids", "n_tokens"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
