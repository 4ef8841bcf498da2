"""Tests for the corpus CLI using Parquet input and output. All texts and addresses are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import DOCS_SCHEMA, VECTORS_SCHEMA, write_table
from tests.support import sorted_tuples, values
from veilhouse.llm.cli import main

TEXTS = [(1, "write to ada@post.example", "a"), (2, "Write to ada@post.example", "b")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command and reads its output. ``./`` expands to ``tmp_path``."""
    write_table(tmp_path, "docs", TEXTS, f"{DOCS_SCHEMA}, source string")

    def run_command(command: str, subdir: str = ""):
        args = command.replace("./", f"{tmp_path}/").split()
        main(args)
        return spark.read.parquet(f"{args[2]}/{subdir}")

    return run_command


def test_commands_can_be_chained(run, library):
    run("dedup ./docs.parquet ./unique")
    run("redact ./unique ./clean")
    assert values(run("encode ./clean ./ids"), "token_ids") == [
        library.encode("write to [EMAIL]").ids
    ]
    assert values(run("decode ./ids ./texts"), "decoded") == ["write to [EMAIL]"]
    with pytest.raises(AnalysisException, match="already exists"):
        run("redact ./unique ./clean")


def test_mix_includes_only_weighted_sources(run):
    assert values(run("mix ./docs.parquet ./out --weight b 1"), "doc_id") == [2, 2]


def test_cut_repeats_removes_duplicate_passages(run):
    deduplicated_texts = values(
        run("cut-repeats ./docs.parquet ./out --min-length 10"), "kept"
    )
    assert deduplicated_texts == [b"W", b"write to ada@post.example"]


def test_models_train_on_separate_table(run, tmp_path):
    # "grzx" is a placeholder for a toxic word.
    examples = [(n, f"{'grzx' if n % 2 else 'write to'} w{n}") for n in range(40)]
    write_table(tmp_path, "known", examples, DOCS_SCHEMA)
    write_table(
        tmp_path, "labels", [(n, n % 2) for n in range(40)], "doc_id long, toxic int"
    )
    write_table(tmp_path, "new", [(1, "write to me"), (2, "grzx you")], DOCS_SCHEMA)
    train_option = "--train ./known.parquet"
    assert sorted_tuples(
        run(f"score ./new.parquet ./a {train_option}"), "doc_id", "n_known"
    ) == [(1, 3), (2, 2)]
    non_toxic_df = run(
        f"detox ./new.parquet ./b {train_option} --labels ./labels.parquet"
    )
    assert values(non_toxic_df, "doc_id") == [1]

    run("fit-language ./known.parquet ./language", "parameters")
    scores_df = run("score ./new.parquet ./c --model ./language")
    assert sorted_tuples(scores_df, "doc_id", "n_known") == [(1, 3), (2, 2)]
    run(
        "fit-toxicity ./known.parquet ./toxicity --labels ./labels.parquet",
        "parameters",
    )
    assert values(run("detox ./new.parquet ./d --model ./toxicity"), "doc_id") == [1]


def test_searches_and_groups_vectors(run, tmp_path):
    write_table(
        tmp_path,
        "v",
        [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])],
        VECTORS_SCHEMA,
    )
    result_df = run("search ./v.parquet ./found --queries ./v.parquet --nearest 1")
    assert sorted_tuples(result_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]
    run("index ./v.parquet ./index", "postings")
    indexed_result_df = run(
        "search ./index ./again --indexed --queries ./v.parquet --nearest 1"
    )
    assert sorted_tuples(indexed_result_df, "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert values(run("group-vectors ./v.parquet ./groups"), "component_id") == [
        1,
        1,
        3,
    ]


def test_fetch_resolves_revisit_record_payload(run, tmp_path):
    pages = [(n, f"http://site.example/{n}", "<p>" * 50) for n in (1, 2)]
    write_table(tmp_path, "pages", pages, "page_id long, url string, html string")
    assert run("archive ./pages.parquet ./warc", "index").count() == 2
    result_df = run("fetch ./warc ./out --where page_id=2")
    assert sorted_tuples(result_df, "page_id", "refers_to", "payload") == [
        (2, 1, b"<p>" * 50)
    ]
