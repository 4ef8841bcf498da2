import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    edited,
    null_last,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, records, session_with_conf
from veilhouse.llm.anchors import stretches
from veilhouse.llm.batches import flatten_bytes
from veilhouse.llm.passages import remove_duplicate_passages
from veilhouse.llm.suffix_array import build_suffix_arrays

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=50).map(bytes), min_size=1
)


def reference_passage_dedup(docs: list[tuple], min_length: int) -> Counter:
    """Deduplicate passages by brute force, tracking every sliding window seen so far.

    Returns a multiset of (document ID, removed spans, retained bytes) tuples.
    """
    seen_windows, results = set(), Counter()
    for doc_id, text in sorted(docs, key=lambda doc: null_last(doc[0])):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen_windows:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_length))
            seen_windows.add(data[start : start + min_length])
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results[doc_id, tuple(spans), retained_bytes] += 1
    return results


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_doc = random_words(rng, 300)
    passage = random_words(rng, 40)
    long_doc = random_words(rng, 40_000)
    texts = [edited(rng, base_doc, rng.randint(0, 8)) for _ in range(40)]
    texts += [
        random_words(rng, 25) + passage + random_words(rng, 25) for _ in range(150)
    ]
    texts += [
        long_doc + long_doc[500:900],
        long_doc[30_000:30_700],
        random_words(rng, 10) * 12,
    ]
    texts = [" ".join(words) for words in texts]
    digits = "".join(rng.choices("0123456789", k=400))
    texts += [digits, digits[:99], digits[100:200], digits[200:260], digits[260:320]]
    texts += ["a" * 100, "b" * 101, "c" * 40_000, "\0" * 150, "éè" * 90, "xy" * 51]
    rng.shuffle(texts)
    return [(n * 2**55 - 2**61, text) for n, text in enumerate(texts)]


@settings(max_examples=200, deadline=None)
@given(BYTE_STRINGS_STRATEGY)
def test_suffix_arrays_match_sorted_suffixes(strings):
    data, offsets = flatten_bytes(pa.array(strings))
    assert build_suffix_arrays(data, offsets).tolist() == [
        offset + start
        for offset, string in zip(offsets, strings)
        for start in sorted(range(len(string)), key=lambda start: string[start:])
    ]


@settings(max_examples=200, deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 6))
def test_duplicate_windows_share_an_anchor_and_fall_in_separate_segments(
    strings, ngram_size
):
    anchor_by_window, n_windows = {}, 0
    for doc_index, anchor, start, stop in zip(
        *stretches(pa.array(strings), 6, ngram_size).values()
    ):
        windows = {strings[doc_index][n : n + 6] for n in range(start, stop)}
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        n_windows += len(windows)
    assert n_windows == sum(max(0, len(string) - 5) for string in strings)


@pytest.mark.parametrize(
    ("length", "odd_rows", "session"),
    [
        (100, [], {}),
        (
            17,
            EDGE_CASE_DOCS,
            LARGE_TABLE_CONF | {"spark.veilhouse.suffixGroupBytes": "200"},
        ),
    ],
)
def test_passage_deduplication_matches_brute_force(spark, length, odd_rows, session):
    docs = build_corpus() + odd_rows
    rows = records(
        remove_duplicate_passages(
            create_df_with_conflicting_columns(session_with_conf(spark, session), docs),
            length,
        )
    )
    assert Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
            row["kept"],
        )
        for row in rows
    ) == reference_passage_dedup(docs, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_df(spark, [], DOCS_SCHEMA)).isEmpty()
