import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import create_df, records
from veilhouse.llm.batches import flatten_bytes
from veilhouse.llm.bpe import ByteBpe

pytestmark = pytest.mark.usefixtures("library")

EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s re l the aaaa 1 22 ! ?! é 王 <|endoftext|> <|endof".split(),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    "text|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe.from_file()


def ids_of(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=250, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY | st.none(), min_size=1, max_size=8))
def test_encoding_matches_reference_tokenizer(ours, library, texts):
    assert ours.encode_texts(pa.array(texts, pa.string())).to_pylist() == ids_of(
        library, texts
    )


def test_encoding_long_fragments_matches_reference_tokenizer(ours, library):
    rng = random.Random(0)
    texts = [char * n for char in "a= \n0é" for n in (47, 48, 49, 1001)]
    texts += ["".join(random_words(rng, 5000)), "".join(rng.choices("acgt", k=20_000))]
    assert ours.encode_texts(pa.array(texts)).to_pylist() == ids_of(library, texts)


def test_splits_word_at_byte_pair_absent_from_vocabulary(ours, library):
    assert not any("qz" in token for token in library.get_vocab())
    assert ours.cuts(*flatten_bytes(pa.array(["aqzet"]))).nonzero()[0].tolist() == [
        0,
        2,
        5,
    ]


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ours, library, ids):
    decoded = ours.decode_ids(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_edge_case_and_long_documents_round_trip(spark, ours, library):
    docs = [*EDGE_CASE_DOCS, (1, " ".join(random_words(random.Random(1), 500_000)))]
    rows = records(
        ours.decode(ours.encode(create_df_with_conflicting_columns(spark, docs)))
    )
    texts = [row["text"] or "" for row in rows]
    assert len(rows) == len(docs)
    assert [row["decoded"] for row in rows] == texts
    assert [row["token_ids"] for row in rows] == ids_of(library, texts)
    assert ours.decode(ours.encode(create_df(spark, [], DOCS_SCHEMA))).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file("word_bpe_49k.json")
