"""PII detection and redaction tests.

All addresses and numbers, including their obfuscated forms, are synthetic or reserved for testing.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_df_with_conflicting_columns,
)
from tests.support import row_multiset, create_df, records
from veilhouse.llm.pii import Span, find_pii, redact_pii, redact_text, find_pii_spans


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = "".join(
        str(int(d) * (1 + n % 2)) for n, d in enumerate(digits[::-1])
    )
    return sum(map(int, weighted_digits)) % 10 == 0


def reference_pii_spans(text: str) -> list[Span]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span.start)


TEXT_FRAGMENTS = [
    " ",
    *"@ . - + ( a b.c x@y.z é 0 1 0255 256 1.2 4111 1111 4111111111111111 +1 5550100".split(),
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [
        span for span in find_pii_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ada [at] post [dot] example"),
        ("email", "ada(at)post.example"),
        ("email", "Ada AT post DOT example"),
        ("email", "ada dot quill at mail dot post dot example"),
        ("email", "ada.quill at post.example"),
        ("email", "ada @ post . example"),
        ("email", "ada_at_post_dot_example"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}da\N{FULLWIDTH COMMERCIAL AT}post.example",
        ),
        ("email", "a\N{ZERO WIDTH SPACE}da@po\N{SOFT HYPHEN}st.example"),
        ("email", "\N{LATIN SMALL LIGATURE FI}ona@po\N{COMBINING DIAERESIS}st.example"),
        ("email", "a d a @ p o s t . e x a m p l e"),
        ("email", "ada arroba post punto example"),
        ("ip", "l92.O.2.1O"),
        ("ip", "eins neun zwei Punkt null Punkt zwo Punkt eins fünf"),
        ("ip", "un neuf deux point zéro point deux point six"),
        ("card", "4l11 1I11 llll 1111"),
        ("phone", "plus one two oh two five five five oh one oh oh"),
        ("phone", "más uno dos cero dos, cinco cinco cinco, cero uno cero cero"),
        ("phone", "+1 2O2 555 O1OO"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２．０．２．１７"),
        ("card", "four triple one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one two zero two, five five five, zero one double zero"),
        ("phone", "+1 (202) five five five\N{EN DASH}0100"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    prefix = "\N{GRINNING FACE} o\N{ZERO WIDTH JOINER}h, seven (dot) cats: "
    text = f"{prefix}{disguised}; two more."
    assert find_pii_spans(text) == [
        Span(kind, len(prefix), len(prefix + disguised), disguised=True)
    ]
    assert redact_text(text) == f"{prefix}[{kind.upper()}]; two more."


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product of one or two vectors at noon.",
        "The licence is available at www.post.example, free of charge.",
        "We met at home. Example two: one plus one, someone, anyone.",
        "Oh, un punto de vista: dos o tres arrobas, 10l oil, sept 2024, a b c @ 5 each.",
        "Version 1.2.3, order 4111 1111 1111 1112, host 300.1.2.3, call +1 555.",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_reports_both_overlapping_plain_and_obfuscated_spans():
    text = "müller@post.example"
    assert find_pii_spans(text) == [
        Span("email", 0, 19, True),
        Span("email", 2, 19, False),
    ]
    assert redact_text(text) == "[EMAIL]"


@pytest.mark.parametrize(
    "filler",
    [
        "a",
        "7",
        "1.",
        "1 ",
        "@",
        "+1",
        " at a dot",
        "one ",
        "1l",
        "a @ ",
        "a b @ ",
        "uno ",
    ],
)
def test_redacts_pii_after_long_repetitive_prefix(filler):
    assert redact_text(filler * 100_000 + "; ada@post.example").endswith("; [EMAIL]")


def test_edge_case_rows_pass_through_unchanged(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, [*EDGE_CASE_DOCS, (1, "ada [at] post.example, 192.0.2.1")]
    )
    pii_by_doc_id = {
        row["doc_id"]: row["pii"]
        for row in records(find_pii(docs_df))
        if row["pii"] != []
    }
    assert pii_by_doc_id == {
        1: [Span("email", 0, 21, True)._asdict(), Span("ip", 23, 32)._asdict()]
    }
    assert row_multiset(redact_pii(docs_df)) == row_multiset(
        create_df_with_conflicting_columns(
            spark, [*EDGE_CASE_DOCS, (1, "[EMAIL], [IP]")]
        )
    )
    assert find_pii(create_df(spark, [], DOCS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("EMAIL", "ada&#64;post&#46;example"),
        ("EMAIL", "&#x41;da&commat;post&period;exampl&#101;"),
        ("EMAIL", "ada%40post.example"),
        ("PHONE", "&#43;1&nbsp;202&nbsp;555&nbsp;0100"),
    ],
)
def test_redacts_escaped_pii_including_full_escape_sequences(kind, written):
    template = "R&amp;D &#0;&#1;&#9999999; 5%40 more: {} &#64; noon"
    assert redact_text(template.format(written)) == template.format(f"[{kind}]")
