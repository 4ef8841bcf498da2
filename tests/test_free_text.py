"""Tests for PII in public free-text fields. All names and addresses are synthetic."""

import hashlib

from tests.support import review, create_stored_df, sorted_tuples
from veilhouse.operators.free_text import scrub_texts
from veilhouse.reports.exposure import find_reversible_email_hashes

# Each case is (input text, expected text with "#" for each redaction, reviewer column overrides).
CASES = [
    (
        "To annabel.müller@post.example.",
        "To #.",
        {"email_address": "annabel.müller@post.example"},
    ),
    (
        "I am O'Hara@post.example!",
        "I am #!",
        {"email_address": " o'hara@post.example\n"},
    ),
    ("Ask joada@post.example.org", "Ask #", {}),
    ("Ask jo@pöst.example or 王@例.example", "Ask # or #", {}),
    ("From 2001:db8::ff, ::1 and fe80::", "From #, # and #", {}),
    ("From 2001:db8:0:0:0:0:0:1 at 10:30:00", "From # at 10:30:00", {}),
    ("From 10.1.2.34, not std::vector", "From #, not std::vector", {}),
    ("Zora Marsh, or MARSH, ZORA", "#, or #", {"reviewer_name": "Marsh, Zora"}),
    ("Quill, Ada was here as ada quill", "# was here as #", {}),
    ("我是王小明。", "我是#。", {"reviewer_name": "王小明"}),
    ("Bo bought a bow", "# bought a bow", {"reviewer_name": "Bo"}),
    ("A day (for a) walk", "A day # walk", {"reviewer_name": "(for a)"}),
    (
        "A day for a walk",
        "A day for a walk",
        {"reviewer_name": "A", "email_address": None},
    ),
    (
        "Nothing to hide",
        "Nothing to hide",
        {"reviewer_name": None, "review_ip_address": ""},
    ),
]


def test_scrubbing_redacts_pii_and_preserves_other_text(spark):
    rows = [
        review(text, review_content=text, review_title=None, **overrides)
        for text, _, overrides in CASES
    ]
    actual = sorted_tuples(
        scrub_texts(create_stored_df(spark, *rows)), "review_id", "review_content"
    )
    assert dict(actual) == {
        text: expected.replace("#", "[REDACTED]") for text, expected, _ in CASES
    }


def test_email_hashes_are_reversible_only_from_exact_or_lowercased_mentions(spark):
    email_variants = ["Ada@post.example", "ada@post.example", "ada@post.example"]
    email_variants += ["ADA@post.example", " ada@post.example", "bo@post.example"]
    mentions = ["Mail Ada@post.example or Ada@post.example", "Mail ada@post.example"]
    rows = [review(email_address=email) for email in email_variants]
    rows += [review(email_address=None, review_content=text) for text in mentions]
    assert set(
        sorted_tuples(find_reversible_email_hashes(create_stored_df(spark, *rows)))
    ) == {
        (hashlib.sha256(b"Ada@post.example").hexdigest(), 1, 1),
        (hashlib.sha256(b"ada@post.example").hexdigest(), 2, 2),
    }
