"""Synthetic texts and vectors, plus reference implementations to test the operators against."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"

# Names the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row id key value count size n score word label group weight load node digest source_size "
    "target rate copies draw n_links component_id is_first kept removed borders cleaned pii "
    "token_ids decoded payload sum lists vector rank odd.name"
).split()

EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "Word"),
    (904, "word "),
    (905, "a row that comes twice"),
    (905, "a row that comes twice"),
    (906, "one id for this text"),
    (906, "and for another one too"),
    (None, "a row without an id"),
    (None, None),
    (-5, "Élan\N{NO-BREAK SPACE}vital \N{GRINNING FACE} 王小明 \0"),
]

EDGE_CASE_VECTORS = [
    (900, None),
    (901, []),
    (902, [0.0] * 16),
    (903, [None] + [1.0] * 15),
    (904, [float("nan")] + [1.0] * 15),
    (905, [float("-inf")] + [1.0] * 15),
    (906, [1.0, 2.0]),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke ri mo lu sa te ni do vu ga pe".split()


def random_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for word in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return words


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each name that could collide."""
    return create_df(spark, rows, schema).select(
        "*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS]
    )


def write_table(output_dir: Path, name: str, rows: Iterable, schema: str) -> str:
    pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def null_last(identity: int | None) -> tuple:
    return identity is None, identity


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> Counter:
    """Find connected components and count each (ID, degree, smallest ID in component) tuple."""
    degrees = Counter()
    components = [{node} for node in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for node in components[b]:
                    components[node] = components[a]
    return Counter(
        (
            ids[node],
            degrees[node],
            min((ids[member] for member in components[node]), key=null_last),
        )
        for node in range(len(ids))
    )
