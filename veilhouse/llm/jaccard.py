"""An exact self-join of texts by the Jaccard similarity of their word shingles.

Signature trees find the similar pairs. A single tree over the whole corpus would prune nothing near
its root, so each tree covers one candidate group, chosen so that no similar pair is missed.

Groups come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with shingles in a global
order, rarest first, two similar sets must share a shingle within a short prefix of both. For each
repeated shingle in its prefix, a text is assigned to the group of the first text that contains it.
Most texts have only unique shingles in their prefix and belong to no group; near duplicates belong
to one or two, however many shingles they share.
"""

from fractions import Fraction
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, desc, size

from veilhouse.llm.arrays import offsets_to_row_indices
from veilhouse.llm.batches import apply_kernel, to_list_array, flatten_lists
from veilhouse.llm.fingerprints import (
    Columns,
    FingerprintMethod,
    find_repeated_fingerprints,
)
from veilhouse.llm.linking import (
    SimilarityMeasure,
    get_cluster_columns,
    group_exact_duplicates,
    find_duplicate_clusters,
)
from veilhouse.llm.rows import join_annotations, with_unique_key, unpack_rows
from veilhouse.llm.signature_tree import meets_jaccard_threshold, find_similar_pairs
from veilhouse.llm.words import build_shingle_sets
from veilhouse.sources.scratch import materialize_measuring

# Below this group size, searching directly is faster than detecting cliques.
_MIN_CLIQUE_SIZE = 256


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with its id and its near-duplicate cluster.

    Two rows are linked if their sets of ``width``-word shingles, after ASCII lowercasing, have a
    Jaccard similarity of at least ``threshold``. Shingles are compared by 64-bit hashes.

    - ``n_shingles``: the number of distinct shingles. A text shorter than ``width`` words has one.
      A null or blank text has none and is never linked.
    - ``n_links``: the number of other rows linked directly.
    - ``component_id``: the smallest id in the row's connected component, including its own.
    - ``is_first``: true for exactly one row per component, which has that id.

    Rows with duplicate or null ids are processed like any other; null ids sort last.
    """
    rows = with_unique_key(
        docs.select(id_column, text_column), id_column, col(text_column)
    )
    summaries, clusters = _classify(rows, threshold, width, count_links=True)
    cluster_columns = [
        column.alias(name) for name, column in get_cluster_columns().items()
    ]
    output_id = col("id").alias(id_column)
    return summaries.join(clusters, "key", "left").select(
        output_id, "n_shingles", *cluster_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each `near_duplicates` component unchanged."""
    rows = with_unique_key(docs, id_column, col(text_column))
    _, clusters = _classify(rows, threshold, width, count_links=False)
    return unpack_rows(
        join_annotations(
            rows, clusters.where(~col("is_first")).select("key"), "left_anti"
        )
    )


def _classify(
    rows: DataFrame, threshold: float, width: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``n_shingles`` and the output of `find_duplicate_clusters`.

    If ``count_links`` is false, all texts linked to the same leader are treated as a clique: they
    are already connected, so comparing them with each other could not change the clusters.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs a word at least"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    summarised = rows.withColumn(
        "set",
        apply_kernel(
            col("value"), partial(_summarise_shingles, width), _SHINGLE_SUMMARY_SCHEMA
        ),
    )
    summaries, n_shingles = materialize_measuring(
        summarised.select("key", "id", "set.*"), F.sum("n_shingles")
    )
    exact_duplicates = group_exact_duplicates(summaries.where("n_shingles > 0"))

    method = FingerprintMethod(partial(_extract_fingerprints, width), itemgetter("key"))
    repeated_shingles = find_repeated_fingerprints(rows, method, n_shingles or 0)
    shingle_counts = repeated_shingles.groupBy("key", "count", "home").agg(
        count("*").alias("n")
    )
    most_frequent_first = Window.partitionBy("key").orderBy(desc("count"), desc("home"))
    memberships = (
        shingle_counts.withColumn("from_here", F.sum("n").over(most_frequent_first))
        .join(exact_duplicates.where("key = node"), "key")
        .where(
            col("from_here") * min_similarity.denominator
            >= col("n_shingles") * min_similarity.numerator
        )
        .select("key", "weight", col("home").alias("group"))
        .distinct()
    )
    measure = SimilarityMeasure(
        features=lambda text: apply_kernel(
            text, partial(_shingle_lists, width), "array<long>"
        ),
        find_links=lambda shingle_sets: find_similar_pairs(
            *flatten_lists(shingle_sets), min_similarity
        ),
        joins_clique=partial(
            _is_similar, (1 + min_similarity) / 2 if count_links else min_similarity
        ),
        clique_from=_MIN_CLIQUE_SIZE,
    )
    return summaries, find_duplicate_clusters(
        rows, exact_duplicates, memberships, measure
    )


_SHINGLE_SUMMARY_SCHEMA = "struct<n_shingles: long, digest: binary>"


def _summarise_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return pa.record_batch(
        {"n_shingles": np.diff(offsets), "digest": digests}
    ).to_struct_array()


def _extract_fingerprints(width: int, texts: pa.Array) -> Columns:
    shingles, offsets = build_shingle_sets(texts, width)
    return {"owner": offsets_to_row_indices(offsets), "hash": shingles}


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, width)
    return to_list_array(shingles.view(np.int64), offsets)


def _is_similar(threshold: Fraction, left: Column, right: Column) -> Column:
    overlap = size(array_intersect(left, right)).cast("long")
    return meets_jaccard_threshold(
        overlap, size(left).cast("long") + size(right), threshold
    )
