"""Exact, byte-level substring deduplication using suffix arrays.

A *window* is a substring of ``min_length`` bytes. The suffix array of a large corpus does not fit
on one machine, so windows are partitioned into small groups, keeping equal windows together:

1. Shuffle the anchors without any text. Windows with a unique anchor cannot be duplicates and are
   filtered out.
2. Shuffle the rest, as passages, to their anchor's ``home``: the corpus segment where it first
   occurs. This keeps a long duplicate in one chunk. Identical chunks are deduplicated.
3. Build a suffix array per group to make equal windows adjacent and find their first occurrence.
4. Split oversized groups, such as that of a passage appearing in thousands of contexts, by
   progressively longer anchors, and finally into single windows.

Every shuffled window that is not a first occurrence is a duplicate.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from veilhouse.llm.anchors import stretches
from veilhouse.llm.arrays import (
    slice_by_count,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from veilhouse.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    slice_by_bytes,
    rebatch_by_group,
)
from veilhouse.llm.fingerprints import (
    Columns,
    FingerprintMethod,
    find_repeated_fingerprints,
)
from veilhouse.llm.rows import join_annotations, with_unique_key, unpack_rows
from veilhouse.llm.suffix_array import build_suffix_arrays
from veilhouse.operators.joins import lookup_join
from veilhouse.settings import Setting
from veilhouse.sources.scratch import materialize, materialize_and_count

# Maximum bytes covered by one suffix array. Affects only partitioning, never the result.
GROUP_BYTES = Setting("spark.veilhouse.suffixGroupBytes", 16 * 2**10)

_SEGMENT_BYTES = 2**10
_SORT_BATCH_SIZE = 2**19
_CHUNK_SCHEMA = "group long, key long, start long, piece binary"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"


def remove_duplicate_passages(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the maximal ``removed`` byte spans ``[start, end)`` and the remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    starts earlier: in a row with a smaller id, or earlier in the same text. Substrings may overlap,
    never cross documents, and are matched against the original input. A span boundary may fall
    inside a multibyte character.

    Null text is treated as empty. Rows with the same id are ordered by a hash of their text, so one
    of a set of duplicate rows stays intact. Null ids sort last.
    """
    if min_length < 1:
        raise ValueError("a passage has one byte at least")
    text = coalesce(col(text_column).cast("binary"), lit(b""))
    keyed_df = with_unique_key(docs, id_column, text)
    passages_df = materialize(
        _find_candidate_passages(keyed_df, min_length), "passages"
    )

    aggs = [collect_list(name).alias(name) for name in ("home", "start", "stop")]
    candidate_docs_df = join_annotations(
        keyed_df.select("key", "value"), passages_df.groupBy("key").agg(*aggs)
    )
    first_seen_df = _find_first_occurrences(
        candidate_docs_df.mapInArrow(
            partial(_remove_duplicate_spans, min_length), _CHUNK_SCHEMA
        ),
        min_length,
    )

    # First occurrences lie within the candidate passages, so shared boundaries cancel out,
    # leaving only the boundaries of duplicate spans.
    boundaries_df = passages_df.drop("home").unionByName(first_seen_df)
    duplicates_df = (
        boundaries_df.select("key", explode(array("start", "stop")).alias("border"))
        .groupBy("key", "border")
        .count()
        .where("count % 2 = 1")
        .groupBy("key")
        .agg(sort_array(collect_list("border")).alias("borders"))
    )

    def remove_spans(texts: pa.Array, borders: pa.Array) -> pa.Array:
        cleaned = map(
            partial(_remove_spans_from_text, min_length),
            texts.to_pylist(),
            borders.to_pylist(),
        )
        return pa.array(
            cleaned, pa.struct({"removed": pa.list_(_SPAN_TYPE), "kept": pa.binary()})
        )

    affected_text = when(col("borders").isNotNull(), col("value"))
    cleaned = arrow_udf(remove_spans, _CLEANED_SCHEMA).asNondeterministic()(
        affected_text, "borders"
    )
    return unpack_rows(
        join_annotations(keyed_df, duplicates_df, "left").withColumn(
            "cleaned", cleaned
        ),
        removed=col("cleaned.removed"),
        kept=coalesce("cleaned.kept", "value"),
    )


def _get_anchor_lengths(length: int) -> list[int]:
    """Return the anchor lengths used to partition windows in successive passes."""
    return sorted({max(1, length // 3), max(1, length * 4 // 5), length})


def _find_candidate_passages(df: DataFrame, length: int) -> DataFrame:
    """Return ``key``, ``home`` and window start ranges ``[start, stop)`` of possible duplicates."""
    gram = _get_anchor_lengths(length)[0]
    n_bytes = df.agg(F.sum(F.length("value"))).collect()[0][0] or 0
    method = FingerprintMethod(
        partial(stretches, window=length, gram=gram),
        _compute_segment_ids,
        ("start", "stop"),
    )
    matches_df = find_repeated_fingerprints(
        df, method, 2 * n_bytes // (length - gram + 2)
    )

    window_spec = Window.partitionBy("key").orderBy("start")
    is_continuation = (lag("stop").over(window_spec) == col("start")) & (
        lag("home").over(window_spec) == col("home")
    )
    return (
        matches_df.withColumn(
            "opening", when(is_continuation, None).otherwise(col("start"))
        )
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("key", "home", col("opening").cast("long").alias("start"))
        .agg(F.max("stop").cast("long").alias("stop"))
    )


def _compute_segment_ids(found: Columns) -> np.ndarray:
    return found["key"] * (2**31 // _SEGMENT_BYTES) + found["start"] // _SEGMENT_BYTES


def _find_first_occurrences(chunks_df: DataFrame, length: int) -> DataFrame:
    """Return ``key`` and start ranges ``[start, stop)`` for the first occurrence of each window."""
    max_bytes = max(length, GROUP_BYTES.of(chunks_df.sparkSession))
    level_dfs = []
    for gram in (*_get_anchor_lengths(length), None):
        earliest_df = chunks_df.groupBy("group", "piece").agg(
            F.min(struct("key", "start")).alias("at")
        )
        chunks_df, n_chunks = materialize_and_count(
            earliest_df.select(
                "group", "at.*", "piece", F.length("piece").alias("n_bytes")
            )
        )
        sizes_df = chunks_df.groupBy("group").agg(F.sum("n_bytes").alias("total"))
        oversized_df, n_oversized = materialize_and_count(
            sizes_df.where(col("total") > max_bytes).drop("total")
        )
        if not n_oversized or gram is None:
            level_dfs.append(chunks_df)
            break
        join_oversized = partial(
            lookup_join, chunks_df, oversized_df, ["group"], n_rows=n_chunks
        )
        level_dfs.append(join_oversized("left_anti"))
        chunks_df = join_oversized("left_semi").mapInArrow(
            partial(_split_chunks, length, gram), _CHUNK_SCHEMA
        )

    tagged_dfs = [
        df.withColumn("level", lit(level)) for level, df in enumerate(level_dfs)
    ]
    group_bytes = F.sum("n_bytes").over(Window.partitionBy("level", "group"))
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumn("total", group_bytes)
        # Groups that are suffix-sorted in the same batch should be similar in size.
        .sortWithinPartitions("total", "level", "group", "key", "start")
        .mapInArrow(partial(_search_groups, length), "key long, start long, stop long")
    )


def _remove_duplicate_spans(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["value"]):
            rows = batch[row_slice]
            texts, row_indices = (
                rows["value"].to_pylist(),
                rows["home"].value_parent_indices(),
            )
            segment_ids, starts, stops = (
                rows[name].flatten() for name in ("home", "start", "stop")
            )
            spans = zip(row_indices.to_pylist(), starts.to_pylist(), stops.to_pylist())
            chunks = [
                texts[row_idx][start : stop + length - 1]
                for row_idx, start, stop in spans
            ]
            keys = rows["key"].take(row_indices)
            yield pa.record_batch(
                {"group": segment_ids, "key": keys, "start": starts, "piece": chunks}
            )


def _split_chunks(length: int, gram: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["piece"]):
            rows = batch[row_slice]
            spans = stretches(batch["piece"][row_slice], length, gram)
            data, offsets = flatten_bytes(rows["piece"])
            for span_slice in slice_by_count(
                len(spans["owner"]), _SORT_BATCH_SIZE // length
            ):
                row_indices = spans["owner"][span_slice]
                starts = spans["start"][span_slice]
                sizes = spans["stop"][span_slice] - starts + length - 1
                chunks = data[concat_ranges(offsets[row_indices] + starts, sizes)]
                yield pa.record_batch(
                    {
                        "group": spans["hash"][span_slice].view(np.int64),
                        "key": rows["key"].take(row_indices),
                        "start": rows["start"].to_numpy()[row_indices] + starts,
                        "piece": to_binary_array(chunks, lengths_to_offsets(sizes)),
                    }
                )


def _search_groups(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Find the first occurrence of each window within its group.

    Each group's chunks arrive in corpus order, so the first occurrence has the smallest offset.
    """
    for rows, groups in rebatch_by_group(
        batches, ["level", "group"], "n_bytes", _SORT_BATCH_SIZE
    ):
        data, offsets = flatten_bytes(rows["piece"])
        row_indices = offsets_to_row_indices(offsets)
        has_window = np.arange(length, len(data) + length) <= offsets[1:][row_indices]
        suffixes = build_suffix_arrays(data, offsets[groups])
        suffixes = suffixes[has_window[suffixes]]

        windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
        differs_from_prev = np.ones(len(suffixes), bool)
        for block in slice_by_count(len(suffixes) - 1, _SORT_BATCH_SIZE // length):
            sorted_windows = windows[suffixes[block.start : block.stop + 1]]
            differs_from_prev[1:][block] = sorted_windows[1:] != sorted_windows[:-1]
        first_seen = np.sort(
            np.minimum.reduceat(suffixes, np.flatnonzero(differs_from_prev))
        )

        is_run_start = np.append(
            True, (np.diff(first_seen) > 1) | (np.diff(row_indices[first_seen]) > 0)
        )
        run_starts = first_seen[is_run_start]
        run_ends = first_seen[np.roll(is_run_start, -1)]
        shifts = (rows["start"].to_numpy() - offsets[:-1])[row_indices[run_starts]]
        keys = rows["key"].take(row_indices[run_starts])
        yield pa.record_batch(
            {"key": keys, "start": run_starts + shifts, "stop": run_ends + shifts + 1}
        )


def _remove_spans_from_text(
    length: int, text: bytes | None, borders: list[int] | None
) -> tuple:
    """Return the merged byte spans of duplicate windows and the text with those spans removed.

    Each pair of values in ``borders`` is a range of duplicate window start offsets.
    """
    if text is None:
        return [], None
    spans, kept_chunks, cursor = [], [], 0
    for start, stop in zip(borders[::2], borders[1::2]):
        kept_chunks.append(text[cursor:start])
        if spans and start <= cursor:
            start = spans.pop()[0]
        cursor = stop + length - 1
        spans.append((start, cursor))
    return spans, b"".join([*kept_chunks, text[cursor:]])
