"""Content-defined text segmentation in which equal byte windows always get the same anchor.

A window's anchor is the minimum hash of the n-grams inside it (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share the anchor's position and form a *stretch*.
A window can therefore only be a duplicate if its stretch's anchor also occurs in another stretch.
"""

import numpy as np
import pyarrow as pa

from veilhouse.llm.arrays import slice_by_count, mix64
from veilhouse.llm.batches import flatten_bytes
from veilhouse.llm.fingerprints import Columns

# Small enough for a batch's hashes to stay in the CPU cache.
_WINDOWS_PER_BATCH = 2**15


def stretches(texts: pa.Array, window: int, gram: int) -> Columns:
    """Return each stretch's ``owner`` text, anchor ``hash`` and window starts ``[start, stop)``."""
    data, offsets = flatten_bytes(texts)
    text_starts = offsets[:-1]
    start_limits = offsets[1:] - window + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk in slice_by_count(len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _sliding_reduce(
            data[chunk.start : chunk.stop + window - 1].astype(np.uint64),
            gram,
            _combine_hashes,
        )
        hashes = mix64(hashes)
        minima = _sliding_reduce(hashes, window - gram + 1, np.minimum)
        is_start = np.ones(len(minima), bool)
        is_start[1:] = (minima[1:] != minima[:-1]) | (
            minima[:-1] == hashes[: len(minima) - 1]
        )
        is_start[
            text_starts[slice(*text_starts.searchsorted([chunk.start, chunk.stop]))]
            - chunk.start
        ] = True
        starts.append(np.flatnonzero(is_start) + chunk.start)
        anchors.append(minima[is_start])

    starts = np.concatenate(starts)
    text_indices = offsets.searchsorted(starts, "right") - 1
    stops = np.minimum(np.append(starts, len(data))[1:], start_limits[text_indices])
    is_valid = starts < stops
    return {
        "owner": text_indices[is_valid],
        "hash": np.concatenate(anchors)[is_valid],
        "start": (starts - text_starts[text_indices])[is_valid],
        "stop": (stops - text_starts[text_indices])[is_valid],
    }


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    return hashes
