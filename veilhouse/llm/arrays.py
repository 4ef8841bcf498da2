"""NumPy helpers for ragged arrays, stored as flat values plus the start offset of each row."""

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective bit mixer."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.arange(len(offsets) - 1).repeat(offsets[1:] - offsets[:-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``budget``. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_by_count(n_items: int, size: int) -> Iterator[slice]:
    """Split a sequence into slices of up to ``size`` items, clamping ``size`` to at least 1."""
    size = max(1, size)
    return (
        slice(start, min(start + size, n_items)) for start in range(0, n_items, size)
    )


def build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, n_rows: int, n_bits: int
) -> np.ndarray:
    """Build one bitmap of 64-bit words per row, with ``bits[i]`` set in row ``rows[i]``."""
    n_words = max(1, -(-n_bits // 64))
    bits = bits.astype(np.int64)
    words = np.zeros(n_rows * n_words, np.uint64)
    np.bitwise_or.at(
        words, rows * n_words + bits // 64, 1 << (bits % 64).astype(np.uint64)
    )
    return words.reshape(n_rows, n_words)


def count_common_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps of each pair ``(left[i], right[i])``."""
    counts = np.zeros(len(left), np.int64)
    for chunk in slice_by_count(len(left), 2**16 // bitmaps.shape[1]):
        counts[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return counts


def intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets ``(left[i], right[i])``."""
    is_paired = np.zeros(len(offsets) - 1, bool)
    is_paired[left] = is_paired[right] = True
    rows = offsets_to_row_indices(offsets)
    values = values[is_paired[rows]]
    rows = rows[is_paired[rows]]
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    bit_ids = lengths_to_offsets(counts > 1)
    bitmaps = build_bitmaps(
        rows[shared], bit_ids[codes[shared]], len(is_paired), int(bit_ids[-1])
    )
    return count_common_bits(bitmaps, left, right)
