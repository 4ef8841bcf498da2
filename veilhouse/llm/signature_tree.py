"""Exact Jaccard set similarity self-join using dual traversal of a signature tree.

Each leaf is a set hashed into a bitmap. An inner node holds the OR of its children's bitmaps and
the range of their sizes. The overlap of two sets is at most the number of bits their bitmaps share,
plus the tokens that one of them lost to hash collisions. Node pairs are pruned from the root down
when this upper bound is too small; the remaining leaf pairs are verified exactly.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from veilhouse.llm.arrays import (
    build_bitmaps,
    count_common_bits,
    intersection_sizes,
    offsets_to_row_indices,
    mix64,
)

_FAN_OUT = 4
_BITS_PER_TOKEN = 12
_SIZE_CLASS_RATIO = 1.25

Pairs = tuple[np.ndarray, np.ndarray]


class Level(NamedTuple):
    """The nodes at one level of the tree.

    ``merged`` is the maximum number of tokens lost to hash collisions by any set under a node.
    """

    signatures: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    merged: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.merged), _FAN_OUT)
        reductions = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(ufunc.reduceat(values, starts) for ufunc, values in zip(reductions, self))
        )

    def prune(self, left: np.ndarray, right: np.ndarray, threshold: Fraction) -> Pairs:
        """Return the node pairs whose subtrees may contain two sets that meet ``threshold``."""
        size_sums = self.smallest[left] + self.smallest[right]
        is_candidate = meets_jaccard_threshold(
            np.minimum(self.largest[left], self.largest[right]), size_sums, threshold
        )
        left = left[is_candidate]
        right = right[is_candidate]
        max_overlap = count_common_bits(self.signatures, left, right)
        max_overlap += np.minimum(self.merged[left], self.merged[right])
        is_candidate = meets_jaccard_threshold(
            max_overlap, size_sums[is_candidate], threshold
        )
        return left[is_candidate], right[is_candidate]


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Return whether two sets with the given overlap and summed sizes meet ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_candidate_pairs(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Pairs:
    """Return the distinct pairs of non-empty sets of 64-bit ``tokens`` left after pruning."""
    sizes = np.diff(offsets)
    hashes = mix64(tokens.view(np.uint64))
    # Grouping sets of similar size and equal minimum hash keeps the node bounds tight.
    size_classes = np.log(sizes) // np.log(_SIZE_CLASS_RATIO)
    order = np.lexsort([np.minimum.reduceat(hashes, offsets[:-1]), size_classes])
    n_bits = int(_BITS_PER_TOKEN * sizes.mean())
    signatures = build_bitmaps(
        offsets_to_row_indices(offsets), hashes % np.uint64(n_bits), len(sizes), n_bits
    )
    n_collisions = sizes - np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
    levels = [Level(signatures[order], sizes[order], sizes[order], n_collisions[order])]
    while len(levels[-1].merged) > _FAN_OUT:
        levels.append(levels[-1].parents())

    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for level in reversed(levels):
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(level.merged))
        left, right = level.prune(left[is_valid], right[is_valid], threshold)
    return order[left[left < right]], order[right[left < right]]


def find_similar_pairs(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Pairs:
    """Return the distinct pairs of non-empty sets whose Jaccard similarity meets ``threshold``."""
    left, right = find_candidate_pairs(tokens, offsets, threshold)
    sizes = np.diff(offsets)
    overlap = intersection_sizes(tokens, offsets, left, right)
    is_similar = meets_jaccard_threshold(overlap, sizes[left] + sizes[right], threshold)
    return left[is_similar], right[is_similar]
