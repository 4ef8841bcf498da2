"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

Phase 1 groups suffixes by their first byte and processes the groups in descending order. Each
member points to the nearest previous position in a smaller group. That position appends the
member's prefix to its own and moves to a new group just above its old one. Afterwards, each group
holds the suffixes with the same longest Lyndon prefix. Phase 2 processes the groups in ascending
order, sorting each by the already known ranks of the suffixes that follow that prefix.

Every suffix is visited once per phase. Strings are sorted as a batch, one group from each string
per step, so that NumPy can vectorize over long arrays.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from veilhouse.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets


class _LyndonGroupStep(NamedTuple):
    """The ``members`` of the groups processed in one step.

    A member consists of its Lyndon prefix, ``repeats`` more copies of it, and the suffix ``rest``.
    ``slots`` are the suffix array indices that these groups fill, and ``heads`` holds the first
    slot of each member's group.
    """

    members: np.ndarray
    heads: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray
    slots: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all strings, as positions in ``data``."""
    n_strings = len(offsets) - 1
    # Terminate each string with a sentinel that sorts before every byte.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(n_strings + 1)
    string_ids = offsets_to_row_indices(bounds)

    order, ranks = np.empty((2, len(symbols)), np.int64)
    ranks[bounds[1:] - 1] = bounds[:-1]
    for step in reversed(list(_iter_lyndon_groups(symbols, string_ids, bounds))):
        sort_keys = (step.heads + step.repeats) * len(symbols) + ranks[step.rest]
        order[step.slots] = members = step.members[sort_keys.argsort()]
        ranks[members] = step.slots
    return np.delete(order - string_ids, bounds[:-1])


def _iter_lyndon_groups(
    symbols: np.ndarray, string_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[_LyndonGroupStep]:
    """Yield the groups of all strings in descending order. A group's id is its first slot."""
    n = len(symbols)
    sort_keys = (string_ids * 257 + symbols) * n + np.arange(n)
    sort_keys.sort()
    group_keys, positions = np.divmod(sort_keys, max(n, 1))
    group_offsets = run_offsets(group_keys)
    heads = group_offsets[:-1]
    sizes = np.diff(group_offsets)

    # Members are recorded when a group is created. Those that later move out are skipped on read.
    member_buffer = np.concatenate([positions, np.empty(n, np.int64)])
    n_buffered = n
    group_ids, group_sizes, list_start, list_length, head_by_tail = np.empty(
        (5, n), np.int32
    )
    group_ids[positions] = heads.repeat(sizes)
    group_sizes[heads] = list_length[heads] = sizes
    list_start[heads] = head_by_tail[group_offsets[1:] - 1] = heads
    # A doubly linked list of unvisited positions gives the previous smaller position in O(1).
    prev_pos = np.arange(-1, n - 1, dtype=np.int32)
    next_pos = np.arange(1, n + 1, dtype=np.int32)
    is_byte = symbols > 0

    tails = bounds[1:] - 1
    sentinel_slots = bounds[:-1]
    while (is_active := tails > sentinel_slots).any():
        tails = tails[is_active]
        sentinel_slots = sentinel_slots[is_active]
        heads = head_by_tail[tails].astype(np.int64)
        lengths = list_length[heads]
        sizes = tails - heads + 1
        members = member_buffer[concat_ranges(list_start[heads], lengths)]
        members = members[group_ids[members] == heads.repeat(lengths)]
        tails = heads - 1

        # Adjacent members form a run that shares one parent and one remaining suffix.
        previous = prev_pos[members]
        is_run_start = np.ones(len(members) + 1, bool)
        np.not_equal(previous[1:], members[:-1], out=is_run_start[1:-1])
        runs = is_run_start.nonzero()[0]
        run_ends = runs[1:] - 1
        run_lengths = runs[1:] - runs[:-1]
        parents = previous[runs[:-1]].astype(np.int64)
        successors = next_pos[members[run_ends]]
        next_pos[parents], prev_pos[successors] = successors, parents
        repeats = run_ends.repeat(run_lengths) - np.arange(len(members))
        yield _LyndonGroupStep(
            members,
            heads.repeat(sizes),
            repeats,
            successors.repeat(run_lengths),
            concat_ranges(heads, sizes),
        )

        # Split parents into new groups at the end of their old ones, in order of run length.
        is_movable = is_byte[parents]
        parents = parents[is_movable]
        split_keys = group_ids[parents].astype(np.int64) << 32 | run_lengths[is_movable]
        order = split_keys.argsort(kind="stable")
        parents = parents[order]
        split_keys = split_keys[order]
        old_offsets = run_offsets(split_keys >> 32)
        new_offsets = run_offsets(split_keys)
        old_heads = split_keys[old_offsets[:-1]] >> 32
        n_moved = old_offsets[1:] - old_offsets[:-1]
        group_sizes[old_heads] = n_remaining = group_sizes[old_heads] - n_moved
        head_by_tail[old_heads + np.maximum(n_remaining - 1, 0)] = old_heads
        heads = concat_ranges(old_heads + n_remaining, n_moved)[new_offsets[:-1]]
        sizes = new_offsets[1:] - new_offsets[:-1]
        group_ids[parents] = heads.repeat(sizes)
        group_sizes[heads] = list_length[heads] = sizes
        list_start[heads], head_by_tail[heads + sizes - 1] = (
            n_buffered + new_offsets[:-1],
            heads,
        )
        member_buffer[n_buffered : n_buffered + len(parents)] = parents
        n_buffered += len(parents)
