"""Helpers for running NumPy code on a task's Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from veilhouse.llm.arrays import lengths_to_offsets, slice_by_budget, run_offsets

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 32


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into even slices of about ``slice_bytes``, keeping each value whole."""
    if isinstance(values, pa.ListArray):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(8)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(sizes + _ROW_BYTES)
    target_offsets = np.linspace(
        0, offsets[-1], 1 + max(1, round(offsets[-1] / slice_bytes))
    )
    bounds = np.unique(offsets.searchsorted(target_offsets)).tolist()
    return map(slice, bounds, bounds[1:])


def apply_kernel(
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``column`` as an Arrow UDF, one slice at a time."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in slice_by_bytes(batch, slice_bytes)]
        )

    # Mark as nondeterministic so Spark doesn't inline the UDF into every dependent filter and projection.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], size_column: str, budget: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups and their group offsets. Rows must be sorted by ``keys``.

    A batch holds either one group, or several whose ``size_column`` sums to at most ``budget``.
    """

    def get_group_offsets(table: pa.Table) -> np.ndarray:
        return run_offsets(*[table[key].to_numpy() for key in keys])

    def pack_groups(table: pa.Table, offsets: np.ndarray) -> Iterator:
        group_sizes = np.add.reduceat(
            table[size_column].to_numpy()[: offsets[-1]], offsets[:-1]
        )
        for chunk in slice_by_budget(group_sizes, budget):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield pa.concat_batches(
                table[bounds[0] : bounds[-1]].to_batches()
            ), bounds - bounds[0]

    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        offsets = get_group_offsets(table)
        yield from pack_groups(table, offsets[:-1])
        pending = table[offsets[-2] :]
    if pending:
        yield from pack_groups(pending, get_group_offsets(pending))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Nulls are treated as empty."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lookup_indices(values: np.ndarray | pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()
