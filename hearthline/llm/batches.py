"""Split Arrow batches into chunks that fit in the CPU cache, and convert columns to and from flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 256 * 1024


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the array length."""
    run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], run_starts, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_slices(count: int, batch_size: int) -> Iterator[slice]:
    """Yield slices of at most ``batch_size`` that cover ``count`` elements, to bound memory usage."""
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the label changes between consecutive rows."""
    offsets = run_offsets(labels)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield batch.slice(start, stop - start)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        yield from split_by_label(batch, offsets[:-1] // chunk_bytes)


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a column and the offsets of its values. The column must have no nulls."""
    _, offsets_buffer, data_buffer = (
        column := column.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty. Inverse of ``to_list_array``."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )
