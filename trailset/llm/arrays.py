"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so this limits them to tens of megabytes.
CHUNK_BYTES = 512 * 1024
# Fixed per-row overhead, so that a chunk of empty strings is also bounded.
ROW_BYTES = 128


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given consecutive group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum consecutive groups of the given sizes. Empty groups sum to zero."""
    sums = np.zeros(len(counts), dtype or values.dtype)
    nonempty = counts > 0
    sums[nonempty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash for each consecutive sequence of uint64 values."""
    position_salts = concat_ranges(1, counts).view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return group_sums(mix64(values + position_salts), counts)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each offset of ``data`` as a uint64, zero-padding past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    start, end = int(offsets[0]), int(offsets[-1])
    return data[start:end].to_pybytes() if end > start else b"", offsets.astype(
        np.int64
    ) - start


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the number of bytes, or list elements, that each holds in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        yield from (
            batch[chunk] for chunk in slices_by_weight(sizes + ROW_BYTES, limit)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``column`` to about ``rows`` rows per batch, keeping rows with the same key together."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts, sizes = find_runs(batch[column].to_numpy())
        *complete_chunks, last_chunk = slices_by_weight(sizes, rows)
        yield from (
            batch[starts[chunk.start] : starts[chunk.stop]] for chunk in complete_chunks
        )
        pending = batch[starts[last_chunk.start] :]
    if pending is not None:
        yield pending
