"""Helpers for processing Arrow batches within tasks and aggregating counts across partitions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Number of cells per chunk when shuffling an array of counts.
CHUNK_CELLS = 2048
CHUNK_SCHEMA = "first long, amounts binary"


def split_batches(batches: Batches, column: str, size_bytes: int) -> Batches:
    """Split batches at row boundaries so that ``column`` takes about ``size_bytes`` in each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // size_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which Spark transfers much faster than a list."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack(
    blobs: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data, and the offsets of its elements."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def sum_across_partitions(
    df: DataFrame,
    count_func: Callable[[Batches], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``count_func`` yields across all partitions.

    Each task sums its arrays locally and splits the result into chunks. The chunks are summed after
    a shuffle, so the driver collects only one array regardless of the number of tasks.
    """
    num_cells = math.prod(shape)

    def count_partition(batches: Batches) -> Batches:
        total = sum(
            (counts.ravel() for counts in count_func(batches)), np.zeros(num_cells)
        )
        chunks = {
            start: total[start : start + CHUNK_CELLS]
            for start in range(0, num_cells, CHUNK_CELLS)
        }
        yield _chunks_to_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    summed = (
        df.mapInArrow(count_partition, CHUNK_SCHEMA)
        .repartition("first")
        .mapInArrow(
            lambda batches: [_chunks_to_batch(_sum_chunks(batches))], CHUNK_SCHEMA
        )
    )
    total = np.zeros(num_cells)
    for start, chunk in _sum_chunks(summed.toArrow().to_batches()).items():
        total[start : start + len(chunk)] = chunk
    return total.reshape(shape)


def _sum_chunks(batches: Batches) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for batch in batches:
        for start, amounts in zip(batch["first"].to_pylist(), batch["amounts"]):
            totals[start] += np.frombuffer(amounts.as_buffer())
    return totals


def _chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    amounts = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"first": pa.array(list(chunks), pa.int64()), "amounts": amounts}
    )
