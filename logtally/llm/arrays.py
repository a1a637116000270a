"""Helpers for converting between Arrow batches and NumPy arrays on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Intermediate arrays use roughly 20 times as much memory as the input text.
_SLICE_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Each batch is held both off-heap in the JVM and in Python, and the default limit is 64 MiB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous runs of the given sizes, then the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's UTF-8 data buffer and offsets, treating nulls as empty strings."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 `data` and `offsets` without copying the data."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks of roughly equal, moderate byte size.

    Unused memory is released to the OS after each slice. The allocators would otherwise retain it,
    even while the worker is idle during later stages.
    """
    _, offsets = texts_to_buffers(texts)
    num_slices = offsets[-1] // _SLICE_BYTES + 1
    split_points = np.searchsorted(
        offsets, np.arange(num_slices) * offsets[-1] // num_slices
    )
    split_points = np.union1d(split_points, [len(texts)]).tolist()
    for row_slice in map(slice, split_points[:-1], split_points[1:]):
        yield row_slice
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
