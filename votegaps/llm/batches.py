"""Utilities for Spark tasks that process Arrow batches with NumPy."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from votegaps.session import default_settings

# Per-row overhead added to the text size. This caps the number of rows in a slice.
ROW_BYTES = 128


def in_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices smaller than ``max_bytes``, excluding each slice's last row.

    Workers are reused across tasks, so unused Arrow and NumPy memory is released after each batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 2 MB, unless the session already sets a limit.

    Otherwise a batch of texts can use up to 64 MB of off-heap memory in both the JVM and Python.
    """
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    return pd.Series(values, copy=False).duplicated(keep=False).to_numpy()


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric segment into one binary value, which Spark treats as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and its segment offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def broadcast_from_factory(
    spark: SparkSession, factory: Callable, *args: object
) -> Broadcast:
    """Create a broadcast whose value is ``factory(*args)``, evaluated once per Python worker.

    Unlike a plain broadcast, it pickles classes by value, so executors do not need this package.
    """
    payload = cloudpickle.dumps(_DeferredCall(factory, *args))
    return spark.sparkContext.broadcast(_DeferredCall(pickle.loads, payload))


class _DeferredCall:
    """Wrapper that unpickles to the result of ``func(*args)``."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call
