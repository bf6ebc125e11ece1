"""Helpers for processing Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 3 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch has several off-heap copies, in buffers that outlive the task. The setting is read
    at execution time, so it must remain set for the lazy DataFrames that operators return.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized row gets its own."""
    offsets = sizes_to_offsets(sizes.to_numpy())
    start = 0
    while start < batch.num_rows:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)
