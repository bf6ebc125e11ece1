"""Value counts for many columns in a single pass."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks run code from this module. Pickle it by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUES, _COPIES = "values", "copies"
_BYTES_AT_ONCE = 16 << 20


def value_counts(
    rows: DataFrame, value_columns: Sequence[Column], copies: Column | None = None
) -> DataFrame:
    """Return the count ``n`` per ``column`` index and double ``value``, excluding null and NaN.

    Rows are weighted by ``copies`` if given. Tasks pre-aggregate bounded chunks of rows column by
    column, so Spark groups only the partial counts instead of one row per value.
    """
    # The cost of serializing a row to Python grows with its column count, so pass a single array.
    columns = [F.array(*value_columns).alias(_VALUES)]
    if copies is not None:
        columns.append(F.coalesce(copies, F.lit(0)).cast("long").alias(_COPIES))
    counts_df = rows.select(*columns).mapInArrow(
        _count_values, "column int, value double, n long"
    )
    return counts_df.groupBy("column", "value").agg(F.sum("n").alias("n"))


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        matrix = pc.list_flatten(chunk[_VALUES]).to_numpy().reshape(chunk.num_rows, -1)
        weights = chunk[_COPIES].to_numpy() if _COPIES in chunk.column_names else None
        for column_index, values in enumerate(map(np.ascontiguousarray, matrix.T)):
            is_valid = ~np.isnan(values)
            if weights is None:
                distinct, counts = np.unique(values[is_valid], return_counts=True)
            else:
                distinct, inverse_indices = np.unique(
                    values[is_valid], return_inverse=True
                )
                counts = np.zeros(len(distinct), np.int64)
                np.add.at(counts, inverse_indices, weights[is_valid])
            column_indices = np.full(len(distinct), column_index, np.int32)
            yield pa.record_batch(
                {"column": column_indices, "value": distinct, "n": counts}
            )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
