"""Sufficient statistics for linear models: counts, means and centred cross-products.

Each task pre-aggregates its rows into one small matrix per group. Only those are shuffled, so a
group may be of any size. Adding the moments of disjoint groups gives the moments of their union.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

# Tasks run code from this module. Pickle it by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS = "moments"
_VALUES = "_values"
_GROUPS_IN_MEMORY = 10_000


@dataclass(frozen=True)
class Moments:
    """Column means and the scatter matrix (sums of centred cross-products) of ``n`` rows."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], matrix: np.ndarray) -> Moments:
        # Shift by the first row so that a constant column has a scatter of exactly 0.
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(tuple(names), len(matrix), matrix[0] + offset, shifted.T @ shifted)

    @classmethod
    def unpack(cls, names: Sequence[str], packed: bytes) -> Moments:
        values = np.frombuffer(packed, "<f8")
        num_columns = len(names)
        scatter = values[1 + num_columns :].reshape(num_columns, num_columns)
        return cls(tuple(names), int(values[0]), values[1 : 1 + num_columns], scatter)

    def pack(self) -> bytes:
        return (
            np.concatenate([[self.n], self.mean, self.scatter.ravel()])
            .astype("<f8")
            .tobytes()
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge using the numerically stable pairwise update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.names,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, names: Sequence[str]) -> Moments:
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def mean_of(self, name: str) -> float:
        return float(self.mean[self.names.index(name)])

    def deviation_of(self, name: str) -> float:
        """Return the population standard deviation of a column."""
        index = self.names.index(name)
        return float(np.sqrt(self.scatter[index, index] / self.n))

    def correlation(self, first: str, second: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        denominator = self.n * self.deviation_of(first) * self.deviation_of(second)
        cross_product = self.scatter[self.names.index(first), self.names.index(second)]
        return float(cross_product / denominator) if denominator else None


def combine_moments(parts: Iterable[Moments]) -> Moments:
    """Merge the moments of one or more groups."""
    return reduce(Moments.__add__, parts)


def group_moments(
    rows: DataFrame, group_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the packed moments of non-null double columns per group, including null-key groups."""
    schema = StructType(
        [*(rows.schema[name] for name in group_key), StructField(MOMENTS, BinaryType())]
    )
    udf_kwargs = {"columns": tuple(columns), "schema": to_arrow_schema(schema)}
    # JVM-to-Python serialization cost grows with column count, so pass the values as one array.
    return (
        rows.select(*group_key, F.array(*columns).alias(_VALUES))
        .mapInArrow(partial(_reduce_rows, **udf_kwargs), schema)
        .repartition(*group_key)
        .sortWithinPartitions(*group_key)
        .mapInArrow(partial(_merge_sorted_moments, **udf_kwargs), schema)
    )


def _reduce_rows(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple, Moments] = {}
    for batch in batches:
        matrix = batch[_VALUES].flatten().to_numpy().reshape(-1, len(columns))
        for key, row_indices in _row_indices_by_key(batch, schema.names[:-1]):
            moments = Moments.of(columns, matrix[row_indices])
            groups[key] = groups[key] + moments if key in groups else moments
        if len(groups) >= _GROUPS_IN_MEMORY:
            yield from _to_batches(groups.items(), schema)
            groups = {}
    yield from _to_batches(groups.items(), schema)


def _merge_sorted_moments(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    partial_rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    merged = (
        (key, _combine_packed_moments(columns, (row[-1] for row in group_rows)))
        for key, group_rows in groupby(partial_rows, lambda row: row[:-1])
    )
    yield from _to_batches(merged, schema)


def _combine_packed_moments(names: Sequence[str], packed: Iterable[bytes]) -> Moments:
    """Vectorized :func:`combine_moments` for packed moments, using one matrix product per chunk."""
    num_columns, chunk_moments = len(names), []
    for chunk in batched(packed, _GROUPS_IN_MEMORY):
        partials = np.frombuffer(b"".join(chunk), "<f8").reshape(len(chunk), -1)
        counts = partials[:, 0]
        means = partials[:, 1 : 1 + num_columns]
        n, deltas = int(counts.sum()), means - means[0]
        offset = counts @ deltas / n
        deltas -= offset
        within_scatter = (
            partials[:, 1 + num_columns :].sum(axis=0).reshape(num_columns, num_columns)
        )
        chunk_moments.append(
            Moments(
                tuple(names),
                n,
                means[0] + offset,
                within_scatter + (deltas.T * counts) @ deltas,
            )
        )
    return combine_moments(chunk_moments)


def _row_indices_by_key(
    batch: pa.RecordBatch, group_key: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in the batch with the indices of its rows."""
    key_table = pa.table(batch.select(group_key)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    grouped = key_table.group_by(group_key, use_threads=False).aggregate(
        [("_row", "list")]
    )
    key_values = zip(*(grouped[name].to_pylist() for name in group_key), strict=True)
    for key, row_indices in zip(key_values, grouped["_row_list"], strict=True):
        yield key, row_indices.values.to_numpy()


def _to_batches(
    groups: Iterable[tuple[tuple, Moments]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(groups, _GROUPS_IN_MEMORY):
        rows = [(*key, moments.pack()) for key, moments in chunk]
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)
