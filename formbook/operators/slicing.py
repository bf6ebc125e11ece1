"""Range partitioning of heavy (skewed) keys into ordered slices that can be processed in parallel.

A window sends all rows of a key to one task. Random salting would separate adjacent rows, so a
heavy key is instead split along its sort order, at boundaries estimated from a sample. Boundaries
affect only load balancing: every row is kept, and results do not depend on where they fall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formbook.functions.columns import row_hash, composite_sort_key

# A task can sort or cache this many feature rows in under a gigabyte of memory.
ROWS_PER_TASK = 400_000
MIN_SLICE_ROWS = 2048
# Caps the sample and the boundary list (embedded in the query plan) regardless of table size.
MAX_SLICES = 65536
# Slices are hashed to shuffle partitions, so each partition needs several to balance the load.
SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_KEY_HASH, _POSITION = "_key_hash", "_position"


class Sample(NamedTuple):
    """A bounded sample for estimating key sizes, and the number of sampled rows per slice."""

    rows: DataFrame
    per_slice: int


@dataclass(frozen=True)
class Slices:
    """The hashes of the heavy keys and their slice boundaries (``cuts``), ascending and as JSON."""

    key: Sequence[str]
    order: Sequence[str]
    heavy_keys: Sequence[int]
    cuts: Sequence[str]

    @property
    def is_cut(self) -> Column:
        """Whether a row belongs to a heavy key."""
        return row_hash(self.key).isin(list(self.heavy_keys))

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before the row, or 0 for unsplit keys.

        The binary search is unrolled into one projection per bit of the ID, which keeps it within
        whole-stage code generation.
        """
        sliced_df = _with_position(rows, self.key, self.order, self.is_cut).withColumn(
            name, F.lit(0)
        )
        pivots_type = ArrayType(sliced_df.schema[_POSITION].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots_json = F.lit(f"[{','.join(self.cuts[(1 << bit) - 1 :: 2 << bit])}]")
            at_or_after_pivot = F.get(
                F.from_json(pivots_json, pivots_type), name
            ) <= F.col(_POSITION)
            sliced_df = sliced_df.withColumn(
                name, F.col(name) * 2 + F.when(at_or_after_pivot, 1).otherwise(0)
            )
        return sliced_df.drop(_KEY_HASH, _POSITION)


def find_slices(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    row_count: int | None = None,
    min_rows: int = MIN_SLICE_ROWS,
) -> Slices | None:
    """Find slice boundaries for keys with a large share of one task's rows; None if there are none.

    Pass ``row_count`` to avoid a count action when the table size is already known.
    """
    return slices_from_sample(draw_sizing_sample(rows, row_count, min_rows), key, order)


def slices_from_sample(
    sample: Sample | None, key: Sequence[str], order: Sequence[str]
) -> Slices | None:
    """Like :func:`find_slices`, but reuse the result of :func:`draw_sizing_sample`."""
    if sample is None:
        return None
    sample_df, samples_per_slice = sample
    rank = F.row_number().over(Window.partitionBy(_KEY_HASH).orderBy(_POSITION))
    ranked_df = _with_position(sample_df, key, order, F.lit(True)).select(
        _KEY_HASH, rank.alias("rank"), F.to_json(_POSITION)
    )
    boundary_rows = sorted(
        ranked_df.filter(F.col("rank") % samples_per_slice == 0).collect()
    )
    if not boundary_rows:
        return None
    key_hashes, _, boundaries = zip(*boundary_rows, strict=True)
    return Slices(key, order, sorted(set(key_hashes)), boundaries)


def draw_sizing_sample(
    rows: DataFrame, row_count: int | None, min_rows: int = MIN_SLICE_ROWS
) -> Sample | None:
    """Sample rows to estimate key sizes; None if the table is too small to be worth splitting."""
    row_count = rows.count() if row_count is None else row_count
    num_tasks = max(_shuffle_partitions(rows.sparkSession), row_count // ROWS_PER_TASK)
    target_slices = num_tasks * SLICES_PER_PARTITION
    rows_per_slice = max(min_rows, row_count / min(target_slices, MAX_SLICES))
    if row_count <= 2 * rows_per_slice:
        return None
    samples_per_slice = int(min(_SAMPLES_PER_SLICE, rows_per_slice))
    return Sample(
        rows.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice
    )


def repartition_by_row_count(
    rows: DataFrame, row_count: int | None, key: Sequence[str] = ()
) -> DataFrame:
    """Repartition a table known to be large to a target row count, by ``key`` or round-robin.

    Spark sizes tasks by compressed bytes, so a task can get millions of rows if they compress well.
    """
    num_tasks = math.ceil((row_count or 0) / ROWS_PER_TASK)
    is_large = num_tasks > rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_tasks, *key) if is_large else rows


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks to bound task size, in full waves over the cores the data justifies."""
    max_useful_cores = row_count // (MIN_SLICE_ROWS * SLICES_PER_PARTITION)
    tasks_per_wave = max(
        min(spark.sparkContext.defaultParallelism, max_useful_cores), 2
    )
    return tasks_per_wave * max(
        math.ceil(row_count / (tasks_per_wave * ROWS_PER_TASK)), 1
    )


def _with_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], needs_position: Column
) -> DataFrame:
    position = F.when(needs_position, composite_sort_key([_KEY_HASH, *order]))
    return rows.withColumn(_KEY_HASH, row_hash(key)).withColumn(_POSITION, position)


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
