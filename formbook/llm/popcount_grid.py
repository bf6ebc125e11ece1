"""Link 64-bit fingerprints within a small Hamming distance using a grid join on popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one
bit moves the point by one step, so Manhattan distance is a lower bound on Hamming distance.

The boundaries between adjacent values on each axis are assigned colours round-robin. Two points
within distance ``d`` are separated by boundaries of at most ``d`` colours, so they share a cell in
at least one of the shifted grids that omit ``d`` colours. Within a cell, candidate pairs are
filtered by the lower bound and then verified by exact Hamming distance.

Cells that are oversized, because of near-duplicates or the size of the table, are recursively
split on the bits that vary within them. This bounds the number of points a task compares pairwise
without losing any links.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.components import union_labels
from formbook.llm.frames import attach
from formbook.operators.joins import union_all
from formbook.sources.scratch import materialize, staged


@dataclass(frozen=True)
class PopcountGrids:
    """A family of shifted grids over the popcounts of ``segment_bits``-bit segments.

    Each grid uses the boundaries of ``kept_colours`` colours. Higher values give smaller cells but
    more grids. All families with the same ``distance`` produce the same links.
    """

    distance: int
    segment_bits: int = 4
    kept_colours: int = 2

    def __post_init__(self) -> None:
        if (
            self.distance < 0
            or self.segment_bits not in (2, 4)
            or self.kept_colours < 1
        ):
            raise ValueError(
                f"{self} needs segments of 2 or 4 bits, a colour and a distance"
            )

    def point(self, fingerprint: Column) -> Column:
        """Unary-encode the popcounts as one long: count ``c`` sets a segment's ``c`` lowest bits.

        Each bit indicates which side of one boundary the point is on, so the Manhattan distance
        between two points equals the Hamming distance between their encodings.
        """
        low_bit_mask = _signed_long_literal(
            sum(1 << start for start in range(0, 64, self.segment_bits))
        )
        bit_planes = [
            F.shiftright(fingerprint, i).bitwiseAND(low_bit_mask)
            for i in range(self.segment_bits)
        ]
        unary_terms = [
            F.shiftleft(reduce(lambda a, b: a.bitwiseAND(b), subset), level)
            for level in range(self.segment_bits)
            for subset in combinations(bit_planes, level + 1)
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), unary_terms)

    def walls(self) -> list[int]:
        """Return one bitmask per grid, selecting the bits of a point that identify its cell."""
        num_colours = self.distance + self.kept_colours
        bit_colours = [
            sum(divmod(bit, self.segment_bits)) % num_colours for bit in range(64)
        ]
        return [
            sum(
                1 << bit for bit in range(64) if bit_colours[bit] not in omitted_colours
            )
            for omitted_colours in combinations(range(num_colours), self.distance)
        ]


def link_near_fingerprints(
    fingerprints_df: DataFrame, grids: PopcountGrids, *, max_cell_size: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``grids.distance``.

    The edges form exactly the same connected components as the full set of matching pairs.
    ``fingerprints_df`` must be a staged table of distinct ``fingerprint`` values. Each cell emits a
    spanning forest instead of all pairs, so the edge count is at most linear in the input size.
    """
    if max_cell_size < 2:
        raise ValueError("max_cell_size must be at least 2")
    points_df = fingerprints_df.select(
        "fingerprint", grids.point(F.col("fingerprint")).alias("point")
    )
    grid_masks = F.array(*map(_signed_long_literal, grids.walls()))
    assigned_df = _assign_cells(
        points_df.withColumn("cell", F.lit(0)), "point", grid_masks
    )
    finalized_dfs = []
    with ExitStack() as stack:
        while True:
            oversized_df = stack.enter_context(
                staged(
                    _split_oversized_cells(assigned_df, grids.distance, max_cell_size)
                )
            )
            if oversized_df.isEmpty():
                break
            joined_df = attach(
                assigned_df, oversized_df, "cell", spread_by="fingerprint"
            )
            finalized_dfs.append(joined_df.filter(F.isnull("finer")).drop("finer"))
            subdivided_df = _assign_cells(
                joined_df.filter(F.isnotnull("finer")), "fingerprint", F.col("finer")
            )
            assigned_df = stack.enter_context(staged(subdivided_df))
        cells_df = (
            union_all([*finalized_dfs, assigned_df])
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        distance = grids.distance
        return materialize(
            cells_df.mapInArrow(
                lambda batches: _link_cells(batches, distance), "a long, b long"
            )
        )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _assign_cells(
    points_df: DataFrame, coordinate_col: str, masks: Column
) -> DataFrame:
    """Return one row per point and mask. Cell hash collisions only cause extra comparisons."""
    exploded_df = points_df.select("*", F.posexplode(masks).alias("grid", "mask"))
    cell = F.xxhash64("cell", "grid", F.col(coordinate_col).bitwiseAND(F.col("mask")))
    return exploded_df.select(cell.alias("cell"), "point", "fingerprint")


def _split_oversized_cells(
    assigned_df: DataFrame, distance: int, max_cell_size: int
) -> DataFrame:
    """Return oversized cells with their varying bits split round-robin into ``distance + 1`` masks.

    Two fingerprints within ``distance`` match under at least one mask. A cell with fewer varying
    bits than masks cannot be split, but contains at most ``2 ** distance`` points.
    """
    cell_stats_df = assigned_df.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"),
    )
    varying_bits = F.array_remove(
        F.expr("transform(sequence(0, 63), b -> varying & shiftleft(1L, b))"), 0
    )

    def build_mask(mask_idx: int) -> Column:
        mask_bits = F.filter(varying_bits, lambda _, i: i % (distance + 1) == mask_idx)
        return F.aggregate(
            mask_bits, _signed_long_literal(0), lambda acc, bit: acc.bitwiseOR(bit)
        )

    should_split = (F.col("size") > max_cell_size) & (F.bit_count("varying") > distance)
    subcell_masks = F.array(*map(build_mask, range(distance + 1)))
    return cell_stats_df.filter(should_split).select(
        "cell", subcell_masks.alias("finer")
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by cell, buffering each batch's last cell until complete."""
    buffered_rows = np.zeros((3, 0), np.uint64)
    for batch in batches:
        batch_rows = np.array([column.to_numpy() for column in batch.columns]).view(
            np.uint64
        )
        rows = np.concatenate([buffered_rows, batch_rows], axis=1)
        last_cell_start = np.argmax(rows[0] == rows[0, -1])
        buffered_rows = rows[:, last_cell_start:]
        yield _find_spanning_edges(*rows[:, :last_cell_start], distance)
    yield _find_spanning_edges(*buffered_rows, distance)


def _find_spanning_edges(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, distance: int
) -> pa.RecordBatch:
    row_indices = labels = left = np.arange(len(cells))
    cell_ends = np.searchsorted(cells.view(np.int64), cells.view(np.int64), "right")
    for offset in count(1):
        left = left[left + offset < cell_ends[left]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= distance
        ]
        labels = (
            union_labels(labels, matches, matches + offset) if len(matches) else labels
        )
    signed_fingerprints = fingerprints.view(np.int64)
    is_non_root = labels != row_indices
    return pa.record_batch(
        {
            "a": signed_fingerprints[is_non_root],
            "b": signed_fingerprints[labels[is_non_root]],
        }
    )
