"""Size-balanced sharding using histogram sort.

Each round scans a narrow table of keys and sizes to get exact byte and row counts between candidate
boundaries. Only bins that are still too coarse are refined in the next round. Once every splitter
is within tolerance, the documents are shuffled once. Each shard is split into enough key ranges to
keep tasks small, and the row counts determine the first slot of each range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.columns import (
    constant_array,
    binary_search_floor,
    sortable_bytes,
    utf8_bytes,
)
from formbook.llm.frames import original, restore_columns, row_no, shuffle_partitions
from formbook.sources.scratch import materialize, staged

_PROBES_PER_ROUND = 4096
_BYTES_PER_RANGE = 256 << 20
# Caps the size of the histogram collected to the driver. Past this limit, ranges get larger instead.
_MAX_RANGES = 1 << 16
# Sorts before every hex digit, so a group key sorts before longer keys that have it as a prefix.
_GROUP_SEPARATOR = "-"
_MAX_UNSPLIT_GROUP_SHARE = 0.1


class KeyRange(NamedTuple):
    """The keys sorted by one task, from ``first_key`` up to the next range's ``first_key``.

    ``is_tied`` flags skew: rows with an identical key make up more than half of a task's bytes.
    """

    first_key: str
    shard: int
    first_slot: int
    is_tied: bool = False


class _Bin(NamedTuple):
    first: str
    last: str
    rows: int
    size: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (consecutive from 0).

    Shards and slots are ordered by ``key``, a string or binary column with null treated as empty.
    It defaults to a hash of the text, giving a deterministic pseudo-random order. Rows with the
    same key are contiguous and ordered by ``doc_id``, nulls last. Such a group stays in one shard
    unless it exceeds a tenth of the shard size or half of the task size.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or
    as close as possible without splitting documents and groups. Null text has size 1. Small inputs
    may leave some shards empty. Duplicate rows each get their own slot; if the duplicates of one
    row overload a task, the table is materialized with a row number as a tiebreaker.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance must not be negative")
    text_key = sortable_bytes(F.xxhash64("text"))
    id_key = sortable_bytes(F.col("doc_id"))
    if key is None:
        group_key, tiebreaker = text_key, id_key
    else:
        group_key = F.coalesce(key.cast("binary"), F.lit(b""))
        tiebreaker = F.concat(id_key, text_key)
    keyed = docs.select(
        original(docs),
        F.concat_ws(_GROUP_SEPARATOR, F.hex(group_key), F.hex(tiebreaker)).alias("key"),
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
    )
    ranges = find_ranges(keyed, num_shards, tolerance)
    if any(r.is_tied for r in ranges):
        keyed = materialize(
            keyed.withColumn("key", F.concat("key", F.hex(sortable_bytes(row_no()))))
        )
        ranges = find_ranges(keyed, num_shards, tolerance)
    with_range = keyed.withColumn("range", range_index(ranges, F.col("key")))
    repartitioned = with_range.repartitionById(len(ranges), "range")

    shard = F.get(constant_array([r.shard for r in ranges], "int"), "range")
    first_slot = F.get(constant_array([r.first_slot for r in ranges], "long"), "range")
    slot = (
        first_slot + F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    sharded = repartitioned.withColumns({"shard": shard, "slot": slot})
    return restore_columns(sharded, ["size", "shard", "slot"])


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def range_index(ranges: Sequence[KeyRange], key: Column) -> Column:
    return binary_search_floor([r.first_key for r in ranges], key)


def find_ranges(
    keyed: DataFrame, num_shards: int = 1, tolerance: float = 0.001
) -> list[KeyRange]:
    """Compute ascending key ranges for rows with a hexadecimal ``key`` and a positive ``size``.

    Keys with the same prefix before the hyphen form a group. Small groups are not split.
    """
    with staged(keyed.select("key", "size")) as keys:
        bins = _collect_bins(keys, [])
        total_bytes = bins[0].size
        if total_bytes is None:
            return [KeyRange("", 0, 0)]
        num_tasks = min(
            max(shuffle_partitions(keys), total_bytes / _BYTES_PER_RANGE), _MAX_RANGES
        )
        ranges_per_shard = math.ceil(num_tasks / num_shards)
        shard_size = total_bytes / num_shards
        tolerance_bytes = tolerance * shard_size

        def get_group_key(bin_: _Bin) -> str | None:
            first, last = (
                key.partition(_GROUP_SEPARATOR)[0] for key in (bin_.first, bin_.last)
            )
            return first if first == last else None

        def is_coarse(bin_: _Bin, offset: int) -> bool:
            if bin_.first == bin_.last:
                return False
            if bin_.size > shard_size / ranges_per_shard / 2:
                return True
            if (
                get_group_key(bin_) not in split_groups
                and bin_.size <= _MAX_UNSPLIT_GROUP_SHARE * shard_size
            ):
                return False
            next_boundary = (
                math.floor((offset + tolerance_bytes) / shard_size) + 1
            ) * shard_size
            return next_boundary < offset + bin_.size - tolerance_bytes

        split_groups = {None}
        while coarse_bins := [
            b for b, offset in _with_byte_offsets(bins) if is_coarse(b, offset)
        ]:
            split_groups.update(map(get_group_key, coarse_bins))
            bins = sorted(
                [*set(bins).difference(coarse_bins), *_refine_bins(keys, coarse_bins)]
            )
    return _bins_to_ranges(bins, total_bytes, num_shards, ranges_per_shard)


def _with_byte_offsets(bins: Sequence[_Bin]) -> list[tuple[_Bin, int]]:
    """Pair each bin with its starting byte offset."""
    return list(zip(bins, accumulate((b.size for b in bins), initial=0), strict=False))


def _refine_bins(keys: DataFrame, coarse_bins: Sequence[_Bin]) -> list[_Bin]:
    """Split each bin on the first few hex digits after the common prefix of its keys."""
    extra_digits = max(
        1, ((_PROBES_PER_ROUND // len(coarse_bins)).bit_length() - 1) // 4
    )
    prefix_lengths = [
        len(commonprefix([b.first, b.last])) + extra_digits for b in coarse_bins
    ]
    binned = keys.withColumn(
        "bin", binary_search_floor([b.first for b in coarse_bins], F.col("key"))
    )
    last_key = F.get(constant_array([b.last for b in coarse_bins], "string"), "bin")
    key_prefix = F.left("key", F.get(constant_array(prefix_lengths, "int"), "bin"))
    return _collect_bins(
        binned.filter(F.col("key") <= last_key), [F.col("bin"), key_prefix]
    )


def _collect_bins(keys: DataFrame, group_cols: Sequence[Column]) -> list[_Bin]:
    histogram = keys.groupBy(*group_cols).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return [_Bin(*row[len(group_cols) :]) for row in histogram.collect()]


def _bins_to_ranges(
    bins: Sequence[_Bin], total_bytes: int, num_shards: int, ranges_per_shard: int
) -> list[KeyRange]:
    """Assign each bin to the range that contains its byte midpoint."""

    def get_range_id(bin_with_offset: tuple[_Bin, int]) -> int:
        bin_, offset = bin_with_offset
        return (
            (2 * offset + bin_.size)
            * num_shards
            * ranges_per_shard
            // (2 * total_bytes)
        )

    half_task_bytes = total_bytes / (2 * num_shards * ranges_per_shard)
    ranges, shard_row_counts = [], [0] * num_shards
    for range_id, members in groupby(_with_byte_offsets(bins), get_range_id):
        range_bins = [b for b, _ in members]
        shard = range_id // ranges_per_shard
        is_tied = any(b.rows > 1 and b.size > half_task_bytes for b in range_bins)
        ranges.append(
            KeyRange(range_bins[0].first, shard, shard_row_counts[shard], is_tied)
        )
        shard_row_counts[shard] += sum(b.rows for b in range_bins)
    return ranges
