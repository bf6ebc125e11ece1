"""Detect candidate duplicate hashes in a table using two Bloom filters.

A hash already in the seen-once filter is added to the seen-twice filter. Both filters are sharded
by hash, and each shard is sized for its load and built in its own task. Map tasks send their part
of each shard in sparse form, as the hashes that set its bits, with at most two copies of each.

The seen-once filter grows with the table, so it stays local to the build tasks. The seen-twice
filter is folded to the smallest size its fill ratio allows, and further if it exceeds a byte limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.batches import sizes_to_offsets
from formbook.llm.frames import shuffle_partitions

# Number of bits set per hash, all within a single 64-bit word.
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_MAX_FILL_RATIO = 0.3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShardedBloomFilter:
    """A Bloom filter broadcast as the concatenated words of all shards and their offsets."""

    shared: Broadcast

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        words, offsets = self.shared.value
        shard = _shard_index(hashes, len(offsets) - 1)
        word_idx = offsets[shard] + _word_index(
            hashes, offsets[shard + 1] - offsets[shard]
        )
        masks = _bit_masks(hashes)
        return words[word_idx] & masks == masks


def build_duplicate_filter(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray], max_bytes: int
) -> ShardedBloomFilter:
    """Build a Bloom filter of every unsigned 64-bit hash that ``hash_fn`` yields more than once.

    The false positive rate is about 2%, and rises when ``max_bytes`` allows less than two bytes
    per duplicate hash. Each shard has at least one word.
    """
    num_shards = shuffle_partitions(df)

    def shard_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_hashes_by_shard(hash_fn(batch), num_shards)

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        seen_twice = _build_filter_shard(
            chain([first], batches), first["load"][0].as_py()
        )
        words = _fold_filter(seen_twice, max_bytes / num_shards).tobytes()
        yield pa.record_batch({"shard": first["shard"][:1], "words": [words]})

    shards_df = (
        df.mapInArrow(shard_hashes, "shard int, hashes array<long>")
        .repartitionById(num_shards, "shard")
        .withColumn("load", F.sum(F.size("hashes")).over(Window.partitionBy("shard")))
        .groupBy("shard")
        .applyInArrow(build_shard, "shard int, words binary")
    )
    words_by_shard = dict(shards_df.collect())
    parts = [
        np.frombuffer(words_by_shard.get(shard, bytes(8)), np.uint64)
        for shard in range(num_shards)
    ]
    filter_data = np.concatenate(parts), sizes_to_offsets([len(part) for part in parts])
    return ShardedBloomFilter(df.sparkSession.sparkContext.broadcast(filter_data))


def _split_hashes_by_shard(hashes: np.ndarray, num_shards: int) -> pa.RecordBatch:
    distinct, counts = np.unique(hashes, return_counts=True)
    capped_hashes = np.sort(np.concatenate([distinct, distinct[counts > 1]]))
    shard_ids, sizes = np.unique(
        _shard_index(capped_hashes, num_shards), return_counts=True
    )
    hash_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), capped_hashes.view(np.int64)
    )
    return pa.record_batch({"shard": shard_ids.astype(np.int32), "hashes": hash_lists})


def _build_filter_shard(
    batches: Iterator[pa.RecordBatch], num_hashes: int
) -> np.ndarray:
    """Build one shard of the seen-twice filter and return its 64-bit words."""
    num_words = 1 << (num_hashes // _HASHES_PER_WORD).bit_length()
    seen_once = np.zeros(num_words, np.uint64)
    seen_twice = np.zeros(num_words, np.uint64)
    for batch in batches:
        batch_hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        hashes, counts = np.unique(batch_hashes, return_counts=True)
        word_idx = _word_index(hashes, num_words)
        masks = _bit_masks(hashes)
        is_duplicate = (counts > 1) | (seen_once[word_idx] & masks == masks)
        np.bitwise_or.at(seen_twice, word_idx[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(seen_once, word_idx, masks)
    return seen_twice


def _fold_filter(words: np.ndarray, max_bytes: float) -> np.ndarray:
    """Halve the filter while it is sparse or too large. Folding never causes false negatives."""
    while len(words) > 1:
        halved = np.bitwise_or(*np.split(words, 2))
        if (
            words.nbytes <= max_bytes
            and np.bitwise_count(halved).mean() > 64 * _MAX_FILL_RATIO
        ):
            break
        words = halved
    return words


def _shard_index(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign shards by hash range, so that sorted hashes are grouped by shard."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def _word_index(hashes: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    return hashes.view(np.int64) & (num_words - 1)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _ODD_MULTIPLIER
    bits = [np.uint64(1) << (mixed >> (58 - 6 * i) & 63) for i in range(_BITS_PER_HASH)]
    return np.bitwise_or.reduce(bits)
