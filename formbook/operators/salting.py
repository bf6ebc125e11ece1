"""Salting of heavy (skewed) join keys to distribute their rows across tasks.

Adaptive query execution detects skew by compressed size, so it can miss a heavy key whose rows are
near duplicates. Keys that a sample shows to be heavy are therefore salted explicitly: their rows
are hashed into salt buckets, and the matching row on the other side is replicated to each bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import row_hash
from formbook.operators.slicing import (
    MIN_SLICE_ROWS,
    SLICES_PER_PARTITION,
    Sample,
    draw_sizing_sample,
)

SALT = "_salt"


@dataclass(frozen=True)
class HeavyKeys:
    """The hashes of heavy values for each join key checked for skew, grouped by salt count."""

    found: Mapping[frozenset[str], Mapping[int, Sequence[int]]]
    spread_by: Sequence[str]

    def covers(self, key: Sequence[str]) -> bool:
        """Return whether the key was checked for skew, so all its heavy values are known."""
        return frozenset(key) in self.found

    def fills_a_task(self, key: Sequence[str]) -> bool:
        """Return whether any value of a checked key has at least one task's share of the rows."""
        return any(
            num_salts > SLICES_PER_PARTITION for num_salts in self.found[frozenset(key)]
        )

    def is_heavy(self, key: Sequence[str]) -> Column:
        """Return a predicate for rows with a heavy key value; always true for an unchecked key."""
        if not self.covers(key):
            return F.lit(True)
        return _key_hash(key).isin(list(chain(*self.found[frozenset(key)].values())))

    def salt(
        self, df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, Sequence[str]]:
        """Return both sides and the join key, salted to reduce skew without changing the result."""
        hashes_by_salt_count = self.found.get(frozenset(key))
        # Equal values of different types hash differently, so the two sides' salts would not match.
        types_match = all(
            df.schema[name].dataType == lookup_df.schema[name].dataType for name in key
        )
        if not hashes_by_salt_count or not types_match:
            return df, lookup_df, key
        num_salts = F.lit(1)
        for salt_count, hashes in hashes_by_salt_count.items():
            num_salts = F.when(_key_hash(key).isin(list(hashes)), salt_count).otherwise(
                num_salts
            )
        return (
            df.withColumn(SALT, F.pmod(F.hash(*self.spread_by), num_salts)),
            lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
            [*key, SALT],
        )


NO_HEAVY_KEYS = HeavyKeys({}, ())


def assume_light_keys(*keys: Sequence[str]) -> HeavyKeys:
    """Mark keys that cannot be skewed, such as row numbers, as having no heavy values."""
    return HeavyKeys({frozenset(key): {} for key in keys}, ())


def find_heavy_keys(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    salt_columns: Sequence[str],
    *,
    row_count: int | None = None,
    min_rows: int = MIN_SLICE_ROWS,
) -> HeavyKeys:
    """Detect the heavy values of all the join keys from a single sample.

    The result can be reused for any DataFrame with the same ``salt_columns``, which should
    distinguish rows within a key. A stale result affects only join balance, not correctness.
    """
    return heavy_keys_from_sample(
        draw_sizing_sample(df, row_count, min_rows), keys, salt_columns
    )


def heavy_keys_from_sample(
    sample: Sample | None, keys: Sequence[Sequence[str]], salt_columns: Sequence[str]
) -> HeavyKeys:
    """Like :func:`find_heavy_keys`, but reuse an existing sample."""
    if sample is None:
        return assume_light_keys(*keys)
    sample_df, samples_per_slice = sample
    hashes_df = sample_df.select(
        F.posexplode(F.array(*map(_key_hash, keys))).alias("key", "hash")
    )
    heavy_counts_df = (
        hashes_df.groupBy("key", "hash")
        .count()
        .filter(F.col("count") > samples_per_slice)
    )

    heavy_hashes = {frozenset(key): defaultdict(list) for key in keys}
    for key_index, key_hash, sample_count in heavy_counts_df.collect():
        num_salts = 1 << (sample_count // samples_per_slice).bit_length()
        heavy_hashes[frozenset(keys[key_index])][num_salts].append(key_hash)
    return HeavyKeys(heavy_hashes, salt_columns)


def _key_hash(key: Sequence[str]) -> Column:
    return row_hash(sorted(key))
