"""Train/test splits, each expressed as a boolean condition that selects the test rows.

Computing a split takes a few aggregations over the key columns; applying it needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formbook.functions.columns import quoted, row_hash
from formbook.functions.numbers import strict_integer

# Number of holdout seasons, their minimum row count, and the random fallback's fraction and seed.
HELD_OUT_SEASONS = 2
MIN_TEST_ROWS = 200
TEST_FRACTION = 0.2
SEED = 42

# Number of hash bits resolved by each pass of the threshold search.
_BITS_PER_PASS = 12
_COPIES_PER_BLOCK = 1000


def choose_holdout(
    rows: DataFrame, key: Sequence[str], season: str = "season"
) -> Column:
    """Hold out the most recent seasons, or a random sample if they are missing or too small."""
    season_condition = season_holdout(rows, season)
    return (
        seeded_sample_condition(rows, key)
        if season_condition is None
        else season_condition
    )


def season_holdout(rows: DataFrame, season: str = "season") -> Column | None:
    """Return the condition for the most recent seasons, or None if missing or too small."""
    if season not in rows.columns:
        return None
    is_test, test_row_count = recent_seasons_condition(rows, season)
    return is_test if test_row_count >= MIN_TEST_ROWS else None


def number_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index to duplicate rows, so that all columns together form a unique key.

    Duplicates are counted before the shuffle. Heavily duplicated rows are repartitioned in blocks
    to avoid skew.
    """
    block_start = F.col("_block")
    duplicate_count = F.col("_copies")
    blocks_df = (
        rows.groupBy(*map(quoted, rows.columns))
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_block",
            F.explode(
                F.sequence(F.lit(0), duplicate_count - 1, F.lit(_COPIES_PER_BLOCK))
            ),
        )
    )
    overflow_df = blocks_df.filter(block_start > 0).repartition(block_start)
    indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK, duplicate_count) - 1
    )
    balanced_df = blocks_df.filter(block_start == 0).union(overflow_df)
    return balanced_df.withColumn(name, F.explode(indices)).drop("_block", "_copies")


def recent_seasons_condition(
    rows: DataFrame, season: str = "season", seasons: int = HELD_OUT_SEASONS
) -> tuple[Column, int]:
    """Return the condition for the last ``seasons`` seasons and the number of matching rows.

    The range covers consecutive season numbers, whether or not they have data. Rows without a
    season are never held out.
    """
    season_number = strict_integer(rows, season)
    counts_df = (
        rows.filter(season_number.isNotNull())
        .groupBy(season_number.alias(season))
        .count()
    )
    latest_counts = dict(counts_df.orderBy(F.desc(season)).take(seasons))
    if not latest_counts:
        return F.lit(False), 0
    first_season = max(latest_counts) - (seasons - 1)
    test_row_count = sum(
        count for year, count in latest_counts.items() if year >= first_season
    )
    return season_number.isNotNull() & (season_number >= first_season), test_row_count


def seeded_sample_condition(
    rows: DataFrame,
    key: Sequence[str],
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a condition that randomly samples exactly ``fraction`` of the rows, rounded up.

    Selects the rows with the lowest hashes of seed and key, so the sample is independent of row
    order and partitioning. Rows with the same key stay together; the count is exact if keys are
    unique.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}")
    key_hash = row_hash(key, seed)
    tie_break = F.xxhash64(key_hash, *key)
    hashes_df = rows.select(key_hash.alias("draw"), tie_break.alias("tie_break"))

    shift = 64 - _BITS_PER_PASS
    bucket_counts = _collect_bucket_counts(hashes_df, F.shiftright("draw", shift))
    rank = math.ceil(
        Fraction(str(fraction)) * sum(bucket["count"] for bucket in bucket_counts)
    )
    if rank == 0:
        return F.lit(False)
    while True:
        bucket, rank = _find_bucket_at_rank(bucket_counts, rank)
        hashes_df = hashes_df.filter(F.shiftright("draw", shift) == bucket[0])
        if bucket["count"] <= 1 << _BITS_PER_PASS or shift == 0:
            break
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket_counts = _collect_bucket_counts(hashes_df, F.shiftright("draw", shift))

    cutoff, _ = _find_bucket_at_rank(
        _collect_bucket_counts(hashes_df, "draw", "tie_break"), rank
    )
    return (key_hash < cutoff.draw) | (
        (key_hash == cutoff.draw) & (tie_break <= cutoff.tie_break)
    )


def split_name(is_test: Column) -> Column:
    """Return a ``split`` column that labels each row ``test`` or ``train``."""
    return F.when(is_test, "test").otherwise("train").alias("split")


def _collect_bucket_counts(rows: DataFrame, *bucket_columns: Column | str) -> list[Row]:
    return sorted(rows.groupBy(*bucket_columns).count().collect())


def _find_bucket_at_rank(bucket_counts: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket containing the row at ``rank``, and that row's rank within the bucket."""
    for bucket in bucket_counts:
        if rank <= bucket["count"]:
            return bucket, rank
        rank -= bucket["count"]
    raise RuntimeError("The rows changed while they were being split")
