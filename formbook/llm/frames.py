"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import quoted
from formbook.llm.columns import constant_array
from formbook.operators.joins import lookup_join
from formbook.operators.salting import HeavyKeys, find_heavy_keys
from formbook.sources.scratch import materialize

ROW_NO = "row_no"
# Input columns are nested in this struct to avoid name collisions with intermediate columns.
ORIGINAL = "original"

_MIN_HOT_KEY_ROWS = 256
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33
_BLOOM_KEYS_PER_WORD = 6
_MAX_SIEVE_WORDS = 1 << 22


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_no() -> Column:
    """Return a unique id per row, even for duplicates. It is stable only once materialized."""
    return F.monotonically_increasing_id().alias(ROW_NO)


def original(df: DataFrame) -> Column:
    return F.struct(*map(quoted, df.columns)).alias(ORIGINAL)


def restore_columns(df: DataFrame, added_cols: Sequence[str] = ()) -> DataFrame:
    """Unpack the original columns and append ``added_cols``, replacing any of the same name."""
    names = df.schema[ORIGINAL].dataType.names
    original_cols = [
        F.col(f"{ORIGINAL}.{quoted(name)}")
        for name in names
        if name.lower() not in added_cols
    ]
    return df.select(*original_cols, *added_cols)


def find_hot_keys(rows: DataFrame, key: str, spread_by: str = ROW_NO) -> HeavyKeys:
    """Find skewed ``key`` values that need salting in a join. ``rows`` should be cheap to scan."""
    return find_heavy_keys(rows, [[key]], [spread_by], min_rows=_MIN_HOT_KEY_ROWS)


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = ROW_NO,
) -> DataFrame:
    """Join materialized rows to a lookup table with few rows per key, salting hot keys."""
    return lookup_join(rows, lookup_df, [key], how, find_hot_keys(rows, key, spread_by))


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a zero-based row number in the given order, without shuffling to a single partition."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_idx = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        name, F.get(constant_array(list(offsets), "long"), partition_id) + local_idx
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the materialized ``keys_df``.

    The non-matches can then skip a shuffle. Membership of ``key`` is tested with a broadcast Bloom
    filter of bounded size; if the keys exceed its capacity, every row is a possible match.
    """
    num_words = keys_df.count() // _BLOOM_KEYS_PER_WORD + 1
    if num_words > _MAX_SIEVE_WORDS:
        return rows, rows.limit(0)
    word_idx = F.pmod(F.xxhash64(key), F.lit(num_words))
    bits = [F.expr(f"shiftleft(1L, hash({seed}, {quoted(key)}))") for seed in range(4)]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_idx.alias("_index")).agg(F.bit_or(mask).alias("_word"))
    )
    is_hit = (word_idx == F.col("_index")) & (mask.bitwiseAND(F.col("_word")) == mask)
    return rows.join(bloom_df, is_hit, "left_semi"), rows.join(
        bloom_df, is_hit, "left_anti"
    )
