"""Mix data sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. Any source that would be repeated more than
``max_epochs`` times is capped, and its excess is redistributed until no source exceeds its cap.
Each document is then included once per full epoch of its source. For the remaining fractional
epoch, documents are sampled in seeded random order until the word count is closest to the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.columns import constant_array, null_safe_key, word_count
from formbook.llm.frames import (
    find_hot_keys,
    original,
    restore_columns,
    with_global_rank,
)
from formbook.operators.joins import lookup_join
from formbook.operators.salting import HeavyKeys
from formbook.sources.scratch import materialize, staged

# Takes one row per source, with ``source`` and ``source_size``, and adds ``weight``.
type Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 62


@dataclass(frozen=True)
class Mix:
    """The result of mixing, at three levels of detail.

    ``sources``: source, weight, source_size, target and epochs.
    ``documents``: doc_id, size, source_size, target, taken, source and copies for each input row.
    ``rows``: the input rows, each repeated by its number of copies.
    """

    sources: DataFrame
    documents: DataFrame
    rows: DataFrame


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        constant_array(list(weights), "string"),
        constant_array(list(weights.values()), "double"),
    )
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(default_weight)
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_global_rank(sources_df, [F.asc_nulls_last("source")], "rank")
        weight_idx = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.get(constant_array(weights, "double"), weight_idx)
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mix:
    """Resample ``docs`` by ``source`` to a budget of ``budget_share`` times the total word count.

    Each source ends up within half a document of its target, and sampling is independent of row
    order and partitioning. A null source is treated as its own source, and a null text has zero
    words. Sources with no words or without a positive weight contribute no rows; if all other
    sources reach their caps, the mix stays under budget. Rows with the same ``doc_id`` and ``text``
    are sampled as one document and get the same number of copies. Empty input returns an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    sampling_cols = [null_safe_key(F.col("source")).alias("key"), draw.alias("draw")]
    size = word_count(F.col("text")).alias("size")
    doc_sizes_df = materialize(docs.select("doc_id", "source", size, *sampling_cols))
    hot_keys = find_hot_keys(doc_sizes_df, "key", spread_by="draw")

    source_sizes_df = doc_sizes_df.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    with staged(weighting(source_sizes_df)) as weighted_df:
        targets_df = _allocate_capped_targets(weighted_df, budget_share, max_epochs)
        plan_df = materialize(
            targets_df.join(
                _find_cutoff_draws(doc_sizes_df, targets_df, hot_keys), "key", "left"
            )
        )

    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    copies = (F.floor("epochs") + is_sampled.cast("int")).cast("int")

    def with_copies(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, plan_df.drop("source"), ["key"], "left", hot_keys
        ).withColumn("copies", copies)

    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    resampled_df = with_copies(docs.select(original(docs), *sampling_cols)).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return Mix(
        sources=plan_df.select("source", "weight", "source_size", "target", "epochs"),
        documents=with_copies(doc_sizes_df).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        ),
        rows=restore_columns(resampled_df),
    )


def _allocate_capped_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` and ``epochs``, raising the words per unit of weight until it converges."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    epochs = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources_df.select("key", "source", "source_size", "weight").withColumns(
        {"target": target, "epochs": epochs}
    )


def _find_cutoff_draws(
    doc_sizes_df: DataFrame, targets_df: DataFrame, hot_keys: HeavyKeys
) -> DataFrame:
    """Return the inclusive ``draw`` cutoff for each source's fractional epoch.

    The cumulative sum is computed over buckets of draws first, then within the bucket where it
    reaches the target. This limits each window partition to about the square root of the row count.
    """
    shift = _DRAW_BITS - math.isqrt(doc_sizes_df.count()).bit_length()
    bucket = F.shiftright("draw", shift)
    remaining_words = F.col("target") - F.floor("epochs") * F.col("source_size")

    def sum_preceding_sizes(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_by)) - F.col(
            "size"
        )

    cutoff_buckets_df = (
        doc_sizes_df.groupBy("key", bucket.alias("bucket"))
        .agg(F.sum("size").alias("size"))
        .join(targets_df.select("key", remaining_words.alias("wanted")), "key")
        .withColumn("wanted", F.col("wanted") - sum_preceding_sizes("bucket"))
        .filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
        .drop("size")
    )
    is_sampled = sum_preceding_sizes("draw") + F.col("size") / 2 < F.col("wanted")
    max_sampled_draw = F.max(F.when(F.col("is_taken"), F.col("draw")))
    return (
        lookup_join(
            doc_sizes_df, materialize(cutoff_buckets_df), ["key"], "inner", hot_keys
        )
        .filter(bucket == F.col("bucket"))
        .groupBy("key", "bucket", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("is_taken", is_sampled)
        .groupBy("key")
        .agg(
            F.coalesce(max_sampled_draw, F.shiftleft(F.min("bucket"), shift) - 1).alias(
                "last_draw"
            )
        )
    )
