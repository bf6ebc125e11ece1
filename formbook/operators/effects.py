"""Ridge estimation of two-way crossed effects, such as offences and their opposing defences.

There is one unknown per member and side, too many to solve on a single machine. Most edges connect
members of the same cluster, so the system is nearly block diagonal and tasks can solve each small
block exactly. Cross-block edges are handled by conjugate gradients, using the block solves as a
block Jacobi preconditioner. The Chronopoulos and Gear (1989) variant is used because it needs only
one global reduction per iteration.
"""

from __future__ import annotations

import sys
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from formbook.errors import TrainingError
from formbook.operators.joins import lookup_join
from formbook.operators.salting import find_heavy_keys
from formbook.sources.scratch import materialize, staged

# Pickle this module by value so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 128
_PROPAGATION_ROUNDS = 5
_TOLERANCE = 1e-12
_MAX_STEPS = 1000
_MEMBER_KEY = ("problem", "member")
_PARTNER_KEY = ("problem", "partner")
_EFFECT_KEY = (*_MEMBER_KEY, "is_left")


def fit_crossed_effects(
    meetings: DataFrame, penalty: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Model each value as the sum of its problem's mean, a left effect and a right effect.

    The effects minimise the sum of squared errors plus ``penalty`` times the sum of squared effects.

    Args:
        meetings: Observations with non-null ``problem`` (each solved independently), ``left``,
            ``right`` and ``value``, plus ``cluster``, a partitioning hint that affects only speed.
        penalty: L2 regularisation strength. Must be positive, which makes the solution unique.
        block_size: Clusters with more members than this are split into multiple blocks.

    Returns:
        ``problem``, ``member``, ``is_left``, ``meetings`` (a count), ``mean`` and ``effect``.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}")
    edges = materialize(_build_edges(meetings))
    blocks = _assign_blocks(edges, block_size)
    partner_blocks = blocks.withColumnsRenamed(
        {"member": "partner", "block": "partner_block"}
    )
    heavy_keys = find_heavy_keys(
        edges, [_MEMBER_KEY, _PARTNER_KEY], ["member", "partner"]
    )
    edges_with_blocks = lookup_join(
        lookup_join(edges, blocks, _MEMBER_KEY, heavy=heavy_keys),
        partner_blocks,
        _PARTNER_KEY,
        heavy=heavy_keys,
    )
    is_intra_block = F.col("block") == F.col("partner_block")

    unknowns = edges_with_blocks.groupBy(*_EFFECT_KEY, "block").agg(
        F.sum("meetings").alias("meetings"),
        F.sum("total").alias("total"),
        # The collected list is bounded by the size of the block.
        F.collect_list(F.when(is_intra_block, F.struct("partner", "meetings"))).alias(
            "inner"
        ),
    )
    means = edges.groupBy("problem").agg(
        (F.sum("total") / F.sum("meetings")).alias("mean")
    )
    initial_residual = F.col("total") - F.col("meetings") * F.col("mean")
    heavy_problems = find_heavy_keys(blocks, [["problem"]], ["member"])
    state = lookup_join(unknowns, means, ["problem"], heavy=heavy_problems).withColumn(
        "residual", initial_residual
    )
    with staged(
        edges_with_blocks.filter(~is_intra_block).select(
            *_EFFECT_KEY, "partner", "meetings"
        )
    ) as cross_edges:
        if cross_edges.isEmpty():
            solution = _solve_blocks(state, penalty).withColumnRenamed(
                "guess", "effect"
            )
        else:
            solution = _conjugate_gradients(state, cross_edges, penalty)
    return solution.select(*_EFFECT_KEY, "meetings", "mean", "effect")


def _build_edges(meetings: DataFrame) -> DataFrame:
    """Return an edge in each direction per observed pair, with its row count and value sum."""
    pairs = meetings.groupBy("problem", "left", "right").agg(
        F.count("*").alias("meetings"),
        F.sum("value").alias("total"),
        F.min(F.xxhash64("cluster")).alias("cluster"),
    )
    directions = [
        F.struct(
            F.lit(src == "left").alias("is_left"),
            F.col(src).alias("member"),
            F.col(dst).alias("partner"),
        )
        for src, dst in (("left", "right"), ("right", "left"))
    ]
    return pairs.select(
        "problem", F.inline(F.array(*directions)), "meetings", "total", "cluster"
    )


def _assign_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to a block, using one block per cluster and splitting oversized ones."""
    members = edges.groupBy(*_MEMBER_KEY).agg(F.min("cluster").alias("cluster"))
    assignments = materialize(_hash_into_blocks(members, block_size))
    if not assignments.filter(F.col("parts") > 1).isEmpty():
        assignments = materialize(
            _hash_into_blocks(
                _refine_clusters(assignments.select(*members.columns), edges),
                block_size,
            )
        )
    return assignments.select(*_MEMBER_KEY, "block")


def _hash_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each cluster into ``parts`` blocks averaging at most ``block_size`` members."""
    cluster_key = ["problem", "cluster"]
    block_counts = members.groupBy(*cluster_key).agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    block = F.xxhash64("cluster", F.pmod(F.xxhash64("member"), "parts"))
    return lookup_join(members, block_counts, cluster_key).withColumn("block", block)


def _refine_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Split clusters into groups of members a few hops apart, using minimum-label propagation."""
    member_cluster_key = [*_MEMBER_KEY, "cluster"]
    labels = members.withColumn("circle", F.xxhash64("member"))
    for _ in range(_PROPAGATION_ROUNDS):
        messages = lookup_join(
            edges.select(*_MEMBER_KEY, "partner"), labels, _MEMBER_KEY, "inner"
        ).select("problem", F.col("partner").alias("member"), "cluster", "circle")
        candidate_labels = labels.unionByName(messages)
        min_labels = candidate_labels.groupBy(*member_cluster_key).agg(
            F.min("circle").alias("circle")
        )
        labels = materialize(
            lookup_join(min_labels, members, member_cluster_key, "left_semi")
        )
    return labels.select(*_MEMBER_KEY, F.xxhash64("cluster", "circle").alias("cluster"))


def _solve_blocks(state: DataFrame, penalty: float) -> DataFrame:
    """Add ``guess``, each block's solution for the current residuals, ignoring cross-block edges."""
    schema = StructType([*state.schema, StructField("guess", DoubleType())])
    blocks = state.groupBy("problem", "block")
    return blocks.applyInArrow(lambda block: _solve_block(block, penalty), schema)


def _solve_block(block: pa.Table, penalty: float) -> pa.Table:
    sides = block["is_left"].to_pylist()
    members = block["member"].to_pylist()
    row_by_key = {key: row for row, key in enumerate(zip(sides, members, strict=True))}
    normal_matrix = np.diag(block["meetings"].to_numpy() + float(penalty))
    for row, edges in enumerate(block["inner"].to_pylist()):
        for edge in edges or ():
            normal_matrix[row, row_by_key[not sides[row], edge["partner"]]] = edge[
                "meetings"
            ]
    solution = np.linalg.solve(normal_matrix, block["residual"].to_numpy())
    return block.append_column("guess", pa.array(solution))


def _conjugate_gradients(
    state: DataFrame, cross_edges: DataFrame, penalty: float
) -> DataFrame:
    """Solve for ``effect`` by preconditioned conjugate gradients, iterating until convergence.

    ``guess`` is the preconditioned residual and ``direction`` is the search direction. ``image``
    and ``direction_image`` are their respective products with the system matrix.
    """
    state = state.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    )
    residual = F.col("residual")
    precond_residual = F.col("guess")
    threshold = prev_rho = prev_alpha = None
    with ExitStack() as staging_stack:
        for _ in range(_MAX_STEPS):
            with staged(_solve_blocks(state, penalty)) as preconditioned:
                staging_stack.close()
                state = staging_stack.enter_context(
                    staged(_with_matvec_product(preconditioned, cross_edges))
                )
            max_residual, rho, curvature = state.agg(
                F.max(F.abs(residual)),
                F.sum(residual * precond_residual),
                F.sum(F.col("image") * precond_residual),
            ).first()
            threshold = max_residual * _TOLERANCE if threshold is None else threshold
            if max_residual <= threshold:
                return materialize(state.drop("inner"))

            beta = rho / prev_rho if prev_rho else 0.0
            alpha = rho / (curvature - (beta * rho / prev_alpha if beta else 0.0))
            prev_rho, prev_alpha = rho, alpha
            direction = precond_residual + beta * F.col("direction")
            direction_image = F.col("image") + beta * F.col("direction_image")
            state = state.withColumns(
                {
                    "effect": F.col("effect") + alpha * direction,
                    "residual": residual - alpha * direction_image,
                    "direction": direction,
                    "direction_image": direction_image,
                }
            ).drop("guess", "image")
    raise TrainingError(f"The effects did not settle in {_MAX_STEPS} steps")


def _with_matvec_product(
    preconditioned: DataFrame, cross_edges: DataFrame
) -> DataFrame:
    """Add ``image``, the system matrix times ``guess``: the residual plus the cross-block terms."""
    cross_terms = (
        lookup_join(
            cross_edges,
            preconditioned.select(*_EFFECT_KEY, "guess"),
            _EFFECT_KEY,
            "inner",
        )
        .groupBy(
            "problem",
            (~F.col("is_left")).alias("is_left"),
            F.col("partner").alias("member"),
        )
        .agg(F.sum(F.col("meetings") * F.col("guess")).alias("pull"))
    )
    product = F.col("residual") + F.coalesce("pull", F.lit(0.0))
    return (
        lookup_join(preconditioned, cross_terms, _EFFECT_KEY)
        .withColumn("image", product)
        .drop("pull")
    )
