"""Connected components by randomised contraction.

Each round assigns new random priorities to the nodes. Tasks compute local components on bounded
blocks of edges, and each node is merged into the node with the lowest priority value that it is
connected to in any block. The edges are then relabelled, leaving at most three quarters of the
nodes in expectation, and usually far fewer. Each round is checkpointed to shared storage, which
truncates the lineage and limits recomputation after an executor loss to one step.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import attach, find_hot_keys
from formbook.operators.joins import lookup_join
from formbook.sources.scratch import materialize, staged


def connected_components(edges: DataFrame, *, block_links: int = 500_000) -> DataFrame:
    """Label each ``node`` that has a neighbour with the representative node of its ``component``.

    ``edges`` has the long columns ``a`` and ``b``. Edges are undirected and may be duplicated.
    """
    with ExitStack() as stack:
        mappings = []
        edges = stack.enter_context(staged(_deduplicate_edges(edges)))
        while num_edges := edges.count():
            blocks = edges.coalesce(math.ceil(num_edges / block_links))
            mappings.append(
                stack.enter_context(
                    staged(_propose_merges(blocks, len(mappings), block_links))
                )
            )
            edges = stack.enter_context(
                staged(_deduplicate_edges(_relabel_edges(edges, mappings[-1])))
            )

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined = attach(
                mapping, labels.toDF("component", "end"), "component", "left", "node"
            )
            composed = joined.select(
                "node", F.coalesce("end", "component").alias("component")
            )
            labels = stack.enter_context(staged(composed))
        return materialize(labels)


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each index points to the smallest in its component."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
        if not len(left):
            return labels
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _propose_merges(edges: DataFrame, round_number: int, block_links: int) -> DataFrame:
    # Multiplying by an odd number is a bijection on 64-bit integers, so priorities never tie.
    rng = random.Random(round_number)
    offset = np.uint64(rng.getrandbits(64))
    multiplier = np.uint64(rng.getrandbits(64) | 1)

    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[col].to_numpy() for col in "ab" for batch in block]
        )
        hashed = ((endpoints.view(np.uint64) + offset) * multiplier).view(np.int64)
        priorities, first_idx, ranks = np.unique(
            hashed, return_index=True, return_inverse=True
        )
        roots = union_labels(np.arange(len(priorities)), *np.split(ranks, 2))
        nodes = endpoints[first_idx]
        return pa.record_batch(
            {"node": nodes, "to": nodes[roots], "priority": priorities[roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_links:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    proposals = edges.mapInArrow(
        contract_partition, "node long, to long, priority long"
    )
    return proposals.groupBy("node").agg(F.min_by("to", "priority").alias("component"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = edges
    for col, other_col in ("ab", "ba"):
        hot_keys = find_hot_keys(edges, col, spread_by=other_col)
        joined = lookup_join(
            joined, mapping.toDF(col, f"new_{col}"), [col], "inner", hot_keys
        )
    return joined.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
