"""Near-duplicate detection with SimHash.

Documents with the same fingerprint are first collapsed into one node, so identical copies cost no
more than a single document. Similar fingerprints are linked by a grid join on their per-segment
popcounts, and each connected component forms one duplicate group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formbook.llm.batches import use_small_batches
from formbook.llm.columns import document_key, utf8_bytes
from formbook.llm.components import connected_components
from formbook.llm.frames import (
    ROW_NO,
    attach,
    original,
    restore_columns,
    row_no,
    split_by_bloom_filter,
)
from formbook.llm.popcount_grid import PopcountGrids, link_near_fingerprints
from formbook.sources.scratch import materialize, staged

_SEED = 42
_MAX_DISTANCE = 8
_CHUNK_BYTES = 1 << 16
_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of the full text.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words is hashed as one shingle, and text without words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _iter_text_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` per row.

    Fingerprints (see :func:`simhash`) are linked if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component.
    Exactly one row per group is marked ``kept``, even if that row has duplicates. Null text is
    treated as empty, so all texts without words form one group. A null ``doc_id`` sorts last. Empty
    input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).drop(
        "document", "kept_document"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps per group, with all input columns."""
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        F.col("group_size") > 1
    )
    duplicate_keys = materialize(
        duplicates.select("document", "kept_document").distinct()
    )
    keyed = docs.select(original(docs), document_key().alias("document"))
    candidates, unique_docs = split_by_bloom_filter(keyed, duplicate_keys, "document")
    keys_to_drop = duplicate_keys.filter(F.col("document") != F.col("kept_document"))
    deduplicated = candidates.dropDuplicates(["document"]).join(
        keys_to_drop, "document", "left_anti"
    )
    return restore_columns(unique_docs.unionByName(deduplicated))


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at word boundaries, each small enough for a 16-bit word count."""
    start = 0
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + _CHUNK_BYTES).start()
        yield text[start:end]
        start = end


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance 0 to {_MAX_DISTANCE}"
        )
    fingerprinted = materialize(_compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "document", ROW_NO
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    with staged(distinct_fingerprints) as nodes:
        edges = link_near_fingerprints(nodes, PopcountGrids(max_distance))
        groups = materialize(_summarize_groups(nodes, connected_components(edges)))

    canonical_row = F.coalesce("first", sort_key)
    return attach(fingerprinted, groups, "fingerprint").select(
        "doc_id",
        "fingerprint",
        canonical_row["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_row[ROW_NO] == F.col(ROW_NO)).alias("kept"),
        "document",
        canonical_row["document"].alias("kept_document"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unsigned = (simhash(text.as_py(), shingle_words) for text in batch["text"])
            signed = np.fromiter(unsigned, np.uint64).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(signed)
            )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("document"),
        utf8_bytes("text").alias("text"),
    )
    fingerprinted = texts.mapInArrow(
        fingerprint_batches, "doc_id long, document string, fingerprint long"
    )
    return fingerprinted.select("*", row_no())


def _summarize_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the group's ``first`` row and ``size`` for each fingerprint in a multi-row group."""
    components = components.withColumnRenamed("node", "fingerprint")
    component_stats = (
        nodes.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    )
    linked_groups = attach(
        components, component_stats, "component", spread_by="fingerprint"
    ).drop("component")
    isolated_groups = nodes.filter(F.col("size") > 1).join(
        components, "fingerprint", "left_anti"
    )
    return linked_groups.unionByName(isolated_groups)
