"""Line-level deduplication of boilerplate such as menus and licence notices.

The first scan builds Bloom filters from all line hashes. The second selects candidate lines that
the duplicate filter reports as seen at least twice. Each task's distinct candidates are shuffled
once as full text to detect digest collisions. Later shuffles use the digest where it is unique
and the full text otherwise, so neither false positives nor hash collisions can remove a line.
Documents with no lines to drop bypass the join with the dropped line numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from formbook.functions.columns import bind_once
from formbook.llm.batches import to_object_array, split_batch_by_size, use_small_batches
from formbook.llm.bloom import ShardedBloomFilter, build_duplicate_filter
from formbook.llm.columns import document_key, null_to_empty, utf8_bytes
from formbook.llm.frames import (
    ORIGINAL,
    attach,
    find_hot_keys,
    original,
    restore_columns,
    row_no,
    split_by_bloom_filter,
)
from formbook.operators.joins import lookup_join, union_all
from formbook.sources.scratch import materialize, staged

_SLICE_BYTES = 4 << 20
_CANDIDATE_SCHEMA = "doc_id long, document string, key binary, lines array<int>"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 128 << 20,
    digest_bits: int = 64,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Text is split on line feeds. Each line is normalized to a key by trimming ASCII whitespace and
    lowercasing A-Z. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` distinct ``doc_id`` values, its lines are removed from every document except
    the one with the smallest (``"first"``) or largest (``"last"``) ``doc_id``.

    All rows are returned. A null or empty text counts as one empty line and is unchanged; a text
    with all lines removed becomes empty. Rows with the same ``doc_id`` count as one document. Rows
    with a null ``doc_id`` have lines removed as usual, but do not count towards ``min_documents``
    and never hold the retained copy. Empty input returns no rows.

    ``max_filter_bytes`` limits the size of the broadcast Bloom filter. A saturated filter only
    produces more candidates, and fewer ``digest_bits`` only cause more full text to be shuffled;
    neither changes the result.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    if not 1 <= digest_bits <= 64:
        raise ValueError("digest_bits must be between 1 and 64")
    digest = F.shiftrightunsigned(F.xxhash64("key"), 64 - digest_bits)
    hashed_df = _find_candidate_lines(docs, min_chars, max_filter_bytes).withColumn(
        "digest", digest
    )
    with staged(hashed_df) as candidates_df, staged(
        _find_digest_collisions(candidates_df)
    ) as collisions_df:
        drops_df = materialize(
            _find_lines_to_drop(
                _shorten_keys(candidates_df, collisions_df), min_documents, keep
            )
        )
        hot_keys = find_hot_keys(candidates_df, "document", spread_by="partition")

    keyed_df = docs.select(original(docs), document_key().alias("document"))
    maybe_affected_df, unaffected_df = split_by_bloom_filter(
        keyed_df, drops_df, "document"
    )
    maybe_affected_df = maybe_affected_df.withColumn(
        "partition", F.spark_partition_id()
    )
    joined_df = union_all(
        [
            lookup_join(maybe_affected_df, drops_df, ["document"], "left", hot_keys),
            unaffected_df,
        ]
    )

    text = F.col(ORIGINAL)["text"]
    dropped = F.col("dropped")
    cleaned_text = F.when(F.isnull(dropped) | F.isnull(text), text).otherwise(
        _remove_lines(text, dropped)
    )
    result_df = joined_df.select(
        F.col(ORIGINAL).withField("text", cleaned_text).alias(ORIGINAL),
        F.size(F.split(null_to_empty(text), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return restore_columns(result_df, ["n_lines", "n_dropped"])


def _find_candidate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return one row per document and line key that may also occur in another document."""

    def hash_line_keys(batch: pa.RecordBatch) -> np.ndarray:
        keys = (
            key
            for text in batch["text"]
            for key in _group_lines_by_key(text.as_py(), min_chars)
        )
        return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)

    use_small_batches(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("document"),
        utf8_bytes("text").alias("text"),
    )
    duplicate_filter = build_duplicate_filter(
        texts_df.select("text"), hash_line_keys, max_filter_bytes
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                yield _extract_batch_candidates(chunk, duplicate_filter, min_chars)

    return texts_df.mapInArrow(extract_candidates, _CANDIDATE_SCHEMA).select(
        "*", row_no()
    )


def _group_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    lines_by_key = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            lines_by_key[key].append(line_number)
    return lines_by_key


def _extract_batch_candidates(
    batch: pa.RecordBatch, duplicate_filter: ShardedBloomFilter, min_chars: int
) -> pa.RecordBatch:
    entries = [
        (row_idx, key, line_numbers)
        for row_idx, text in enumerate(to_object_array(batch["text"]))
        for key, line_numbers in _group_lines_by_key(text, min_chars).items()
    ]
    hashes = np.fromiter((xxh3_64_intdigest(key) for _, key, _ in entries), np.uint64)
    candidates = [
        entries[i] for i in np.flatnonzero(duplicate_filter.might_hold(hashes))
    ]
    row_indices, keys, line_numbers = (
        zip(*candidates, strict=True) if candidates else ((), (), ())
    )
    return (
        batch.drop_columns("text")
        .take(pa.array(row_indices, pa.int32()))
        .append_column("key", pa.array(keys, pa.binary()))
        .append_column("lines", pa.array(line_numbers, pa.list_(pa.int32())))
    )


def _find_digest_collisions(candidates_df: DataFrame) -> DataFrame:
    """Return the digests shared by more than one distinct key."""
    keys_df = candidates_df.select("digest", "key").distinct()
    return keys_df.groupBy("digest").count().filter(F.col("count") > 1).select("digest")


def _shorten_keys(candidates_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Replace keys with their digests where there is no collision, preserving key equality."""
    maybe_colliding_df, collision_free_df = split_by_bloom_filter(
        candidates_df, collisions_df, "digest"
    )
    # Lines never contain a line feed, so this prefix keeps digests distinct from full-text keys.
    short_key = F.concat(F.lit(b"\n"), F.unhex(F.hex("digest")))
    return maybe_colliding_df.unionByName(
        collision_free_df.withColumn("key", short_key)
    )


def _find_lines_to_drop(
    candidates_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to drop for each affected document."""
    retained_doc_id = F.min("doc_id") if keep == "first" else F.max("doc_id")
    repeated_keys_df = (
        candidates_df.groupBy("key")
        .agg(
            retained_doc_id.alias("keeper"),
            F.count_distinct("doc_id").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    return (
        attach(candidates_df, repeated_keys_df, "key", "inner")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .select("document", F.explode("lines").alias("line"))
        .groupBy("document")
        .agg(F.collect_set("line").alias("dropped"))
    )


def _remove_lines(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)
