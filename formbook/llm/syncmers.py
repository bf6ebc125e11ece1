"""Document fingerprinting with closed syncmers.

A text is tokenized into symbols, and a k-mer is ``k`` consecutive symbols. A k-mer is an anchor (a
closed syncmer) if its first or last s-mer, a substring of ``s`` symbols, has the smallest hash of
all its s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors in any
context, and every passage of ``2k - s - 1`` symbols contains at least one. About
``2 / (k - s + 1)`` of all k-mers are anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import bind_once, quoted
from formbook.llm.columns import to_hex, null_to_empty
from formbook.llm.frames import attach, row_no
from formbook.sources.scratch import materialize

# Thai, Lao, Chinese and Japanese, which are written without spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, and unspaced scripts into single characters."""
    is_ascii = F.octet_length(text) == F.length(text)
    spaced = F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 ")
    )
    return F.array_remove(F.split(spaced, r"\s+"), "")


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. ``symbols`` is the tokenizer that splits text into symbols."""

    k: int = 6
    s: int = 2
    symbols: Callable[[Column], Column] = words

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 2:
            raise ValueError("s must be between 1 and k - 2")

    def anchors(self, text: Column) -> Column:
        """Return the anchors in order, each with its symbol ``position`` and 64-bit ``hash``."""
        kmers = F.transform(
            bind_once(self._inner_hashes(text), self._anchor_hashes),
            lambda h, i: F.struct(i.alias("position"), h.alias("hash")),
        )
        return F.filter(kmers, lambda kmer: kmer["hash"].isNotNull())

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct 32-bit anchor hashes in order of first occurrence.

        Text too short to contain an anchor, including empty text, falls back to a single hash of
        all its symbols. Null is treated as empty.
        """

        def anchors_or_fallback(smer_hashes: Column) -> Column:
            anchor_hashes = F.array_compact(self._anchor_hashes(smer_hashes))
            fallback = F.array(F.xxhash64(smer_hashes))
            return bind_once(
                anchor_hashes,
                lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback),
            )

        hashes_64bit = bind_once(self._inner_hashes(text), anchors_or_fallback)
        return F.array_distinct(
            F.transform(hashes_64bit, lambda h: F.shiftrightunsigned(h, 32))
        )

    def _inner_hashes(self, text: Column) -> Column:
        """Hash the s-mer starting at each symbol. S-mers at the end of the text may be shorter."""

        def hash_smers(symbols: Column) -> Column:
            return F.transform(
                symbols,
                lambda symbol, i: F.xxhash64(
                    symbol, *_elements_at_offsets(symbols, i, range(1, self.s))
                ),
            )

        return bind_once(self.symbols(null_to_empty(text)), hash_smers)

    def _anchor_hashes(self, smer_hashes: Column) -> Column:
        """Return the hash of each k-mer that is an anchor, and null for the other k-mers."""
        last_offset = self.k - self.s

        def hash_if_anchor(first_hash: Column, index: Column) -> Column:
            middle_hashes = _elements_at_offsets(
                smer_hashes, index, range(1, last_offset)
            )
            is_closed = F.least(first_hash, smer_hashes[index + last_offset]) <= reduce(
                F.least, middle_hashes
            )
            covering_hashes = _elements_at_offsets(
                smer_hashes, index, [*range(self.s, last_offset, self.s), last_offset]
            )
            return F.when(is_closed, F.xxhash64(first_hash, *covering_hashes))

        num_kmers = F.greatest(F.size(smer_hashes) - self.k + 1, F.lit(0))
        return F.transform(F.slice(smer_hashes, 1, num_kmers), hash_if_anchor)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, which is 1 for identical texts."""
    total_size = F.size(left) + F.size(right)
    return bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with eight hex digits per anchor."""
    return F.array_join(F.transform(fingerprint, lambda h: to_hex(h, 8)), "")


def fingerprint_texts(
    df: DataFrame, config: SyncmerConfig, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text`` and compare it with other text columns.

    Each column in ``compare_cols`` adds ``<name>_fingerprint`` and the similarity ``near_<name>``.
    Rows are processed independently, without a shuffle. Identical texts have identical
    fingerprints, null is treated as empty, and empty input returns no rows.
    """
    source_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in compare_cols
    }
    fingerprinted = df.withColumns(
        {
            output_col: config.fingerprint(F.col(quoted(name)))
            for output_col, name in source_cols.items()
        }
    )
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                F.col("fingerprint"), F.col(quoted(f"{name}_fingerprint"))
            )
            for name in compare_cols
        }
    )


def match_passages(
    docs: DataFrame, config: SyncmerConfig, *, min_anchors: int = 2
) -> DataFrame:
    """Find passages repeated from earlier documents by joining each anchor to its first occurrence.

    Anchors at the same offset from their first occurrences in one earlier document form a passage,
    returned as ``doc_id``, ``start``, ``end`` (in symbols), ``origin_id``, ``origin_start`` and
    ``anchors``. Each repeating document gets one row per passage, regardless of how many documents
    share it. Rows with no ``doc_id`` or text produce no matches, and duplicate rows count once.
    """
    exploded = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.inline(config.anchors(F.col("text")))
    )
    anchors = materialize(exploded.select("*", row_no()))
    first_occurrences = (
        anchors.groupBy("hash")
        .agg(
            F.min(F.struct("doc_id", "position")).alias("origin"),
            F.max("doc_id").alias("last"),
        )
        .filter(F.col("origin.doc_id") < F.col("last"))
    )
    return (
        attach(anchors, first_occurrences, "hash", "inner")
        .filter(F.col("origin.doc_id") < F.col("doc_id"))
        .groupBy(
            "doc_id",
            F.col("origin.doc_id").alias("origin_id"),
            F.col("position") - F.col("origin.position"),
        )
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + config.k).alias("end"),
            F.min("origin.position").alias("origin_start"),
            F.count_distinct("position").alias("anchors"),
        )
        .filter(F.col("anchors") >= min_anchors)
        .select("doc_id", "start", "end", "origin_id", "origin_start", "anchors")
    )


def _elements_at_offsets(
    values: Column, index: Column, offsets: Iterable[int]
) -> list[Column]:
    return [F.get(values, index + offset) for offset in offsets]
