"""Exact deduplication using a tree merge of sorted digest runs.

Each partition's documents form one run, sorted by 64-bit digest, with one entry per distinct text.
In each round, partitions whose ids differ in a single digit exchange the entries destined for each
other and merge what they receive. This forms a binomial tree per digest, rooted at the partition
the digest maps to, so parallelism never drops below that of the first level. A task reads from at
most ``fan_in`` tasks and receives each text at most once from each, however frequent the text is.

To guard against digest collisions, entries merge only if their SHA-256 and length also match. The
texts themselves are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.columns import null_to_empty
from formbook.llm.frames import ROW_NO, attach, row_no, shuffle_partitions
from formbook.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"\s{2,}|[\t-\r]"


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Exactly one row per group is marked ``kept``: the one with the smallest ``doc_id``
    (nulls last), even if that row is duplicated. Empty input gives empty output.
    ``fan_in`` and ``digest_bits`` tune the merge and do not affect the result.
    """
    if fan_in < 2 or not 1 <= digest_bits <= 64:
        raise ValueError("fan_in must be at least 2, and digest_bits between 1 and 64")
    normalized_df = docs.select(
        "doc_id",
        F.regexp_replace(null_to_empty("text"), _WHITESPACE_PATTERN, " ").alias("text"),
    )
    checksum = F.concat(
        F.sha2("text", 256), F.lpad(F.hex(F.octet_length("text")), 8, "0")
    )
    digest = F.shiftrightunsigned(F.xxhash64("text"), 64 - digest_bits)
    digests_df = materialize(
        normalized_df.select(
            "doc_id", digest.alias("digest"), F.unhex(checksum).alias("proof"), row_no()
        )
    )
    merged_df = _merge_runs(digests_df, fan_in)
    groups_df = materialize(
        merged_df.filter(F.col("copies") > 1).select("proof", "first", "copies")
    )

    is_unique = F.isnull("copies")
    return attach(digests_df, groups_df, "proof").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (is_unique | (F.col(ROW_NO) == F.col("first")[ROW_NO])).alias("kept"),
        F.lower(F.hex(F.substring("proof", 1, 32))).alias("text_sha256"),
    )


def _merge_runs(digests_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge to one entry per distinct text, with its ``first`` row and number of ``copies``."""
    radices = plan_merge_fan_ins(shuffle_partitions(digests_df), fan_in)
    num_partitions = math.prod(radices)

    def merge(df: DataFrame, partition_id: Column) -> DataFrame:
        shuffled_df = df.withColumn("run", partition_id.cast("int")).repartitionById(
            num_partitions, "run"
        )
        return (
            shuffled_df.sortWithinPartitions("run", "digest", "proof")
            .groupBy("run", "digest", "proof")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", ROW_NO)
    leaves_df = digests_df.withColumns({"first": sort_key, "copies": F.lit(1)})
    runs_df = merge(leaves_df, F.pmod(F.spark_partition_id(), F.lit(num_partitions)))
    group_size = 1
    for radix in radices:
        group_size *= radix
        group_start = F.col("run") - F.col("run") % group_size
        runs_df = merge(runs_df, group_start + F.pmod("digest", F.lit(group_size)))
    return runs_df


def plan_merge_fan_ins(num_partitions: int, fan_in: int) -> list[int]:
    """Return the fewest, smallest per-round fan-ins with a product >= ``num_partitions``."""
    radices = [fan_in]
    while math.prod(radices) < num_partitions:
        radices.append(fan_in)
    while math.prod(candidate := [*radices[1:], radices[0] - 1]) >= num_partitions:
        radices = candidate
    return radices
