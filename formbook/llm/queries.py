"""Queries that run each corpus operator on a full input table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.columns import to_hex, utf8_bytes
from formbook.llm.exact_dedup import find_exact_duplicates
from formbook.llm.language import identify_languages, train_language_model
from formbook.llm.line_dedup import drop_repeated_lines
from formbook.llm.mixing import cycling_weights, mix_sources
from formbook.llm.packing import SequenceLimits, pack_examples
from formbook.llm.quality import score_quality
from formbook.llm.sharding import assign_shards
from formbook.llm.simhash import find_near_duplicates
from formbook.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from formbook.sources.catalog import Catalog
from formbook.sources.literals import create_small_df

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
MIN_FILLED_GAP = 32
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, capped at 3 epochs."""
    return mix_sources(
        _load_documents(spark, data_dir), cycling_weights(SOURCE_WEIGHTS)
    ).documents


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards, with a checksum of the text after the shuffle."""
    return assign_shards(
        _load_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the latest document that contains it."""
    cleaned = drop_repeated_lines(
        _load_documents(spark, data_dir).select("doc_id", "text"), keep="last"
    )
    digest = F.sha2(utf8_bytes("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and spans, with a third held out from model training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _load_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its whitespace-normalised text."""
    return find_exact_duplicates(_load_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return apply_url_rules(
        Catalog(spark, data_dir).table("pages"),
        create_small_df(spark, URL_RULES, RULE_SCHEMA),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using ``source`` as the host and ``lang`` as the path."""
    labels = Catalog(spark, data_dir).table("labels")
    return score_quality(
        _load_documents(spark, data_dir), labels, F.col("source"), F.col("lang")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token ID checksum."""
    pieces = pack_examples(
        _load_documents(spark, data_dir),
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_LIMITS,
        cut_for_gap=MIN_FILLED_GAP,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("documents")
