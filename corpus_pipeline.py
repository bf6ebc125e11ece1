"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, including extra ones. Every stage accepts an empty
DataFrame, and each docstring describes how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.frames import ORIGINAL, original, restore_columns
from formbook.llm.language import identify_languages, train_language_model
from formbook.llm.line_dedup import drop_repeated_lines
from formbook.llm.mixing import cycling_weights, mix_sources
from formbook.llm.packing import pack_examples
from formbook.llm.queries import (
    MIN_FILLED_GAP,
    SEQUENCE_LIMITS,
    SOURCE_WEIGHTS,
    default_tokenizer_file,
)
from formbook.llm.simhash import drop_near_duplicates
from formbook.sources.catalog import Catalog
from formbook.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the labelled documents.

    Texts that are null or contain no letters are dropped. A document's ``lang`` may be null. If no
    document is labelled, there is no training data, so every text containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select(original(docs), "text"), model)
    return restore_columns(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and update ``n_chars``.

    Only the newest document keeps the line. No rows are dropped, even if their text is null or
    becomes empty.
    """
    passthrough = original(docs).withField("text", F.lit("")).alias(ORIGINAL)
    deduped_df = drop_repeated_lines(
        docs.select(passthrough, "doc_id", "text"), keep="last"
    )
    row = F.col(ORIGINAL).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_len = F.length("text").cast(docs.schema["n_chars"].dataType)
        old_len = F.col(ORIGINAL)["n_chars"]
        row = row.withField(
            "n_chars", F.when(F.col("n_dropped") > 0, new_len).otherwise(old_len)
        )
    return restore_columns(deduped_df.select(row.alias(ORIGINAL)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash cluster.

    Duplicate rows fall into one cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that each source reaches its target word share.

    Copies keep their ``doc_id``. A null source is treated as a source of its own.
    """
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS), max_epochs=3).rows


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning their chunks with token ids and positions.

    Each copy of a document is packed separately. A null or empty text yields only the EOS token.
    """
    tokenizer_file = default_tokenizer_file()
    return pack_examples(
        docs, tokenizer_file, SEQUENCE_LIMITS, cut_for_gap=MIN_FILLED_GAP
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = Catalog(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
