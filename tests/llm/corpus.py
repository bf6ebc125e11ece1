"""Small synthetic test corpora, including edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.sources.literals import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for output and temporary columns, plus two that need quoting.
COLLIDING_COLUMNS = (
    *"key size draw original document row_no copies range found score dropped partition".split(),
    *"N_Lines shard fingerprint parts example bytes _salt _index _word host site".split(),
    "a.b",
    "back`tick",
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tes", "ur", "é"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return regular documents plus nulls, empty and very long texts, and duplicate texts and rows."""
    base_rows = [
        (i, generate_text(i, 20 + 7 * (i % 9)), "xx", f"s{i % 4}") for i in range(40)
    ]
    return [
        *base_rows,
        (100, None, "xx", "s0"),
        (101, "", None, None),
        (102, " \t\n\r\x0b\x0c", "xx", None),
        (103, "one", "xx", ""),
        (104, "Ünï\u00a0code\u2003字字 🙂\x00x", None, "É"),
        (105, generate_text(105, 60_000), "xx", "s1"),
        (106, base_rows[3][1], "xx", "s2"),
        (-107, base_rows[3][1].replace(" ", " \t\n"), "xx", "s2"),
        ((1 << 63) - 1, base_rows[4][1].upper(), "xx", "s3"),
        (None, base_rows[5][1], "xx", "s3"),
        (None, generate_text(108, 30), "xx", "s3"),
        (None, None, None, None),
        (7, generate_text(109, 30), "xx", "s0"),
        base_rows[6],
        base_rows[6],
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_small_df(spark, rows, schema)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def assert_colliding_columns_preserved(
    rows: Sequence, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in {*COLLIDING_COLUMNS} - {*replaced}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a graph by merging the node sets that each edge joins."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return set(
        map(
            frozenset,
            {id(members): members for members in components.values()}.values(),
        )
    )
