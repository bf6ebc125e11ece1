"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def null_safe_key(value: Column) -> Column:
    """Return a null-safe join key, where null matches only null."""
    return null_to_empty(F.concat(F.lit("="), value.cast("string")))


def document_key() -> Column:
    """Return a key that identifies a document across scans, even with a null or duplicate id."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def to_hex(number: Column, width: int = 16) -> Column:
    """Format a long as an unsigned lowercase hex string."""
    return F.lower(F.lpad(F.hex(number), width, "0"))


def sortable_bytes(number: Column) -> Column:
    """Encode a long as order-preserving bytes, with nulls last."""
    unsigned = number.cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    return F.unhex(F.coalesce(to_hex(unsigned), F.lit("f" * 18)))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def binary_search_floor(sorted_values: Sequence[str], value: Column) -> Column:
    """Binary search an ascending list for the index of the last entry <= ``value``, or -1."""
    entries = constant_array(sorted_values, "string")
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(
        constant_array(steps, "int"),
        F.lit(-1),
        lambda idx, step: F.when(
            F.get(entries, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
