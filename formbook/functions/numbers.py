"""Numeric parsing for columns that may be missing, typed or free-form strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from formbook.functions.columns import quoted

# Captures the integer part, fraction and exponent. Spark's cast is too lenient: "7d" parses as 7.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
# The common format for keys, short enough to be represented exactly as a double.
_SHORT_INTEGER_PATTERN = r"\A *+[0-9]{1,15}+(?:\.0*+)? *+\z"


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    """Check for an ASCII decimal with optional sign and exponent, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def safe_numeric(frame: DataFrame, name: str, default: float | None = None) -> Column:
    """Cast the column to a finite double, using ``default`` if it is missing, null or invalid."""
    fallback = f"double({'NULL' if default is None else default})"
    if name not in frame.columns:
        return F.expr(fallback)
    if isinstance(frame.schema[name].dataType, NumericType | BooleanType):
        number = f"double({quoted(name)})"
        is_number = "true"
    else:
        text = f"string({quoted(name)})"
        number = f"try_cast({text} AS double)"
        is_number = f"{text} RLIKE r'{_DECIMAL_PATTERN}'"
    return F.expr(
        f"if({is_number} AND abs({number}) < double('inf'), {number}, {fallback})"
    )


def numeric_or_zero(frame: DataFrame, name: str) -> Column:
    return safe_numeric(frame, name, 0.0)


def strict_integer(frame: DataFrame, name: str) -> Column:
    """Cast the column to a long, or null if the cast is lossy ("3.0" gives 3, 2.5 gives null)."""
    if name not in frame.columns:
        return F.lit(None).cast("long")
    if isinstance(frame.schema[name].dataType, IntegralType):
        return F.col(name).cast("long")
    text = f"string({quoted(name)})"
    int_part, fraction, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL_PATTERN}', {i})" for i in (1, 2, 3)
    )
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM {int_part} || {fraction}))"
    decimal_point_pos = (
        f"length({int_part}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{_SHORT_INTEGER_PATTERN}' THEN try_cast(try_cast({text} AS double) AS long)
            WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN {last_nonzero_pos} = 0 THEN 0
            WHEN {last_nonzero_pos} <= {decimal_point_pos} THEN try_cast(try_cast({text} AS decimal(20, 0)) AS long)
        END""")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to inclusive bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fill_and_clip(value: Column, default: float, low: float, high: float) -> Column:
    """Fill nulls with ``default``, then clamp to inclusive bounds."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(default)), F.lit(low)), F.lit(high)
    )
