"""Lossless bit-packing of counts and their means to reduce shuffle size.

These values are small integers over a known denominator, but they compress poorly as doubles. A
row is encoded as packed numerators only if all its values round-trip exactly; any other row falls
back to doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import quoted
from formbook.operators.history import Lag, RollingMean


@dataclass(frozen=True)
class CompactEncoding:
    """Encodes double columns as numerators of ``bits`` bits, offset from a minimum of ``lowest``.

    ``denominators`` maps each column to a positive number, or to a SQL function call that computes
    one from the row's other columns.
    """

    name: str
    denominators: Mapping[str, int | str]
    bits: int
    lowest: int = 0

    @property
    def words(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each packed 64-bit column to the source columns it encodes."""
        groups = batched(self.denominators, 64 // self.bits)
        return {f"_{self.name}_{index}": names for index, names in enumerate(groups)}

    @property
    def doubles(self) -> str:
        """The name of the fallback column, which holds the values of rows that cannot be packed."""
        return f"_{self.name}_doubles"

    def narrow(self, df: DataFrame) -> DataFrame:
        """Encode the source columns, replacing them with the ``words`` and ``doubles`` columns."""
        values_sql = ", ".join(map(quoted, self.denominators))
        encoded_columns = {
            self.doubles: F.expr(f"if(_fits, NULL, array({values_sql}))")
        }
        for word, names in self.words.items():
            packed_sql = " | ".join(
                f"shiftleft(bigint({self._numerator(name)}) - {self.lowest}, {self.bits * index})"
                for index, name in enumerate(names)
            )
            encoded_columns[word] = F.expr(f"if(_fits, {packed_sql}, NULL)")
        is_packable = F.expr(" AND ".join(map(self._fits, self.denominators)))
        return (
            df.withColumn("_fits", is_packable)
            .withColumns(encoded_columns)
            .drop("_fits", *self.denominators)
        )

    def widen(self, df: DataFrame) -> DataFrame:
        """Decode the output of :meth:`narrow`. Rows unmatched by an outer join decode to nulls."""
        return self.with_values(df).drop(self.doubles, *self.words)

    def with_values(self, df: DataFrame) -> DataFrame:
        """Decode like :meth:`widen`, but keep the encoded columns."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self._values().items()}
        )

    def lags(self, means: Sequence[RollingMean]) -> list[Lag]:
        """Return lags of the encoded columns for every preceding row that the means need."""
        return [
            Lag(_lag_column_name(column, offset), column, offset)
            for offset in range(1, max((mean.reach for mean in means), default=0) + 1)
            for column in (*self.words, self.doubles)
        ]

    def with_means(self, df: DataFrame, means: Sequence[RollingMean]) -> DataFrame:
        """Replace the :meth:`lags` columns with rolling means; far cheaper than a sliding window.

        Values are summed oldest first, as in a window aggregate, so the results are bit-identical.
        """
        decoded_sql, mean_exprs = {}, {}
        for mean in means:
            terms = {
                _lag_column_name(mean.column, offset): self._values(offset)[mean.column]
                for offset in range(mean.reach, 0, -1)
            }
            sum_sql = " + ".join(f"coalesce({quoted(term)}, 0D)" for term in terms)
            count_sql = " + ".join(
                f"double({quoted(term)} IS NOT NULL)" for term in terms
            )
            mean_exprs[mean.name] = F.expr(f"try_divide(0D + {sum_sql}, {count_sql})")
            decoded_sql |= terms
        decoded_df = df.withColumns(
            {name: F.expr(sql) for name, sql in decoded_sql.items()}
        )
        return decoded_df.withColumns(mean_exprs).drop(
            *decoded_sql, *[lag.name for lag in self.lags(means)]
        )

    def _values(self, offset: int = 0) -> dict[str, str]:
        """Return SQL that decodes each column at lag ``offset`` (0 for the current row)."""
        decoded_sql = {}
        fallback_column = _lag_column_name(self.doubles, offset)
        for word, names in self.words.items():
            for index, name in enumerate(names):
                field_sql = f"shiftright({_lag_column_name(word, offset)}, {self.bits * index}) & {self._span}"
                value_sql = f"double({field_sql}) + {self.lowest}"
                if self.denominators[name] != 1:
                    value_sql = f"({value_sql}) / {self.denominators[name]}"
                decoded_sql[name] = (
                    f"coalesce({value_sql}, get({fallback_column}, {len(decoded_sql)}))"
                )
        return decoded_sql

    @property
    def _span(self) -> int:
        return (1 << self.bits) - 1

    def _numerator(self, name: str) -> str:
        return f"rint({quoted(name)} * {self.denominators[name]})"

    def _fits(self, name: str) -> str:
        value = quoted(name)
        numerator = self._numerator(name)
        in_range = f"{numerator} >= {self.lowest} AND {numerator} <= {self.lowest + self._span}"
        not_negative_zero = f"({value} != 0 OR pow({value}, -1) > 0)"
        return f"{in_range} AND {numerator} / {self.denominators[name]} = {value} AND {not_negative_zero}"


def _lag_column_name(column: str, offset: int) -> str:
    return f"_{column}_back_{offset}" if offset else column
