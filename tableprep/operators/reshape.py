"""Reshaping helpers: wide aggregate rows to long report rows, flag columns to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def to_rows(df: DataFrame, rows: list[tuple], names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows.

    ``rows`` holds one tuple per output row with a value (literal or Column) per name in
    ``names``; ``keep`` columns are repeated on every output row. No shuffle: a generator over
    each row.
    """
    structs = [F.struct(*[_as_col(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return df.select(*(keep or []), F.inline(F.array(*structs)))
