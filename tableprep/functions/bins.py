"""Labelled value ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_ranges(c: Column | str, ranges: list[tuple[float | None, float | None, str]], default: str) -> Column:
    """Label a number by the first inclusive (lo, hi) range containing it; ``default`` otherwise.

    A bound of None is open. A NULL value matches no range and gets ``default``.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= lo)
        if hi is not None:
            cond = cond & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)
