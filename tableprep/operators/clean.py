"""Cleaning steps as pure DataFrame transforms (the UPDATE and DELETE of a cleaning script,
re-expressed so that every step is a lazy projection, filter, aggregate or join)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions.text import is_missing, replace_ci, starts_with_ci, trim_spaces


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def trim_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces from the given (default: all) text columns."""
    targets = set(cols if cols is not None else text_columns(df))
    return df.select(*[trim_spaces(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def deduplicate(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep one row of each set of rows equal in ``cols`` (default: all columns); NULLs equal.

    Planned as a partial (map-side) and a final hash aggregate, so copies are dropped before
    the shuffle and a hot value costs no more than its number of distinct rows.
    """
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()


def replace_text(df: DataFrame, col: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace each literal ``old`` (any letter case) by ``new`` inside ``col``, in order."""
    expr = F.col(col)
    for old, new in pairs:
        expr = replace_ci(expr, old, new)
    return df.withColumn(col, expr)


def canonicalize_prefix(df: DataFrame, col: str, labels: dict[str, str]) -> DataFrame:
    """Overwrite the whole value with ``label`` when it starts with ``prefix`` (any case)."""
    expr = F.col(col)
    for prefix, label in labels.items():
        expr = F.when(starts_with_ci(F.col(col), prefix), F.lit(label)).otherwise(expr)
    return df.withColumn(col, expr)


def fill_from_peers(df: DataFrame, col: str, keys: list[str], donors: DataFrame | None = None,
                    flag: str | None = None) -> DataFrame:
    """Fill a NULL or blank ``col`` from peer rows with equal ``keys`` (binary, non-NULL).

    The filled value is the smallest present value among the donors (default: ``df`` itself).
    Rows with a present value, a NULL key or no donor are unchanged, and the row count is kept.

    Plan: donors are reduced to distinct (keys, value) rows by a hash aggregate on those columns
    alone, so repeated donor rows are harmless, and then to one row per key. Only the
    rows that need a value go through the join; the rest bypass it. Adaptive execution turns
    the join into a broadcast when the reduced donor table proves small at run time, and splits
    a hot key of the probe side otherwise. ``flag`` names an optional boolean column marking
    filled rows.
    """
    donors = df if donors is None else donors
    dtype = df.schema[col].dataType
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    donor_values = (donors.where(~is_missing(col, dtype) & keys_present).select(*keys, col).distinct()
                    .groupBy(*keys).agg(F.min(col).alias("__donor")))
    needs = is_missing(col, dtype) & keys_present
    keep = df.where(~needs)
    filled = df.where(needs).join(donor_values, keys, "left")
    out_cols = [F.coalesce("__donor", col).alias(col) if c == col else F.col(c) for c in df.columns]
    if flag:
        keep = keep.withColumn(flag, F.lit(False))
        out_cols.append(F.col("__donor").isNotNull().alias(flag))
    return keep.unionByName(filled.select(*out_cols))


def drop_all_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Delete rows in which every listed column is missing (NULL, blank text or a zero number)."""
    all_missing = reduce(lambda a, b: a & b, [is_missing(c, df.schema[c].dataType) for c in cols])
    return df.where(~all_missing)


def filter_reported(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose measure is neither NULL nor zero."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != 0))
