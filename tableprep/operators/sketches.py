"""Approximate summaries with bounded memory: heavy hitters, distinct counts, quantiles, samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, counters: int = 10_000) -> DataFrame:
    """Values of ``col`` that may hold ``share`` of its non-NULL rows: item, estimate and ``n``, all rows counted.

    One pass over the data builds a frequent-items sketch of at most ``counters`` values per task,
    whatever their number. An estimate is off by at most 4.7 n / counters, so with ``share`` above twice that
    no value with this share is missed. At most 2 / share values come back, the largest first.
    """
    top = F.expr(f"approx_top_k(`{col}`, {math.ceil(2 / share)}, {counters})")
    found = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return found.select("n", F.inline("top")).select("item", F.col("count").alias("estimate"), "n")


def approx_distinct(c: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles; rank error at most n / accuracy, values taken from the data."""
    return F.percentile_approx(c, probabilities, accuracy)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (repeats counted separately)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
