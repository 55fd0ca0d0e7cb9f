"""Top-k, arg-max and tied-maximum selections that stay skew-safe.

Each selection is planned so that no single group has to be gathered by one task:
a top-k over groups becomes TakeOrderedAndProject; a per-group arg-max is a max over a struct
(partial aggregation); tied maxima are found by joining on (group, value), which spreads a
hot group over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: list[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*_order(order)).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank 1..k.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the shuffle, so a
    hot group ships at most ``k`` rows per map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def argmax_per_group(df: DataFrame, group: list[str], by: str, earliest: list[str],
                     carry: list[str]) -> DataFrame:
    """For each group, the row with the largest ``by`` (NULLs lowest), ties to the smallest
    ``earliest`` values (NULL first); returns group, ``carry`` columns and ``by``.

    One aggregate of max(struct(...)): partial per map partition, so a hot group is reduced
    before the shuffle.
    """
    key_fields = [F.col(by).isNotNull().alias("__p"), F.col(by).alias("__v")]
    for i, c in enumerate(earliest):
        key_fields.append(F.col(c).isNull().alias(f"__n{i}"))
        key_fields.append((-F.col(c)).alias(f"__e{i}"))
    payload = [F.col(c).alias(c) for c in dict.fromkeys(carry + [by])]
    best = F.max(F.struct(*key_fields, F.struct(*payload).alias("__row"))).alias("__best")
    out = df.groupBy(*group).agg(best)
    return out.select(*group, *[F.col(f"__best.__row.{c}").alias(c) for c in dict.fromkeys(carry + [by])])


def ties_at_group_max(df: DataFrame, group: list[str], value: str, total: str | None = None) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum (ties kept), optionally with the group
    total of ``value`` as ``total``. Groups with a NULL key are dropped.

    The maximum and total come from one partial aggregate; the join back is an equi-join on
    the group keys and the value, so a group holding most rows is spread by value.
    """
    aggs = [F.max(value).alias("__max")]
    if total:
        aggs.append(F.sum(value).alias(total))
    stats = df.groupBy(*group).agg(*aggs).withColumnRenamed("__max", value)
    return df.join(stats, group + [value], "inner")
