"""One spelling for text that differs only in letter case, as databases with case-insensitive collations compare it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's collation that compares text by its lower-cased characters; accents and spaces count.
IGNORE_CASE = "UTF8_LCASE"


def respellings(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, spelling, chosen) for each spelling in ``cols`` that gives way to another.

    Values of a column that are equal but for case take the spelling that most rows have, ties the
    smallest in binary order. Rows are counted by exact spelling first, so a frequent value costs no
    more than a rare one. Spellings without a rival are left out, which keeps the table small.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols])))
    counts = cells.where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("n"))
    by_use = F.struct((-F.col("n")).alias("rank"), F.col("spelling"))
    groups = (counts.groupBy("column_name", F.collate("spelling", IGNORE_CASE).alias("folded"))
              .agg(F.min(by_use)["spelling"].alias("chosen"), F.collect_list("spelling").alias("spellings")).where(F.size("spellings") > 1))
    return groups.select("column_name", "chosen", F.explode("spellings").alias("spelling")).where("spelling != chosen")


def unify_case(df: DataFrame, cols: list[str], changes: DataFrame | None = None) -> DataFrame:
    """Give values of each column in ``cols`` that differ only in case one spelling (see ``respellings``). NULL stays NULL.

    ``changes`` may be the written result of ``respellings``, which is then not computed once for each column.
    """
    changes = respellings(df, cols) if changes is None else changes

    def respell(rows: DataFrame, col: str) -> DataFrame:
        new = changes.where(F.col("column_name") == col).select(F.col("spelling").alias(col), F.col("chosen").alias("__chosen"))
        return rows.join(new, col, "left").withColumn(col, F.coalesce("__chosen", col)).drop("__chosen")

    return reduce(respell, cols, df).select(*df.columns)
