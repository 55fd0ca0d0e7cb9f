"""Gapless row numbers within a key, however many rows the key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 512


def number_within(df: DataFrame, key: str, by: list[str], out: str, spread: int = SPREAD) -> DataFrame:
    """Add ``out``: numbers from 0 without gaps among the rows of each value of ``key``.

    Rows of one key are spread over ``spread`` parts by a hash of ``by``; each part is numbered on
    its own, after the counts of the parts before it. So no task gets a whole key. The counts are
    one row for each key and part at most, and ``key`` must have few values (shards, length bins),
    which bounds what is broadcast. ``df`` is read twice and should be a written table.
    """
    parts = df.withColumn("__part", F.pmod(F.xxhash64(*by), F.lit(spread)).cast("int"))
    before = F.sum("__n").over(Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    counts = parts.groupBy(key, "__part").agg(F.count("*").alias("__n")).select(
        F.col(key).alias("__key"), F.col("__part").alias("__in"), F.coalesce(before, F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*by)) - 1
    return (parts.withColumn("__nth_in_part", number)
            .join(F.broadcast(counts), F.col(key).eqNullSafe(F.col("__key")) & (F.col("__part") == F.col("__in")))
            .withColumn(out, F.col("__before") + F.col("__nth_in_part"))
            .drop("__part", "__nth_in_part", "__key", "__in", "__before"))
