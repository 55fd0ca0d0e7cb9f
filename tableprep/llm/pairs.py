"""Rows of a group compared pairwise in bounded blocks, without emitting their pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def block_pairs(rows: DataFrame, key: str, row_id: str, block: int = BLOCK) -> DataFrame:
    """Deal the rows of each ``key`` to ``left`` and ``right`` so that any two rows of a key meet.

    A key with more than ``block`` rows is split into blocks by a hash of ``row_id``. Each pair of
    blocks is a group of its own, with ``side`` 0 or 1 for its first and second block (a block with
    itself has only side 0). Rows that share no key with others are left out. Groups by
    (``key``, ``left``, ``right``) thus hold about two blocks at most, however large a key is.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") > 1)
    blocks = F.ceil(F.col("__n") / block).cast("int")
    own = F.pmod(F.xxhash64(F.col(row_id), F.lit(7)), F.col("__blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("__blocks") - 1), lambda other: F.struct(
        F.least(F.col("__own"), other).alias("left"), F.greatest(F.col("__own"), other).alias("right"),
        F.when(F.col("__own") > other, 1).otherwise(0).alias("side")))
    return (rows.join(sizes, key).withColumn("__blocks", blocks).withColumn("__own", own)
            .withColumn("__met", F.explode(met)).select(*rows.columns, "__met.*"))
