"""Order-dependent operators (running maxima, latest-per-key) planned without a global window.

A window with no PARTITION BY runs in one task. Here the order column is cut into ranges; each
range computes its own running value in parallel, and the carry-in from earlier ranges comes
from a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, order_col: str, buckets: int) -> Column:
    """Bucket 0..buckets-1 of each row by equal-width ranges of an integer ``order_col``.

    The bounds are uncorrelated scalar subqueries (evaluated once per query). For a unique key
    such as a change id or an offset, a bucket never holds more keys than its width, and
    roughly uniform keys give balanced buckets.
    """
    lo = df.agg(F.min(order_col)).scalar()
    hi = df.agg(F.max(order_col)).scalar()
    width = (hi - lo + 1).cast("double") / buckets
    return F.least(F.floor((F.col(order_col) - lo) / width), F.lit(buckets - 1)).cast("int")


def prior_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique and non-NULL (a change id, an offset). Work is split into
    ``buckets`` ranges (default: the session's shuffle partitions).
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("__b", range_buckets(df, order_col, n))
    local = Window.partitionBy("__b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = tagged.groupBy("__b").agg(F.max(value_col).alias("__bmax"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("__b", F.max("__bmax").over(earlier).alias("__carry"))
    out = tagged.withColumn("__local", F.max(value_col).over(local)).join(F.broadcast(carry), "__b", "left")
    return out.withColumn(out_col, F.greatest("__local", "__carry")).drop("__b", "__local", "__carry")


def latest_per_key(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """For each key, the ``payload`` of the row with the greatest ``order`` values.

    One max(struct(order..., payload...)) aggregate: order-independent, so late or out-of-order
    arrivals cannot win, and partial per map task, so a hot key is reduced before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in payload]).alias("__p")))
    return df.groupBy(*key).agg(best.alias("__best")).select(
        *key, *[F.col(f"__best.{c}").alias(c) for c in order], *[F.col(f"__best.__p.{c}").alias(c) for c in payload])


def number_and_next(df: DataFrame, key: list[str], bucket: Column, order: list[str], value_col: str,
                    number_col: str, next_col: str) -> DataFrame:
    """Add ``number_col`` (1, 2, ... in ascending ``order`` columns, NULL first, within
    ``key``) and ``next_col`` (the next row's ``value_col``), without putting all rows of one
    key into one task.

    ``bucket`` must be non-decreasing along ``order`` within a key (a day of the order
    timestamp, say; NULL sorts first). Each (key, bucket) range is numbered in parallel; the
    carry-in count and the first value of the following range come from a table with one row
    per (key, bucket), whose window per key is bounded by the number of buckets.
    """
    tagged = df.withColumn("__bucket", bucket)
    local = Window.partitionBy(*key, "__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = (tagged.withColumn("__local", F.row_number().over(local))
                .withColumn("__next", F.lead(value_col).over(local)))
    # Struct comparison puts NULL fields first, as the window order does.
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(value_col).alias("__v")))
    per_bucket = tagged.groupBy(*key, "__bucket").agg(F.count(F.lit(1)).alias("__n"), first.alias("__first"))
    by_key = Window.partitionBy(*key).orderBy(F.col("__bucket").asc_nulls_first())
    carry = per_bucket.select(
        *[F.col(k).alias(f"__c_{k}") for k in key], F.col("__bucket").alias("__c_bucket"),
        "__n",
        F.coalesce(F.sum("__n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lead("__first.__v").over(by_key).alias("__following"))
    cond = F.col("__bucket").eqNullSafe(F.col("__c_bucket"))
    for k in key:
        cond = cond & (F.col(k) == F.col(f"__c_{k}"))
    out = numbered.join(carry, cond, "left")
    return out.select(
        *df.columns,
        (F.col("__before") + F.col("__local")).alias(number_col),
        F.when(F.col("__local") == F.col("__n"), F.col("__following")).otherwise(F.col("__next")).alias(next_col))
