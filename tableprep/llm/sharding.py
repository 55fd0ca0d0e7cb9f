"""Shards of near equal size by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.numbering import number_within
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

UNITS = 16_384


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Give each unit, largest first, to the shard with the least load; ties go by name and number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_groups(rows: DataFrame, group: str, size: str, shards: int, order: list[str], units: int = UNITS, run_dir: str | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps in each shard) so that shards weigh about the
    same and rows with equal ``group``, a string, share a shard.

    Groups that hold more than 1/``units`` of the total size are scheduled one by one; there are
    fewer than ``units`` of them. Smaller groups are bundled by a hash into ``units`` bundles,
    which are scheduled in the same heap. So the heap has less than twice ``units`` entries at any
    input size, and what it evens out at the end are bundles of about 1/``units`` of the total.

    A group larger than a fair shard fills its shard alone. A null group counts as an empty one, rows of
    null size weigh nothing, an empty table stays empty, and equal rows all keep their place.
    ``order`` names the columns that number the rows of a shard.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot").withColumn("__group", F.sha2(F.coalesce(F.col(group), F.lit("")), 256))
    rows = write_table(rows, f"{new_run_dir(spark, 'shard-groups', run_dir)}/rows")
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("__group"), F.lit(units)).cast("string"))
    groups = rows.groupBy("__group").agg(F.sum(size).alias("__size"))
    total = groups.agg(F.sum("__size")).first()[0] or 0
    large = groups.where(F.col("__size") * units > total).select("__group", F.concat(F.lit("group "), "__group").alias("__large"))
    units_of = rows.join(F.broadcast(large), "__group", "left").withColumn("__unit", F.coalesce("__large", bundle))
    sizes = {r[0]: r[1] or 0 for r in units_of.groupBy("__unit").agg(F.sum(size)).collect()}
    placed = spark.createDataFrame(list(schedule(sizes, shards).items()), "__unit string, shard int")
    out = units_of.join(F.broadcast(placed), "__unit").drop("__group", "__large", "__unit")
    return number_within(out, "shard", order, "slot")
