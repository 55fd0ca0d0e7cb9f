"""Tables that grow by merges: rows lie in buckets of a key, and a merge writes only the buckets that it changes.

Each merge is a folder of its own with the new content of its buckets. A bucket's rows are those of the
last merge that wrote it, so nothing is changed or deleted in place: a merge that stops halfway leaves the
tables as they were, and a reader that began earlier isn't disturbed. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tableprep.sources.tables import hadoop_path, read_written, write_table

BUCKET = "key_bucket"
SHARE = "bucket_share"
BUCKETS = 32
PARTS = 16  # with rows in more merges than this, the next merge writes all buckets anew
SPREAD = 8  # least number of shares in which a bucket is dealt to tasks, so that a key with very many rows is not written by one
SHARES = 4  # for each shuffle partition, in all buckets: more even tasks, but also more files


class BucketedTables:
    """Tables in ``path`` that are merged together: ``state``, and others made from it.

    ``key`` names the column that decides a row's bucket in all of them. A table's rows in a bucket may
    depend on the state of that bucket only.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def merges(self) -> list[str]:
        """Folders of the finished merges, oldest first."""
        pattern, fs = hadoop_path(self.spark, f"{self.path}/merge-*/changed/attempt-*/_SUCCESS")
        return sorted({str(f.getPath().getParent().getParent().getParent().toString()) for f in fs.globStatus(pattern) or []})

    def sources(self) -> dict[str, list[int]]:
        """The merges that still hold rows, each with its buckets; one short list for each merge is read."""
        last = {}
        for folder in self.merges():
            last |= {r[BUCKET]: folder for r in read_written(self.spark, f"{folder}/changed").collect()}
        held = defaultdict(list)
        for bucket, folder in last.items():
            held[folder].append(bucket)
        return dict(held)

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The present rows of a table, or of some of its buckets; other buckets' folders are not read."""
        parts = []
        for folder, held in self.sources().items():
            wanted = held if buckets is None else [b for b in held if b in set(buckets)]
            parts.append(self.part(folder, table).where(F.col(BUCKET).isin(wanted)).drop(BUCKET))
        return reduce(DataFrame.unionByName, parts)

    def merge(self, arrived: DataFrame, row_id: str, combine: Callable[[DataFrame], DataFrame], others: dict[str, Callable[[DataFrame], DataFrame]],
              start: DataFrame) -> list[int]:
        """Take in the rows of ``arrived`` whose ``row_id`` was in no earlier merge; returns the buckets written.

        ``combine`` makes the new state of some buckets from one frame with their old state and the new
        rows; ``others`` make the other tables from the new state, which has its bucket as a further column.
        If they keep that column, their rows are written where they lie, without another shuffle. The first merge begins with ``start``,
        whose columns are those of the state before ``combine``. Without new rows nothing is written.
        """
        done = self.merges()
        if done:
            known = reduce(DataFrame.unionByName, [read_written(self.spark, f"{folder}/ids") for folder in done])
            arrived = arrived.join(known, row_id, "left_anti")
        folder = f"{self.path}/merge-{len(done):06d}-{uuid.uuid4().hex[:12]}"
        batch = write_table(arrived.withColumn(BUCKET, self.bucket()), f"{folder}/batch")
        changed = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if done and not changed:
            return []
        if not done or len(self.sources()) > PARTS:
            changed = list(range(self.buckets))
        old = self.read("state", changed) if done else start
        self.write(combine(old.unionByName(batch.select(*old.columns))), folder, "state")
        for name, build in others.items():
            self.write(build(self.part(folder, "state")), folder, name)
        write_table(batch.select(row_id).distinct(), f"{folder}/ids")
        write_table(self.spark.createDataFrame([(b,) for b in changed], f"{BUCKET} int"), f"{folder}/changed")  # its end completes the merge
        return changed

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out by their bucket and, within it, by their content.

        The shares grow with the shuffle partitions, which follow the data, so that a task's rows don't.
        """
        shares = max(SPREAD, SHARES * int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
        share = F.pmod(F.xxhash64(*rows.columns), F.lit(shares)).alias(SHARE)
        return rows.select("*", self.bucket().alias(BUCKET), share).repartition(BUCKET, SHARE)

    def unique(self, rows: DataFrame) -> DataFrame:
        """One of each set of equal rows, found where they are written: one shuffle serves both.

        A task sorts its rows by bucket and content and keeps the first of equal ones. The write needs them by bucket
        too, so this sort is all that a task holds; a hash aggregate would hold the rows as well.
        """
        rows = rows.select(*[(F.col(c) + 0.0).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])  # -0.0 becomes 0.0, its equal
        equal = Window.partitionBy(BUCKET, SHARE, F.xxhash64(*rows.columns), *rows.columns).orderBy(BUCKET)
        return self.placed(rows).withColumn("copy", F.row_number().over(equal)).where("copy = 1").drop("copy")

    def write(self, rows: DataFrame, folder: str, table: str) -> None:
        rows = (rows if BUCKET in rows.columns else self.placed(rows)).drop(SHARE)
        rows.drop(BUCKET).limit(0).write.parquet(f"{folder}/{table}-columns")  # a table without rows has no file that tells its columns
        rows.write.partitionBy(BUCKET).parquet(f"{folder}/{table}")

    def part(self, folder: str, table: str) -> DataFrame:
        """What one merge wrote of a table."""
        columns = self.spark.read.parquet(f"{folder}/{table}-columns").schema
        return self.spark.read.schema(StructType([*columns, StructField(BUCKET, IntegerType())])).parquet(f"{folder}/{table}")
