"""Streaming sources and an exactly-once, per-micro-batch table log.

``BatchLog`` is the sink for update-mode aggregations: each micro-batch's changed rows are
written once to ``<path>/batch=<id>/attempt-<x>`` (a re-executed batch after a restart finds
its committed attempt and writes nothing), and the current table is the latest row per key
across batches. Spark re-executes an uncommitted batch with the same data, so the log holds
each batch exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.operators.sequence import latest_per_key
from tableprep.sources.tables import hadoop_path, committed_attempt


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet data at ``path`` (a folder, or a single file) with a declared schema."""
    hpath, fs = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent().toString()))
    return reader.parquet(path)


class BatchLog:
    """Per-micro-batch table log; see the module docstring."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={batch_id}"
        if committed_attempt(df.sparkSession, target) is None:
            df.write.mode("errorifexists").parquet(f"{target}/attempt-{uuid.uuid4().hex[:12]}")

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Every logged row with its ``batch_id``; empty (with ``schema``) before the first batch."""
        hpath, fs = hadoop_path(spark, f"{self.path}/batch=*/attempt-*/_SUCCESS")
        found = fs.globStatus(hpath) or []
        chosen: dict[int, str] = {}
        for st in sorted(found, key=lambda s: s.getPath().toString()):
            attempt = st.getPath().getParent()
            batch = int(attempt.getParent().getName().split("=", 1)[1])
            chosen.setdefault(batch, attempt.toString())
        if not chosen:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
        rows = spark.read.schema(schema).parquet(*[p for _, p in sorted(chosen.items())])
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1).cast("long")
        return rows.withColumn("batch_id", batch)

    def current(self, spark: SparkSession, schema: StructType, keys: list[str]) -> DataFrame:
        """The latest row per key across batches: the table as of the last committed batch."""
        rows = self.read_all(spark, schema)
        payload = [c for c in schema.fieldNames() if c not in keys]
        return latest_per_key(rows, keys, ["batch_id"], payload).select(*schema.fieldNames())


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
