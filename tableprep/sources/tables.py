"""Parquet tables: declared-schema reads, staged copies and write-once table folders.

A table here is a Parquet folder written once. Writes never replace or delete data: a table
folder that already holds a completed write is read back instead of being written again, which
makes a rerun of a stopped job leave the same result as one run; an input path is never an
output path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; with a schema, only its columns and types are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return df.select(*schema.fieldNames()) if schema is not None else df


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (local, HDFS or object store)."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The completed write inside table folder ``path``, if any."""
    hpath, fs = hadoop_path(spark, f"{path.rstrip('/')}/attempt-*/_SUCCESS")
    found = fs.globStatus(hpath)
    if not found:
        return None
    return sorted(str(st.getPath().getParent().toString()) for st in found)[0]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table folder ``path`` once and return the table read back.

    Each write goes to a new ``attempt-<id>`` folder inside ``path``; Spark's output committer
    marks it complete with ``_SUCCESS`` only when the whole job succeeds. If ``path`` already
    holds a completed attempt (a rerun after a stop), that table is returned and nothing is
    written, so a rerun leaves the same table as one run. Nothing is ever deleted.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, path)
    if done is None:
        done = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)


def input_state(df: DataFrame) -> str:
    """A digest of the folders that ``df`` reads, their files' lengths and times: it changes with new data."""
    names, folders = set(df.inputFiles()), {}
    for name in names:
        path, fs = hadoop_path(df.sparkSession, name)
        folders.setdefault(path.getParent().toString(), fs)
    digest = hashlib.md5()
    for folder, fs in sorted(folders.items()):
        path, _ = hadoop_path(df.sparkSession, folder)  # one call for each folder, not for each file
        for status in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
            digest.update(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write table ``path`` for the present state of its input and return it read back.

    A rerun over the same input returns the finished version, as ``write_table`` does; once the
    input has changed, a new version is written beside the older ones.
    """
    return write_table(df, f"{path.rstrip('/')}/input-{input_state(df)}")


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    done = committed_attempt(spark, path)
    if done is None:
        raise FileNotFoundError(f"no completed table at {path}")
    return spark.read.parquet(done)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a table written by ``write_table``. They must not be read from that table."""
    df.write.mode("append").parquet(committed_attempt(df.sparkSession, path))


def stage_copy(df: DataFrame, path: str) -> DataFrame:
    """Snapshot ``df`` to ``path`` so later steps work on a copy and the source stays intact."""
    return write_table(df, path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame as a temporary view so reports can read it with ``spark.table(name)``."""
    df.createOrReplaceTempView(name)
    return df
