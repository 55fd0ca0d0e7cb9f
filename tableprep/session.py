"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tableprep",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Jobs never depend on these settings for correctness; they only make local runs quiet and
    predictable. On a cluster, size ``spark.sql.shuffle.partitions`` to the data (about 128 MB
    of shuffle data per partition) and leave adaptive execution on.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, staged copies and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``. Where that is unset, it is a folder in the
    warehouse, which the executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """The folder for one run of ``job``.

    Without ``run_dir`` this is a fresh folder under the work root. Pass the same ``run_dir``
    again to resume a stopped run: completed tables are kept and only missing ones are written.
    """
    if run_dir:
        return run_dir.rstrip("/")
    return f"{work_root(spark)}/tableprep-runs/{job}-{uuid.uuid4().hex[:12]}"
