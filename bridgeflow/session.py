"""Spark session defaults and the shared work folder.

Jobs that cut lineage or keep state (iterative graph jobs, streaming
checkpoints, stored tables) write below the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a
local session without it (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # input splits and post-shuffle partitions of about 256 MB: fewer, fuller
    # tasks on large inputs; adaptive execution still splits skewed partitions
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # let Spark delete checkpoint files of rounds nothing refers to any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "bridgeflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs.

    On a cluster the folder must be shared storage named by the
    ``spark.checkpoint.dir`` setting; a machine-local folder would vanish with
    the executor that wrote it, so a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="bridgeflow-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint folder for one job's tables or state.

    ``fresh`` gives a new unique folder per call; otherwise the same name maps
    to the same folder, which is what restartable jobs need.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # checkpoint dirs set through SparkContext get an extra uuid level; stay at
    # the folder the user named so restarts find earlier state.
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        base = conf_dir.rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{base}/bridgeflow/{leaf}"


#: Deletes the shuffle files of a query as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts lineage in a columnar file that survives the loss of executors.  What was
    shuffled for it is no longer needed then, and goes.
    """
    path, before = work_dir(spark, name), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
