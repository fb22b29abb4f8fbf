"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Store timestamps carry no zone, so the session zone is pinned to UTC to keep
    date and hour arithmetic stable. Adaptive execution is on so Spark can
    coalesce small shuffles, split skewed join partitions and switch joins to
    broadcast once it has measured the real size of a side. The number of shuffle
    partitions is Spark's own unless the caller names one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """A folder that the driver and every executor reach.

    It is the one named by ``spark.checkpoint.dir``; where that is unset, a folder
    in the user's home on the cluster's default file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
        fs = hadoop.get(spark.sparkContext._jsc.hadoopConfiguration())
        root = f"{fs.getHomeDirectory()}/.shoplens"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Let ``DataFrame.checkpoint`` write below the shared folder; returns the folder in use."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``.

    Jobs that must materialise tables (streams, incremental merges) write here
    when the caller gives no explicit location.
    """
    return f"{shared_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"
