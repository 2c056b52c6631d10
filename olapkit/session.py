"""Session and storage-location helpers.

Jobs that write tables put them below the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder must be reachable from every executor
(HDFS, object store, shared mount); the jobs never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# File streams skip new files much older than the newest one seen, unless told otherwise.
ANY_AGE = "36500d"


def build_session(master: str | None = None, app_name: str = "olapkit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session configured the way the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session clock is UTC because every report defines
    hours and days in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; hour, day and month buckets are UTC buckets."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and checkpoints")
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/olapkit/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder named by
    the session (the context may not have picked the setting up yet)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/olapkit/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
