"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_DIR: str | None = None


def build_session(master: str = "local[*]", app: str = "tidepool",
                  shuffle_partitions: int = 8, extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All jobs define their times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder of its own, made once per process.
    """
    global _FALLBACK_DIR
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if _FALLBACK_DIR is None:
        _FALLBACK_DIR = tempfile.mkdtemp(prefix="tidepool-")
        spark.sparkContext.setCheckpointDir(os.path.join(_FALLBACK_DIR, "rdd"))
    return _FALLBACK_DIR


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidepool-work/{name}-{uuid.uuid4().hex[:12]}"
