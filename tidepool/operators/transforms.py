"""Row-preserving transforms: redistribution over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("key", "rebalance", "rescale", "broadcast", "single")


def redistribute(df: DataFrame, mode: str, n: int, key: str | None = None) -> DataFrame:
    """Move rows to ``n`` tasks and tag each with ``task``, its receiving task.

    key: hash of ``key`` (equal keys share a task); rebalance: round robin;
    rescale: merge neighbouring input partitions into at most ``n`` without a
    shuffle; broadcast: every row once per task;
    single: everything to task 0.
    """
    if mode == "key":
        out = df.repartition(n, key)
    elif mode == "rebalance":
        out = df.repartition(n)
    elif mode == "rescale":
        out = df.coalesce(n)
    elif mode == "broadcast":
        copies = df.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        copies = copies.withColumn("task", F.col("task").cast("int"))
        return copies.repartitionByRange(n, "task")
    elif mode == "single":
        out = df.coalesce(1)
    else:
        raise ValueError(f"mode must be one of {MODES}")
    return out.withColumn("task", F.spark_partition_id())
