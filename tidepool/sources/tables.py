"""Reading the shop tables and the cleaning steps every job shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import clean_label, from_millis, strip_ws


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def in_buckets(rows: DataFrame, column: str, path: str) -> DataFrame:
    """The rows, written to ``path`` and read back in buckets: they stay where they are when others are joined to them by ``column``."""
    spark, table = rows.sparkSession, f"tidepool_{uuid.uuid4().hex[:12]}"
    (rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column).option("compression", "zstd")
     .saveAsTable(table, format="parquet", path=path))
    return spark.table(table)


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for inputs whose equal keys are exact redelivered copies."""
    return df.dropDuplicates(list(keys))


def behavior_events(spark: SparkSession, root: str, kinds=None, need_user=False,
                    need_time=True, dedupe=True) -> DataFrame:
    """Distinct behavior log messages with a cleaned ``kind`` and event time ``ts``.

    ``kinds`` keeps only these cleaned behaviors; filters run before the
    de-duplication shuffle so the scan drops rows early.  Jobs whose result a
    repeated row cannot change pass ``dedupe=False`` and save that shuffle.
    """
    df = read_table(spark, root, "behavior_log").withColumn("kind", clean_label("behavior"))
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    if need_user:
        df = df.where(F.col("user_id").isNotNull())
    if need_time:
        df = df.where(F.col("ts_ms").isNotNull())
    if dedupe:
        df = distinct_by(df, "log_id")
    return df.withColumn("ts", from_millis("ts_ms"))


def bids(spark: SparkSession, root: str) -> DataFrame:
    """Bids with a UTC ``timestamp`` bid time."""
    return read_table(spark, root, "bids").withColumn("bidtime", F.col("bidtime").cast("timestamp"))


def bids_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Bids whose supplier id is trimmed and lower-cased."""
    return bids(spark, root).withColumn("supplier_id", clean_label("supplier_id"))


def bids_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Bids whose item has surrounding white space removed."""
    return bids(spark, root).withColumn("item", strip_ws("item"))


def visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct url visits (repeated visit ids are copies)."""
    return distinct_by(read_table(spark, root, "url_visits"), "visit_id")
