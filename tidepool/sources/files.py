"""File sinks: ORC, Parquet, time-bucket folders,
partitioned ingestion with completion markers, and small-file compaction.

Sinks write to a new folder and never rewrite files in place.  File and folder
work that Spark's writer cannot express (final names, marker files, sizes)
goes through the Hadoop FileSystem API, so it works on any shared store.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly under ``path`` (hidden and marker files left out)."""
    fs, p = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def write_orc(df: DataFrame, path: str) -> None:
    """ORC files with the frame's (explicit) schema; 64-bit ids stay 64-bit."""
    df.write.mode("errorifexists").orc(path)


def write_parquet(df: DataFrame, path: str, max_rows: int | None = None) -> None:
    w = df.write.mode("errorifexists")
    if max_rows:
        w = w.option("maxRecordsPerFile", max_rows)
    w.parquet(path)


def csv_line(*cols) -> F.Column:
    """Fields joined by commas, a null written as an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_time_buckets(df: DataFrame, path: str, pattern: str = "yyyy-MM-dd--HH-mm") -> None:
    """Rows written into one folder per processing-time minute (``bucket=<formatted minute>``)."""
    df.withColumn("bucket", F.date_format(F.current_timestamp(), pattern)).write.partitionBy("bucket").parquet(path)


def grouped_for_writing(df: DataFrame, parts) -> DataFrame:
    """Rows brought together by partition, so that a small partition gets one file.

    Adaptive execution splits partitions above its advisory size over several tasks.
    """
    return df.hint("rebalance", *parts)


def write_partitioned(df: DataFrame, path: str, parts, mode: str = "errorifexists") -> None:
    """Rows written into partition folders: one file for a small partition, many writers for a large one."""
    grouped_for_writing(df, parts).write.mode(mode).partitionBy(*parts).parquet(path)


def mark_complete(spark: SparkSession, path: str, partitions: list[dict]) -> int:
    """Write a ``_SUCCESS`` marker into each given partition folder; returns how many."""
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    n = 0
    for spec in partitions:
        folder = path + "/" + "/".join(f"{k}={v}" for k, v in spec.items())
        marker = jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folder)) and not fs.exists(marker):
            fs.create(marker, False).close()
            n += 1
    return n


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the Parquet folder ``src`` into files near ``target_bytes`` at ``dst``.

    The old folder is left for readers until they switch.  Returns the number
    of output files asked for.
    """
    n = max(1, math.ceil(folder_bytes(spark, src) / target_bytes))
    spark.read.parquet(src).repartition(n).write.mode("errorifexists").parquet(dst)
    return n


def avro_available(spark: SparkSession) -> bool:
    """Whether the Avro data source is on the class path."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return True
    except Exception:
        return False


def write_avro(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Avro files with the given compression; needs the Avro data source."""
    if not avro_available(df.sparkSession):
        raise RuntimeError("the Avro data source (spark-avro) is not on the class path")
    df.write.format("avro").option("compression", codec).save(path)
