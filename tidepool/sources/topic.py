"""Topic messages: JSON key and value columns, upsert (compacted) topics, and Kafka I/O.

Messages are built as ``msg_key`` / ``msg_value`` columns with ``to_json``;
the Kafka transport is used only when its data source is available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

JSON_OPTS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def json_of(*cols) -> Column:
    """A JSON object of the columns, nulls written as JSON null."""
    return F.to_json(F.struct(*cols), JSON_OPTS)


def messages(df: DataFrame, key_cols, value_cols) -> DataFrame:
    """``msg_key`` (null when no key columns) and ``msg_value`` as JSON text."""
    key = json_of(*key_cols) if key_cols else F.lit(None).cast("string")
    return df.select(key.alias("msg_key"), json_of(*value_cols).alias("msg_value"))


def compacted(msgs: DataFrame, order: str) -> DataFrame:
    """The last message per key in ``order``, with deleted keys (null values) removed."""
    w = Window.partitionBy("msg_key").orderBy(F.desc(order))
    last = msgs.withColumn("_k", F.row_number().over(w)).where("_k = 1")
    return last.where(F.col("msg_value").isNotNull()).select("msg_key", "msg_value")


def updates(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """Messages that bring a compacted topic from ``held`` to ``wanted``.

    New and changed values are sent, and a null value for every key that vanished.
    """
    old = held.select("msg_key", F.col("msg_value").alias("_old"))
    return wanted.join(old, "msg_key", "full").where(~F.col("msg_value").eqNullSafe(F.col("_old"))).select("msg_key", "msg_value")


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest", start_ts_ms: int | None = None):
    """Stream a topic from the earliest offset or from a time, discovering new partitions."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if start_ts_ms is not None:
        r = r.option("startingTimestamp", str(start_ts_ms))
    else:
        r = r.option("startingOffsets", start)
    return r.load()


def write_topic(msgs: DataFrame, servers: str, topic: str) -> None:
    """Append messages (``msg_key``, ``msg_value``) to a topic."""
    (msgs.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
