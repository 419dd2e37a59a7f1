"""Structured Streaming jobs: file sources, idempotent batch sinks, checkpointed restarts.

Checkpoints live under the session's shared folder (``spark.checkpoint.dir``).
A sink written through ``foreachBatch`` stores each micro-batch under its batch
id and overwrites that folder on a replay, so a restart from the checkpoint
neither loses nor duplicates output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import words
from tidepool.functions.time import clean_label
from tidepool.operators.keyed import END_MS
from tidepool.session import work_path

STATE_SETTINGS = {
    # State on local disk, not on the heap; keyed processors work with this store only.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the stored rows would look up every key before it is written or removed.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int = 64) -> DataFrame:
    """Stream a Parquet table of ``folder``, one file or a folder of files, ``max_files`` new files per batch."""
    path = f"{folder.rstrip('/')}/{table}*"
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files).parquet(path)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The complete result of the newest finished batch."""
    out = spark.read.parquet(path)
    last = out.agg(F.max("batch").alias("batch"))
    return out.join(F.broadcast(last), "batch").drop("batch")


def newest_by_key(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest row of each key, of a sink whose batches hold changed rows only."""
    out = spark.read.parquet(path)
    return out.groupBy(key).agg(F.max_by(F.struct(*[c for c in out.columns if c not in (key, "batch")]), "batch").alias("_new")).select(key, "_new.*")


def append_sink(path: str):
    """A ``foreachBatch`` function appending each batch under its batch id (replays overwrite it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
    return write


def latest_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every row an append sink holds, over all finished batches."""
    return spark.read.parquet(path).drop("batch")


def tail_folder(spark: SparkSession, folder: str, schema: str, checkpoint: str, sink: str, files_per_poll: int = 8,
                interval: str = "1 second") -> None:
    """Follow a table folder until it holds nothing new: it is polled every ``interval`` for at most ``files_per_poll`` files, which are appended."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_poll).parquet(folder)
    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_sink(sink))
             .trigger(processingTime=interval).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def follow_table(spark: SparkSession, folder: str, table: str, checkpoint: str, write, retries: int = 3):
    """Hand the new files of a table to ``write(batch, batch_id)``, batch by batch, from where ``checkpoint`` ends."""
    def start():
        return (file_stream(spark, folder, table).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(availableNow=True).start())
    return run_with_retry(start, retries)


def run_to_sink(stream: Callable[[], DataFrame], logic: Callable[[DataFrame], DataFrame], time: str, base: str, close: bool,
                retries: int = 3) -> tuple[DataFrame, StreamingQuery]:
    """All rows that stateful ``logic`` has appended so far over ``stream()``, and the finished query.

    Each checkpoint adds Parquet files, which readers see once it is complete.
    State and results lie in the folder ``base``; a later call goes on with new rows.  Closing the
    stream adds a last row, null but for a far future ``time``, so that the watermark passes
    everything that waits; what comes later is too late.
    """
    first = stream()
    spark, ends = first.sparkSession, f"{base}/end"
    spark.createDataFrame([], first.schema).write.mode("ignore").parquet(ends)

    def start() -> StreamingQuery:
        before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        try:
            both = stream().unionByName(spark.readStream.schema(first.schema).parquet(ends))
            return (logic(both).writeStream.option("checkpointLocation", f"{base}/checkpoint").format("parquet").option("path", f"{base}/sink")
                    .trigger(availableNow=True).start())
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    query = run_with_retry(start, retries)
    if close:
        kinds = dict(first.dtypes)
        end = F.lit(END_MS) if kinds[time] == "bigint" else F.timestamp_millis(F.lit(END_MS))
        last = spark.range(1).select(*[(end if c == time else F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])
        last.write.mode("append").parquet(ends)
        query = run_with_retry(start, retries)
    return spark.read.schema(logic(first).schema).parquet(f"{base}/sink"), query


def late_rows(query: StreamingQuery) -> int:
    """Rows that a finished query dropped because the watermark had passed them, over the progress Spark keeps (100 batches)."""
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])


def run_with_retry(start, retries: int = 3, delay_s: float = 5.0):
    """Start a query and wait for it; on failure restart it from its checkpoint after a fixed delay."""
    for attempt in range(retries + 1):
        try:
            q = start()
            q.awaitTermination()
            if q.exception() is None:
                return q
            raise RuntimeError(str(q.exception()))
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_s)


def streamed_word_count(spark: SparkSession, folder: str, pattern: str, checkpoint: str, sink: str, retries: int = 3):
    """Checkpointed word count over a document stream; each batch adds the words whose count changed."""
    def start():
        docs = file_stream(spark, folder, pattern)
        counts = (docs.select(F.explode(words(F.col("text"))).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))
        return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(append_sink(sink)).trigger(availableNow=True).start())
    return run_with_retry(start, retries)


def streamed_item_views(spark: SparkSession, folder: str, pattern: str, checkpoint: str, sink: str, retries: int = 3):
    """Checkpointed total views per item over the behavior stream, redelivered copies dropped;
    each batch adds the items whose count changed."""
    def start():
        log = file_stream(spark, folder, pattern)
        views = log.where(clean_label("behavior") == "pv").dropDuplicates(["log_id"])
        counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("view_count"))
        return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(append_sink(sink)).trigger(availableNow=True).start())
    return run_with_retry(start, retries)


def ranked_snapshot_sink(path: str, n: int = 3):
    """A ``foreachBatch`` function that ranks each batch's complete window counts and writes
    the top ``n`` per window under the batch id (an idempotent upsert keyed by window and rank)."""
    from tidepool.operators.ranking import top_n

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
        ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "view_count") \
            .write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
    return write


def streamed_hot_items(spark: SparkSession, folder: str, pattern: str, checkpoint: str, sink: str,
                       size: str = "1 hour", slide: str = "5 minutes", delay: str = "10 minutes", retries: int = 3):
    """Hot items as a checkpointed stream: typed source, event time with a watermark,
    redelivered copies dropped, per-window counts, ranked and upserted per batch.

    Complete output mode keeps every window, so late rows still count.
    """
    def start():
        log = file_stream(spark, folder, pattern)
        views = (log.where((clean_label("behavior") == "pv") & F.col("ts_ms").isNotNull())
                 .withColumn("ts", F.timestamp_millis("ts_ms"))
                 # Behind a watermark, removing copies would drop late rows too.
                 .dropDuplicates(["log_id"]).withWatermark("ts", delay))
        counts = (views.groupBy(F.window("ts", size, slide).alias("w"), "item_id")
                  .agg(F.count(F.lit(1)).alias("view_count"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "view_count"))
        return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(ranked_snapshot_sink(sink)).trigger(availableNow=True).start())
    return run_with_retry(start, retries)


def resumable_word_count(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Word totals from a checkpointed stream of documents, read from the idempotent sink.

    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    base = base or work_path(spark, "wordcount")
    streamed_word_count(spark, root, "documents.parquet", f"{base}/checkpoint", f"{base}/sink")
    return newest_by_key(spark, f"{base}/sink", "word")


def exactly_once_item_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Total views per item, from a checkpointed stream through an idempotent batch sink.

    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    base = base or work_path(spark, "itemviews")
    streamed_item_views(spark, root, "behavior_log.parquet", f"{base}/checkpoint", f"{base}/sink")
    return newest_by_key(spark, f"{base}/sink", "item_id")


# Expected results over the same tables, in DuckDB SQL.
RESUMABLE_WORD_COUNT_SQL = """
SELECT word, count(*) AS word_count FROM (
  SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM documents WHERE text IS NOT NULL) GROUP BY word
"""

EXACTLY_ONCE_ITEM_COUNTS_SQL = r"""
SELECT item_id, count(*) AS view_count FROM (SELECT DISTINCT * FROM behavior_log
  WHERE lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'pv') GROUP BY item_id
"""
