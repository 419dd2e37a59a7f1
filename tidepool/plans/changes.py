"""Jobs over the order change feed: decoding, upserts, merge-on-read views, compaction,
commit metadata, incremental reads and tailing.

Commits are hourly: a change belongs to the commit of the UTC hour of its
broker time, named by that hour's end as ``yyyyMMddHHmmss``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidepool.operators import changes as ch
from tidepool.operators.lateness import RANGE_WIDTH
from tidepool.operators.running import running
from tidepool.operators.sequential import carry_next
from tidepool.session import use_utc, work_path
from tidepool.sources.files import write_partitioned
from tidepool.sources.tables import distinct_by, read_table
from tidepool.streaming.jobs import follow_table, latest_batches, latest_snapshot, tail_folder

KEY, SEQ = "order_id", "msg_offset"
#: Type of summed prices.
TOTAL = "decimal(20,5)"
COMPACTION_AT = "2026-03-09 00:00:00"
#: Partition of the orders without a date.
NO_DAY = "none"
#: Folders that a keyed table's changes are dealt to.
BUCKETS = 64
ROW_COLS = [n for n, _ in ch.ROW_FIELDS]


def commit_of(msg_time: F.Column) -> F.Column:
    """The hourly commit a change belongs to, as 'yyyyMMddHHmmss' of the hour's end."""
    hour_end = F.date_trunc("hour", msg_time.cast("timestamp")) + F.expr("INTERVAL 1 HOUR")
    return F.date_format(hour_end, "yyyyMMddHHmmss")


def decoded(spark: SparkSession, root: str, dedupe: bool = True, keep_invalid: bool = False) -> DataFrame:
    """Change messages decoded, with their commit; distinct unless ``dedupe`` is off.

    Replays do not need distinct messages: a redelivered copy of a change
    carries the same position and row, so it can neither win nor lose.
    """
    use_utc(spark)
    raw = read_table(spark, root, "order_changes")
    raw = distinct_by(raw, "msg_partition", "msg_offset") if dedupe else raw
    return ch.decode(raw, keep_invalid=keep_invalid).withColumn("commit_time", commit_of(F.col("msg_time")))


def cdc_decode(spark: SparkSession, root: str) -> DataFrame:
    """Change messages unpacked into operation, typed before/after rows, source and times."""
    return decoded(spark, root).select("msg_partition", "msg_offset", "order_id", "op", "before", "after",
                                       "db_name", "table_name", "operation_ts", "change_ts")


def cdc_skipped_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tombstones and invalid messages decoding leaves out."""
    raw = distinct_by(read_table(spark, root, "order_changes"), "msg_partition", "msg_offset")
    return ch.count_skipped(raw)


def _state(ev: DataFrame, with_current: bool = False) -> DataFrame:
    return ch.replay(ev, KEY, SEQ, ["commit_time"], with_current)


def _events(spark, root, precombine=None) -> DataFrame:
    return ch.events(decoded(spark, root, dedupe=False, keep_invalid=True), precombine).select(KEY, "_up", "_val", "_row", SEQ, "commit_time",
                                                              "msg_time")


def upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order after the whole feed; deletes stay final against older updates."""
    return ch.live_rows(_state(_events(spark, root)))


def changes_of_touched(batch: DataFrame, batch_id: int, base: str, precombine=None) -> DataFrame:
    """All changes so far of the orders that a batch touches, each with the ``batch`` that brought it.

    The batch's own changes are stored in ``<base>/changes`` first; a replayed
    batch overwrites them.  Files of a feed may therefore come in any order.
    Changes lie in ``BUCKETS`` folders by order, and only those of the batch's orders are read.
    """
    ev = ch.events(ch.decode(batch), precombine).select(KEY, "_up", "_val", "_row", SEQ).where(F.col(KEY).isNotNull())
    (ev.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int")).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{base}/changes/batch={batch_id}"))
    schema = StructType([*ev.schema, StructField("bucket", IntegerType()), StructField("batch", LongType())])
    stored = batch.sparkSession.read.schema(schema).parquet(f"{base}/changes")
    touched = stored.where(F.col("batch") == batch_id).select(KEY, "bucket").distinct()
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    return stored.where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).join(touched, [KEY, "bucket"], "left_semi").drop("bucket")


def order_changes_replicate(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The feed replicated into a keyed table with whole-second precombine and converted types.

    Each batch of the stream is a commit: it writes the orders it touches, live
    or deleted, to ``<base>/table`` by day, where readers see them once the whole
    batch is written.  An order's newest commit holds its row.
    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    use_utc(spark)
    base = base or work_path(spark, "orders_replica")

    def commit(batch: DataFrame, batch_id: int) -> None:
        known = changes_of_touched(batch, batch_id, base, lambda r: F.floor(F.unix_millis(r["ts"]) / 1000))
        state = ch.replay(known, KEY, SEQ, with_current=False).select(KEY, "_live", "_row")
        state.withColumn("day", F.date_format("_row.order_date", "yyyy-MM-dd")).write.mode("overwrite").partitionBy("day").parquet(
            f"{base}/table/batch={batch_id}")

    follow_table(spark, root, "order_changes.parquet", f"{base}/checkpoint", commit)
    newest = F.max_by(F.struct("_live", "_row"), "batch").alias("_s")
    rows = ch.live_rows(spark.read.parquet(f"{base}/table").groupBy(KEY).agg(newest).select("_s.*"))
    od = F.date_format("order_date", "yyyy-MM-dd HH:mm:ss")
    return rows.select(KEY, od.alias("order_date"), "customer_name", F.col("price").cast("double").alias("price"),
                       "product_id", F.col("order_status").cast("int").alias("order_status"),
                       F.floor(F.unix_millis("ts") / 1000).alias("ts"), F.substring(od, 1, 10).alias("partition_day"))


def base_state(spark: SparkSession, root: str, until=COMPACTION_AT) -> DataFrame:
    """Key states (live rows and delete markers) over changes before ``until``."""
    ev = _events(spark, root).where(F.col("msg_time") < F.lit(until).cast("timestamp_ntz"))
    return _state(ev, with_current=True)


def write_base(state: DataFrame, path: str) -> DataFrame:
    """Store a compacted base snapshot (with delete markers) at a new location and read it back."""
    state.write.mode("errorifexists").parquet(path)
    return state.sparkSession.read.parquet(path)


def snapshot_view(spark: SparkSession, base: DataFrame, pending: DataFrame) -> DataFrame:
    """Merge on read: the base states with pending changes applied; live rows with their commit."""
    lead = ch.state_as_events(base, KEY, SEQ, -1, ["commit_time"])
    return ch.live_rows(_state(lead.unionByName(pending.select(lead.columns))), ["commit_time"])


def order_read_optimized_view(spark: SparkSession, root: str, compaction_at=COMPACTION_AT) -> DataFrame:
    """Read-optimized view: the last compacted base only, without pending changes."""
    base = write_base(base_state(spark, root, compaction_at), work_path(spark, "orders_base"))
    return ch.live_rows(base, ["commit_time"])


def order_snapshot_view(spark: SparkSession, root: str, compaction_at=COMPACTION_AT, read_at=None) -> DataFrame:
    """Snapshot view: the compacted base merged with every change committed since, as of a read time."""
    base = write_base(base_state(spark, root, compaction_at), work_path(spark, "orders_base"))
    ev = _events(spark, root).where(F.col("msg_time") >= F.lit(compaction_at).cast("timestamp_ntz"))
    if read_at is not None:
        ev = ev.where(F.col("msg_time") < F.lit(read_at).cast("timestamp_ntz"))
    return snapshot_view(spark, base, ev)


def order_compaction(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The base after the last compaction, which runs after every ``k`` commits.

    The commit list has one entry per hour with changes (a few thousand a
    year), so it is read to the driver to pick the k·floor(n/k)-th commit.
    """
    ev = _events(spark, root)
    commits = sorted(r[0] for r in ev.select("commit_time").distinct().collect())
    done = len(commits) // k * k
    if done == 0:
        schema = ", ".join(f"{n} {t}" for n, t in [("order_id", "bigint"), ("order_date", "timestamp"),
                                                   ("customer_name", "string"), ("price", "decimal(10,5)"),
                                                   ("product_id", "int"), ("order_status", "boolean"),
                                                   ("ts", "timestamp"), ("compaction_time", "string")])
        return spark.createDataFrame([], schema)
    cut = commits[done - 1]
    state = _state(ev.where(F.col("commit_time") <= F.lit(cut)), with_current=True)
    base = write_base(state, work_path(spark, "orders_compacted"))
    return ch.live_rows(base).withColumn("compaction_time", F.lit(cut))


def order_incremental_read(spark: SparkSession, root: str, begin="20260309000000", end=None) -> DataFrame:
    """Orders whose current version (as of ``end``) was committed after ``begin``."""
    ev = _events(spark, root)
    if end is not None:
        ev = ev.where(F.col("commit_time") <= F.lit(end))
    rows = ch.live_rows(_state(ev), ["commit_time"])
    return rows.where(F.col("commit_time") > F.lit(begin))


def order_changes_tail(spark: SparkSession, root: str, files_per_poll: int = 4, interval: str = "1 second") -> DataFrame:
    """Follow the keyed orders table as a stream: the rows each new commit wrote, in commit order.

    The commits' rows are written into the table by commit day; a file stream
    polls the table every ``interval`` for new files, takes at most ``files_per_poll``
    each time, and appends them to an idempotent sink, read back here.
    """
    table = work_path(spark, "orders_commits")
    rows = commit_rows(spark, root).withColumn("commit_day", F.substring("commit_time", 1, 8))
    write_partitioned(rows, table, ["commit_day"])
    schema = ("commit_time STRING, order_id BIGINT, order_date TIMESTAMP, customer_name STRING, price DECIMAL(10,5), "
              "product_id INT, order_status BOOLEAN, ts TIMESTAMP, commit_day STRING")
    base = work_path(spark, "orders_tail")
    tail_folder(spark, table, schema, f"{base}/checkpoint", f"{base}/sink", files_per_poll, interval)
    return latest_batches(spark, f"{base}/sink").select("commit_time", *ROW_COLS)


def commit_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every commit, the orders whose current version it wrote, with their state after it.

    Acceptance of each change depends only on earlier changes, so the rows a
    commit writes are the keys whose last effective change in that commit is
    an accepted upsert.
    """
    last = F.max_by(F.struct("_up", "_row"), F.col(SEQ)).alias("_l")
    per_commit = ch.effective(_events(spark, root), KEY, SEQ).groupBy("commit_time", KEY).agg(last).where("_l._up")
    return per_commit.select("commit_time", *[F.col(f"_l._row.{c}").alias(c) for c in ROW_COLS])


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with the time it was valid, to read orders as of any past moment.

    Each change that puts a row in place starts a version; the next change that
    counts ends it.  An order's changes are scanned per range of offsets, so one
    with very many is spread over several tasks.
    """
    ev = ch.events(decoded(spark, root)).select(KEY, "_up", "_val", "_row", SEQ, "operation_ts")
    steps = ch.effective(ev, KEY, SEQ).withColumn("_range", F.floor(F.col(SEQ) / RANGE_WIDTH))
    steps = running(steps, [KEY], [SEQ], [("version", "count", F.when(F.col("_up"), 1))], "_range")
    steps = carry_next(steps, KEY, [SEQ], "_range", F.struct("operation_ts"), "_end")
    return steps.where("_up").select(
        KEY, F.col("version").cast("int").alias("version"), *[F.col(f"_row.{c}").alias(c) for c in ROW_COLS if c != KEY],
        F.col("operation_ts").alias("valid_from"), F.col("_end.operation_ts").alias("valid_to"), F.col("_end").isNull().alias("is_current"))


def product_order_totals(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Order count and order value per product, kept current in a stored table while changes stream in.

    Every batch stores its changes, replays the orders they touch with and
    without them, and adds the difference to the totals of the batch before.
    A replayed batch overwrites its own folders, and files may come in any order.
    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    use_utc(spark)
    base = base or work_path(spark, "product_totals")

    def worth(state: DataFrame, sign: int) -> DataFrame:
        price = F.col("_row.price")
        return state.where("_live").select(
            F.col("_row.product_id").alias("product_id"), F.lit(sign).cast("long").alias("order_count"),
            F.when(price.isNotNull(), sign).otherwise(0).cast("long").alias("priced"), (price * sign).cast(TOTAL).alias("total_price"))

    def update(batch: DataFrame, batch_id: int) -> None:
        totals = f"{base}/totals/batch"
        known = changes_of_touched(batch, batch_id, base)
        rows = worth(ch.replay(known, KEY, SEQ, with_current=False), 1).union(
            worth(ch.replay(known.where(F.col("batch") < batch_id), KEY, SEQ, with_current=False), -1))
        if batch_id > 0:
            rows = rows.union(batch.sparkSession.read.parquet(f"{totals}={batch_id - 1}"))
        new = rows.groupBy("product_id").agg(F.sum("order_count").alias("order_count"), F.sum("priced").alias("priced"),
                                             F.sum("total_price").cast(TOTAL).alias("total_price"))
        # Products without orders stay, with a count of 0, so that a batch can't come out empty.
        new.write.mode("overwrite").parquet(f"{totals}={batch_id}")

    follow_table(spark, root, "order_changes.parquet", f"{base}/checkpoint", update)
    return latest_snapshot(spark, f"{base}/totals").where("order_count > 0").select(
        "product_id", "order_count", F.when(F.col("priced") > 0, F.col("total_price")).alias("total_price"))


def upsert_partitions(spark: SparkSession, root: str, compaction_at=COMPACTION_AT) -> DataFrame:
    """Copy-on-write upsert into day partitions: only partitions that gain, change or lose a key
    are rewritten, into a new location; untouched partitions keep their files.

    The first snapshot holds the changes before ``compaction_at``; the second
    applies the rest.  The catalog table points each partition at its current
    folder, so readers switch when the partition locations are updated.
    """
    # Orders without a date live in a partition of their own.
    day = F.coalesce(F.date_format("order_date", "yyyy-MM-dd"), F.lit(NO_DAY))
    old_state = base_state(spark, root, compaction_at)
    old_rows = ch.live_rows(old_state).withColumn("partition_day", day)
    first = work_path(spark, "orders_cow")
    old_rows.write.partitionBy("partition_day").parquet(first)
    new_rows = upsert_latest(spark, root).withColumn("partition_day", day)
    changed = (old_rows.select(KEY, F.col("partition_day").alias("_old_day"), F.struct(*ROW_COLS).alias("_o"))
               .join(new_rows.select(KEY, F.col("partition_day").alias("_new_day"), F.struct(*ROW_COLS).alias("_n")),
                     KEY, "full")
               .where(~F.col("_o").eqNullSafe(F.col("_n")) | ~F.col("_old_day").eqNullSafe(F.col("_new_day"))))
    touched = changed.select(F.explode(F.array("_old_day", "_new_day")).alias("partition_day")).where(
        F.col("partition_day").isNotNull()).distinct()
    second = work_path(spark, "orders_cow")
    new_rows.join(touched, "partition_day", "left_semi").write.partitionBy("partition_day").parquet(second)
    name = f"orders_cow_{uuid.uuid4().hex[:8]}"
    schema = ("order_id BIGINT, order_date TIMESTAMP, customer_name STRING, price DECIMAL(10,5), product_id INT, "
              "order_status BOOLEAN, ts TIMESTAMP, partition_day STRING")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY (partition_day) LOCATION '{first}'")
    spark.catalog.recoverPartitions(name)
    for r in touched.collect():
        d = r["partition_day"]
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (partition_day='{d}')")
        spark.sql(f"ALTER TABLE {name} ADD PARTITION (partition_day='{d}') LOCATION '{second}/partition_day={d}'")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*ROW_COLS, F.nullif("partition_day", F.lit(NO_DAY)).alias("partition_day"))


def order_commit_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Commit time, sequence number, record key, partition path and data file of every live order."""
    state = _state(_events(spark, root))
    live = state.where("_live").select(
        F.col("_row.order_id").alias(KEY), F.date_format("_row.order_date", "yyyy-MM-dd").alias("partition_day"),
        "commit_time", F.concat_ws("_", "commit_time", F.col(SEQ).cast("string"), F.col(KEY).cast("string")).alias("commit_seqno"))
    path = work_path(spark, "orders_meta")
    live.write.partitionBy("partition_day").parquet(path)
    schema = "order_id BIGINT, commit_time STRING, commit_seqno STRING, partition_day STRING"
    back = spark.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_name").alias("file_name"))
    return back.select(KEY, "partition_day", "commit_time", "commit_seqno", F.col(KEY).cast("string").alias("record_key"),
                       F.col("partition_day").alias("partition_path"), "file_name")


def publish_order_views(spark: SparkSession, root: str, prefix: str = "orders") -> DataFrame:
    """The read-optimized (``<prefix>_ro``) and snapshot (``<prefix>_rt``) views of the orders
    table, published in the catalog, where they outlive the session.

    Publishing again points the names at the newer rows; the older files stay for running readers.
    """
    base = write_base(base_state(spark, root), work_path(spark, "orders_base"))
    pending = _events(spark, root).where(F.col("msg_time") >= F.lit(COMPACTION_AT).cast("timestamp_ntz"))
    for suffix, rows in ("ro", ch.live_rows(base, ["commit_time"])), ("rt", snapshot_view(spark, base, pending)):
        path = work_path(spark, f"orders_{suffix}")
        rows.write.parquet(path)
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}_{suffix} AS SELECT * FROM parquet.`{path}`")
    counts = [spark.table(f"{prefix}_{s}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(f"{prefix}_{s}").alias("view_name"), "row_count") for s in ("ro", "rt")]
    return counts[0].unionByName(counts[1])
