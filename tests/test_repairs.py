"""Cases that are easy to lose: null days, late rows, folders of files, large ids, long separators."""

import os
import tempfile

from pyspark.sql import functions as F

from sqlcheck import data_root, odd_root
from tidepool.functions.time import micros
from tidepool.functions.udfs import map_partitions, split_tokens
from tidepool.plans import behavior, changes, documents, watermarks
from tidepool.sources.files import write_partitioned
from tidepool.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_copy_on_write_table_keeps_orders_without_a_date(spark):
    table = changes.upsert_partitions(spark, odd_root())
    assert _rows(table.drop("partition_day")) == _rows(changes.upsert_latest(spark, odd_root()))
    assert table.where("order_date is null and partition_day is not null").count() == 0


def test_streams_read_folders_and_resume(spark):
    root, base = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="state-")
    docs = spark.read.parquet(os.path.join(data_root("sf0.001"), "documents.parquet"))
    docs.where("doc_id % 2 = 0").repartition(3).write.parquet(f"{root}/documents.parquet")
    half = _rows(jobs.resumable_word_count(spark, root, base))
    docs.where("doc_id % 2 = 1").repartition(2).write.mode("append").parquet(f"{root}/documents.parquet")
    both = _rows(jobs.resumable_word_count(spark, root, base))
    assert half != both == _rows(documents.word_count(spark, root))


def test_late_rows_of_a_later_file_count(spark):
    # made-up views: the second file holds one that is eight hours late
    root, base = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="state-")
    schema = "log_id long, msg_partition int, user_id long, item_id long, category_id long, behavior string, ts_ms long"
    hour, start = 3_600_000, 1_772_600_400_000
    for i, at in enumerate([start + 10 * hour, start + 2 * hour]):
        spark.createDataFrame([(i, 0, 1, 7, 1, "pv", at)], schema).coalesce(1).write.mode("append").parquet(f"{root}/behavior_log.parquet")
        jobs.streamed_hot_items(spark, root, "behavior_log.parquet", f"{base}/checkpoint", f"{base}/sink")
    streamed = jobs.latest_snapshot(spark, f"{base}/sink")
    assert _rows(streamed) == _rows(behavior.hot_items(spark, root)) and streamed.count() == 24


def test_a_large_partition_has_several_writers(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"  # so that these few rows make a large partition
    spark.conf.set(size, "1k")
    write_partitioned(spark.range(1000).withColumn("dt", F.lit("x")), path, ["dt"])
    spark.conf.unset(size)
    back = spark.read.parquet(path)
    assert back.count() == 1000 and back.select(F.input_file_name()).distinct().count() > 1


def test_setup_runs_before_and_teardown_after_a_task(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"

    def note(text):
        with open(log, "a") as f:
            f.write(text)

    def keep(rows, resource):
        note("r")
        return rows.assign(id=rows["id"] + resource)

    def setup():
        note("s")
        return 10

    out = map_partitions(spark.range(0, 5, 1, 1), keep, "id long", setup, lambda resource: note("t"))
    assert sorted(r.id for r in out.collect()) == [10, 11, 12, 13, 14]
    with open(log) as f:
        assert f.read() == "srt"


def test_long_separators_and_fractional_seconds(spark):
    df = spark.createDataFrame([("a||bc|d||",)], "x string")
    assert df.select(split_tokens(F.col("x"), "||")).first()[0] == ["a", "bc|d"]
    assert micros(1.001) == 1_001_000


def test_watermarks_of_an_empty_log(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    spark.read.parquet(os.path.join(data_root("sf0.001"), "behavior_log.parquet")).limit(0).write.parquet(f"{root}/behavior_log.parquet")
    assert watermarks.watermark_by_source(spark, root).count() == 0
