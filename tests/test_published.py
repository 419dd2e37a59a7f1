"""What jobs leave behind for other readers: topics, catalog views, replicas."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from sqlcheck import odd_root
from tidepool.plans import changes


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replica_built_in_several_runs(spark):
    root, base = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="replica-")
    feed = spark.read.parquet(os.path.join(odd_root(), "order_changes.parquet"))
    for part in (1, 0, 2):  # files may come out of order
        feed.where(F.col("msg_offset") % 3 == part).write.mode("append").parquet(f"{root}/order_changes.parquet")
        replica = changes.order_changes_replicate(spark, root, base)
    assert rows(replica) == rows(changes.order_changes_replicate(spark, odd_root()))


def test_views_stay_in_the_catalog(spark):
    sizes = {r.view_name: r.row_count for r in changes.publish_order_views(spark, odd_root(), "shop").collect()}
    other = spark.newSession()
    assert sizes == {name: other.table(name).count() for name in ("shop_ro", "shop_rt")}
    assert rows(other.table("shop_rt").drop("commit_time")) == rows(changes.upsert_latest(spark, odd_root()))
    assert rows(other.table("shop_ro")) == rows(changes.order_read_optimized_view(spark, odd_root()))
