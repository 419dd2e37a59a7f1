"""Streams that keep state only as long as they need it, against the batch jobs over the same rows."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sqlcheck import odd_root
from tidepool.plans import behavior, bids, changes
from tidepool.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_closed_windows_equal_the_batch_result_over_several_runs(spark):
    root, base = tempfile.mkdtemp(prefix="bids-"), tempfile.mkdtemp(prefix="state-")
    table = spark.read.parquet(os.path.join(odd_root(), "bids.parquet")).where("bidtime is not null").dropDuplicates(["bid_id"])
    # In order of time, so that no bid is late for a window of an hour's delay.
    cuts = [0, *table.select(F.unix_micros(F.col("bidtime").cast("timestamp")).alias("t")).approxQuantile("t", [0.4, 0.8], 0), 9e18]
    seen = []
    for low, high in zip(cuts, cuts[1:]):
        t = F.unix_micros(F.col("bidtime").cast("timestamp"))
        table.where((t >= int(low)) & (t < int(high))).coalesce(1).write.mode("append").parquet(f"{root}/bids.parquet")
        closed, query = bids.closed_bid_windows(spark, root, base)
        seen.append(rows(closed))
        assert jobs.late_rows(query) == 0
    want = rows(bids.bid_hop_sum(spark, root))
    assert 0 < len(seen[0]) < len(seen[1]) < len(seen[2]) < len(want) and set(seen[0]) < set(seen[1]) < set(seen[2]) < set(want)
    assert rows(bids.closed_bid_windows(spark, root)[0]) == want


def test_late_bids_are_left_out_and_counted(spark):
    # Made-up bids: the second file holds one that is on time, one a day late, and a copy of a bid.
    root, base = tempfile.mkdtemp(prefix="bids-"), tempfile.mkdtemp(prefix="state-")
    for new in ([(1, "2026-03-03 10:01:00"), (2, "2026-03-03 13:00:00")], [(3, "2026-03-03 12:30:00"), (4, "2026-03-02 10:00:00"), (2, "2026-03-03 13:00:00")]):
        df = spark.createDataFrame([(i, t, 2) for i, t in new], "bid_id long, t string, p int")
        df.select("bid_id", F.col("t").cast("timestamp").alias("bidtime"), F.col("p").cast("decimal(10,2)").alias("price")).coalesce(1).write.mode("append").parquet(f"{root}/bids.parquet")
        closed, query = bids.closed_bid_windows(spark, root, base)
    assert jobs.late_rows(query) == 1
    assert [str(r.window_start)[-8:] for r in closed.orderBy("window_start").collect()] == ["09:55:00", "10:00:00"]


def test_joined_streams_equal_the_batch_join_and_forget(spark):
    root, base = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="state-")
    log = spark.read.parquet(os.path.join(odd_root(), "behavior_log.parquet"))
    cuts = [0, *log.approxQuantile("log_id", [0.25, 0.5, 0.75], 0), 1e18]
    for low, high in zip(cuts, cuts[1:]):
        log.where(f"log_id >= {low} and log_id < {high}").coalesce(1).write.mode("append").parquet(f"{root}/behavior_log.parquet")
        pairs = behavior.views_before_purchase_stream(spark, root, base)
    want = rows(behavior.views_before_purchase(spark, odd_root()))
    assert rows(pairs) == want != []
    assert rows(behavior.views_before_purchase_stream(spark, odd_root())) == want


def test_join_state_stays_bounded(spark):
    # Made-up views and purchases, one a minute over four days; an hour's delay keeps some hundred of them.
    root, base = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="state-")
    start = 1_772_600_400_000
    for day in range(4):
        df = spark.range(1440).select((F.col("id") + 1440 * day).alias("log_id"), F.lit(1).cast("long").alias("user_id"), F.lit(7).cast("long").alias("item_id"),
                                      F.when(F.col("id") % 60 == 0, "buy").otherwise("pv").alias("behavior"), (F.lit(start) + (F.col("id") + 1440 * day) * 60_000).alias("ts_ms"))
        df.coalesce(1).write.mode("append").parquet(f"{root}/behavior_log.parquet")
        pairs = behavior.views_before_purchase_stream(spark, root, base, delay="1 hour")
    assert rows(pairs) == rows(behavior.views_before_purchase(spark, root))
    state = os.path.join(base, "checkpoint", "state")
    left = spark.read.format("statestore").option("path", os.path.join(base, "checkpoint")).option("joinSide", "left").option("operatorId", join_operator(state)).load()
    assert left.count() < 5


def join_operator(state):
    """Number of the operator whose state has two sides."""
    return next(op for op in os.listdir(state) if any(name.startswith("left") for part in os.listdir(os.path.join(state, op)) if part.isdigit()
                                                      for name in os.listdir(os.path.join(state, op, part))))


@pytest.mark.parametrize("size, slide", [("60 seconds", "20 seconds"), ("1 day", "6 hours")])
def test_every_window_estimate_is_within_a_tenth(spark, size, slide):
    exact = {r.window_end: r.distinct_users for r in behavior.distinct_users_per_window(spark, odd_root(), size, slide).collect()}
    near = {r.window_end: r.users_estimate for r in behavior.distinct_users_approx(spark, odd_root(), size, slide).collect()}
    assert exact.keys() == near.keys() and all(abs(near[w] - n) <= 0.1 * n for w, n in exact.items())


def test_a_product_whose_last_order_is_deleted_has_no_row(spark):
    # Made-up changes of one order: created in the first file, deleted in the second.
    root, base = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="state-")
    order = {"order_id": 1, "order_date": 0, "customer_name": "x", "price": "1.50000", "product_id": 7, "order_status": True, "ts": 1000}
    source = {"ts_ms": 1, "snapshot": "false", "db": "shop_db", "table": "shop_orders", "file": "f", "pos": 1}
    left = []
    for i, change in enumerate([{"before": None, "after": order, "op": "c"}, {"before": order, "after": None, "op": "d"}]):
        value = json.dumps(change | {"source": source, "ts_ms": 1000 + i})
        df = spark.createDataFrame([(0, i, '{"order_id":1}', value, "2026-03-03 10:00:00")], "msg_partition int, msg_offset long, msg_key string, msg_value string, t string")
        df.select("msg_partition", "msg_offset", "msg_key", "msg_value", F.col("t").cast("timestamp_ntz").alias("msg_time")).write.mode("append").parquet(f"{root}/order_changes.parquet")
        left.append(changes.product_order_totals(spark, root, base).count())
    assert left == [1, 0]


def test_new_keys_are_looked_up_once(spark, tmp_path):
    """The state store must not read a key again only to count its rows."""
    root, schema = str(tmp_path / "in"), "id long, ts timestamp"
    spark.range(1, 101).selectExpr("id", "timestamp_seconds(id) as ts").write.parquet(root)
    out, query = jobs.run_to_sink(lambda: spark.readStream.schema(schema).parquet(root),
                                  lambda rows: rows.withWatermark("ts", "1 hour").dropDuplicatesWithinWatermark(["id"]), "ts", str(tmp_path / "base"), False)
    assert out.count() == 100
    assert sum(op["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for op in p["stateOperators"]) == 100
