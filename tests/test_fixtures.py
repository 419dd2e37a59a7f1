"""Small hand-made inputs with known results for the window, join, pattern and lateness operators."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from tidepool.operators import lateness, patterns
from tidepool.operators.joins import band_join
from tidepool.operators.windows import Agg, cumulate, cumulate_agg, hop, hop_agg, tumble_agg


def _bids(spark):
    rows = [("08:05", "4", "C", "supplier1"), ("08:07", "2", "A", "supplier1"), ("08:09", "5", "D", "supplier2"),
            ("08:11", "3", "B", "supplier2"), ("08:13", "1", "E", "supplier1"), ("08:17", "6", "F", "supplier2")]
    data = [(datetime.fromisoformat(f"2020-04-15 {t}:00"), Decimal(p), i, s) for t, p, i, s in rows]
    return spark.createDataFrame(data, "bidtime timestamp, price decimal(10,2), item string, supplier_id string")


def _sums(df, order="window_start"):
    return [int(r["price_sum"]) for r in df.orderBy(order).collect()]


def test_tumble_sums(spark):
    out = tumble_agg(_bids(spark), "bidtime", "10 minutes", [], [F.sum("price").alias("price_sum")])
    assert _sums(out) == [11, 10]


def test_hop_sums_slide_5(spark):
    out = hop_agg(_bids(spark), "bidtime", "10 minutes", "5 minutes", [], [Agg("price_sum", "sum", "price")])
    assert _sums(out) == [11, 15, 10, 6]
    assert hop(_bids(spark), "bidtime", "10 minutes", "5 minutes").count() == 12


def test_hop_sums_slide_2(spark):
    out = hop_agg(_bids(spark), "bidtime", "10 minutes", "2 minutes", [], [Agg("price_sum", "sum", "price")])
    assert _sums(out) == [4, 6, 11, 14, 15, 11, 15, 10, 7, 6, 6]


def test_cumulate(spark):
    assert cumulate(_bids(spark), "bidtime", "2 minutes", "10 minutes").count() == 17
    out = cumulate_agg(_bids(spark), "bidtime", "2 minutes", "10 minutes", [],
                       [Agg("price_sum", "sum", "price"), Agg("n", "count")])
    got = [(int(r["price_sum"]), r["n"]) for r in out.orderBy("window_end").collect()]
    assert got == [(4, 1), (6, 2), (11, 3), (3, 1), (4, 2), (4, 2), (10, 3), (10, 3)]


def test_grouping_sets_and_cascade(spark):
    fine = tumble_agg(_bids(spark), "bidtime", "10 minutes", ["supplier_id"], [F.sum("price").alias("price_sum")])
    rolled = fine.groupingSets([["window_start", "supplier_id"], ["window_start"]], "window_start", "supplier_id").agg(
        F.sum("price_sum").alias("price_sum"))
    got = [(r["supplier_id"], int(r["price_sum"])) for r in rolled.orderBy("window_start", F.asc_nulls_last("supplier_id")).collect()]
    assert got == [("supplier1", 6), ("supplier2", 5), (None, 11), ("supplier1", 1), ("supplier2", 9), (None, 10)]
    five = tumble_agg(_bids(spark), "bidtime", "5 minutes", ["supplier_id"], [F.sum("price").alias("price_sum")])
    # supplier1 6, supplier2 5 | supplier1 1, supplier2 3 | supplier2 6
    assert _sums(five, ["window_start", "supplier_id"]) == [6, 5, 1, 3, 6]


def test_band_join_bounds(spark):
    clicks = spark.createDataFrame([("u", 3600 * 1_000_000)], "k string, lu long")
    browses = spark.createDataFrame([("u", s * 1_000_000) for s in (2000, 3000, 3500, 4000, 4200, 7000)], "k string, ru long")
    out = band_join(clicks, browses, ["k"], "lu", "ru", -600, 500)
    assert sorted(r["ru"] // 1_000_000 for r in out.collect()) == [3000, 3500, 4000]


def test_window_joins(spark):
    t = lambda hm: datetime.fromisoformat(f"2020-04-15 {hm}:00")
    left = spark.createDataFrame([(t("12:02"), 1, "L1"), (t("12:06"), 2, "L2"), (t("12:03"), 3, "L3")],
                                 "row_time timestamp, num int, id string")
    right = spark.createDataFrame([(t("12:01"), 2, "R2"), (t("12:04"), 3, "R3"), (t("12:05"), 4, "R4")],
                                  "row_time timestamp, num int, id string")
    lw = left.withColumn("w", F.window("row_time", "5 minutes")).alias("l")
    rw = right.withColumn("w", F.window("row_time", "5 minutes")).alias("r")
    cond = (F.col("l.num") == F.col("r.num")) & (F.col("l.w") == F.col("r.w"))
    assert lw.join(rw, cond, "full").count() == 5
    assert [r["id"] for r in lw.join(rw, cond, "left_semi").collect()] == ["L3"]
    assert sorted(r["id"] for r in lw.join(rw, cond, "left_anti").collect()) == ["L1", "L2"]


def test_login_patterns(spark):
    rows = [("user-1", "fail", 1), ("user-1", "fail", 2), ("user-1", "fail", 3), ("user-1", "fail", 5),
            ("user-2", "fail", 3), ("user-2", "success", 4)]
    df = spark.createDataFrame([(u, s, t, i) for i, (u, s, t) in enumerate(rows)], "user string, status string, ts long, id long")
    rep = patterns.repeated(df, "user", ["ts", "id"], F.col("status") == "fail", 3, ("ts",))
    assert sorted((r["ts_1"], r["ts_2"], r["ts_3"]) for r in rep.collect()) == [(1, 2, 3), (2, 3, 5)]
    # a success between failures separates the two forms
    df2 = df.unionByName(spark.createDataFrame([("user-1", "success", 4, 99)], df.schema))
    rep2 = patterns.repeated(df2, "user", ["ts", "id"], F.col("status") == "fail", 3, ("ts",))
    con2 = patterns.consecutive(df2, "user", ["ts", "id"], F.col("status") == "fail", 3, ("ts",))
    assert rep2.count() == 2 and sorted(r["ts_1"] for r in con2.collect()) == [1]


def test_v_shape(spark):
    prices = [12, 17, 19, 21, 25, 18, 15, 14, 24, 25, 19]
    df = spark.createDataFrame([("ACME", datetime(2020, 1, 1, 10, 0, s), s, Decimal(p)) for s, p in enumerate(prices)],
                               "item string, bidtime timestamp, bid_id long, price decimal(10,2)")
    got = [(r["start_bid_id"], r["bottom_bid_id"], r["end_bid_id"]) for r in
           patterns.v_shapes(df, "item", "bidtime", "bid_id", "price").collect()]
    assert got == [(4, 7, 8)]


def test_location_change(spark):
    t = lambda hm: datetime.fromisoformat(f"2020-01-01 {hm}:00")
    rows = [(1, t("12:00"), "c1", "Beijing", "purchase"), (2, t("12:05"), "c1", "Shanghai", "purchase"),
            (3, t("12:10"), "c1", "Shenzhen", "purchase"), (4, t("12:20"), "c1", "Beijing", "purchase")]
    df = spark.createDataFrame(rows, "swipe_id long, swipe_time timestamp, card_id string, location string, action string")
    out = patterns.location_runs(df, "card_id", "swipe_time", "swipe_id", "location", "action", "10 minutes")
    got = sorted((r["start_time"].strftime("%H:%M"), r["end_time"].strftime("%H:%M")) for r in out.collect())
    assert got == [("12:00", "12:05"), ("12:05", "12:10")]


def test_lateness_walkthroughs(spark):
    def log(secs):
        return spark.createDataFrame([(i, s * 1000) for i, s in enumerate(secs)], "log_id long, ts_ms long")
    flags = lateness.late_flags(log([1, 2, 5, 1]), "log_id", "ts_ms", 0).orderBy("log_id").collect()
    assert [r["is_late"] for r in flags] == [False, False, False, True]
    side = lateness.side_output(log([1, 2, 5, 1, 9, 10, 1]), "log_id", "ts_ms", "5 seconds", "5 seconds").collect()
    first = [r for r in side if r["kind"] == "window" and r["window_start"].second == 1 or
             (r["kind"] == "window" and r["window_start"].timestamp() == 0)]
    assert [r["row_count"] for r in first] == [3]
    assert [r["log_id"] for r in side if r["kind"] == "late"] == [6]
    fired = lateness.allowed_lateness(log([1, 2, 5, 8, 10, 1, 3, 15, 1]), "log_id", "ts_ms", "5 seconds", "5 seconds",
                                      "5 seconds").where(F.col("window_start") == F.lit(datetime(1970, 1, 1)))
    got = sorted((r["kind"], r["firing"], r["row_count"]) for r in fired.collect())
    assert got == [("diverted", None, None), ("late", 2, 3), ("late", 3, 4), ("on_time", 1, 2)]


def test_sessions_join_at_gap_and_cross_days(spark):
    from tidepool.operators.windows import session_agg
    secs = [0, 3, 8, 20, 86399, 86401]
    df = spark.createDataFrame([("a", datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None)) for s in secs], "user string, ts timestamp")
    out = session_agg(df, "user", "ts", "5 seconds", [F.count(F.lit(1)).alias("n")])
    got = sorted((int(r["session_start"].timestamp()), r["n"]) for r in out.collect())
    assert got == [(0, 3), (20, 1), (86399, 2)]


def test_neighbors_and_carries_across_slices(spark):
    from tidepool.operators.sequential import carry_last, carry_next, with_neighbors
    # slices (chunks) of 3, 1, 1, 0 and 2 rows
    chunks = [0, 0, 0, 1, 2, 4, 4]
    vals = [5, None, 7, 1, None, 3, None]
    df = spark.createDataFrame([("k", i, c, v) for i, (c, v) in enumerate(zip(chunks, vals))],
                               "key string, pos long, chunk long, v long")
    d = with_neighbors(df, "key", ["pos"], "chunk", ["pos"], back=2, ahead=2)
    d = carry_last(d, "key", ["pos"], "chunk", F.col("v"), "last_v")
    d = carry_next(d, "key", ["pos"], "chunk", F.col("v"), "next_v")
    rows = sorted(d.collect(), key=lambda r: r["pos"])
    n = len(rows)
    for i, r in enumerate(rows):
        assert r["_prev1_pos"] == (i - 1 if i >= 1 else None)
        assert r["_prev2_pos"] == (i - 2 if i >= 2 else None)
        assert r["_next1_pos"] == (i + 1 if i + 1 < n else None)
        assert r["_next2_pos"] == (i + 2 if i + 2 < n else None)
        assert r["last_v"] == next((vals[j] for j in range(i, -1, -1) if vals[j] is not None), None)
        assert r["next_v"] == next((vals[j] for j in range(i + 1, n) if vals[j] is not None), None)
