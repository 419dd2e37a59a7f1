"""Jobs over auction bids: window aggregates, top-N, running and count windows, alerts.

Suppliers are compared trimmed and lower-cased, items trimmed; per-key order is
``(bidtime, bid_id)``.  Prices are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.time import from_micros, micros, strip_ws, ts_micros
from tidepool.operators import counting, running as run_ops
from tidepool.operators.patterns import rising_alerts, v_shapes
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import Agg, cumulate, cumulate_agg, hop, hop_agg, tumble, tumble_agg
from tidepool.session import use_utc, work_path
from tidepool.sources.tables import bids, bids_by_item, bids_by_supplier
from tidepool.streaming.jobs import file_stream, run_to_sink

ORDER = ["bidtime", "bid_id"]
SUMS = [Agg("price_sum", "sum", "price"), Agg("bid_count", "count")]


def _day(df: DataFrame) -> DataFrame:
    """Chunk column for two-level per-key scans: the UTC day of the bid."""
    return df.withColumn("_day", F.floor(ts_micros("bidtime") / F.lit(86_400_000_000)))


def bid_tumble_sum(spark: SparkSession, root: str, size="10 minutes", keys=()) -> DataFrame:
    """Exact price total and bid count per ten-minute tumbling window."""
    use_utc(spark)
    return tumble_agg(bids(spark, root), "bidtime", size, list(keys),
                      [F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("bid_count")])


def bid_hop_sum(spark: SparkSession, root: str, size="10 minutes", slide="5 minutes") -> DataFrame:
    """Price total and bid count per ten-minute window sliding by five minutes."""
    use_utc(spark)
    return hop_agg(bids(spark, root), "bidtime", size, slide, [], SUMS)


def closed_bid_windows(spark: SparkSession, root: str, base: str | None = None, size="10 minutes", slide="5 minutes",
                       delay: str = "1 hour") -> tuple[DataFrame, StreamingQuery]:
    """The windows of ``bid_hop_sum`` that have closed, from a stream that gives each once and forgets it, and the finished query.

    A window closes ``delay`` after its end, by the newest bid time.  Bids that come later are left
    out; ``streaming.jobs.late_rows`` counts them.  A later call with the same folder ``base`` goes on
    with new bids; without one, the table is taken as finished and all windows close.
    """
    def logic(new: DataFrame) -> DataFrame:
        once = new.withWatermark("bidtime", delay).dropDuplicatesWithinWatermark(["bid_id"])
        sums = once.groupBy(F.window("bidtime", size, slide).alias("w")).agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("bid_count"))
        return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "price_sum", "bid_count")

    use_utc(spark)
    new = lambda: file_stream(spark, root, "bids.parquet").select("bid_id", F.col("bidtime").cast("timestamp").alias("bidtime"), "price")
    return run_to_sink(new, logic, "bidtime", base or work_path(spark, "bid_windows"), close=base is None)


def bid_hop_stream(spark: SparkSession, root: str) -> DataFrame:
    """Price total and bid count per sliding window, each given once when its window closes."""
    return closed_bid_windows(spark, root)[0]


def bid_cumulate_sum(spark: SparkSession, root: str, step="2 minutes", size="10 minutes") -> DataFrame:
    """Period-to-date totals at every two-minute step of ten-minute periods."""
    use_utc(spark)
    return cumulate_agg(bids(spark, root), "bidtime", step, size, [], SUMS)


def _window_grouping(df: DataFrame, dims, sets, size="10 minutes") -> DataFrame:
    """Window aggregates at the finest grain, then rolled up over ``sets`` of ``dims``.

    The window is part of every set, so it is never rolled up.  Rolling up the
    pre-aggregated rows keeps the grouping-set expansion off the raw rows.
    """
    fine = tumble_agg(df, "bidtime", size, list(dims),
                      [F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("bid_count")])
    base = ["window_start", "window_end"]
    rolled = fine.groupingSets([[*base, *s] for s in sets], *base, *dims).agg(
        F.sum("price_sum").cast("decimal(20,2)").alias("price_sum"), F.sum("bid_count").alias("bid_count"))
    return rolled.select(*base, *dims, "price_sum", "bid_count")


def bid_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per ten-minute window, totals per supplier plus a window total (null supplier)."""
    use_utc(spark)
    return _window_grouping(bids_by_supplier(spark, root), ["supplier_id"], [["supplier_id"], []])


def bid_cube(spark: SparkSession, root: str) -> DataFrame:
    """Per ten-minute window, totals for every subset of supplier and item."""
    use_utc(spark)
    df = bids_by_supplier(spark, root).withColumn("item", strip_ws("item"))
    return _window_grouping(df, ["supplier_id", "item"], [["supplier_id", "item"], ["supplier_id"], ["item"], []])


def bid_cascade_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute totals per supplier, rolled into ten-minute totals through their window time."""
    use_utc(spark)
    five = tumble_agg(bids_by_supplier(spark, root), "bidtime", "5 minutes", ["supplier_id"],
                      [F.sum("price").alias("price_sum")])
    five = five.withColumn("window_time", F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"))
    ten = tumble_agg(five, "window_time", "10 minutes", [],
                     [F.sum("price_sum").cast("decimal(20,2)").alias("price_sum")])
    return (five.select(F.lit("5min").alias("stage"), "window_start", "window_end", "supplier_id", "price_sum")
            .unionByName(ten.select(F.lit("10min").alias("stage"), "window_start", "window_end",
                                    F.lit(None).cast("string").alias("supplier_id"), "price_sum")))


def tumble_assign(spark: SparkSession, root: str, size="10 minutes") -> DataFrame:
    """Each bid tagged with its tumbling window start, end and window time."""
    use_utc(spark)
    return tumble(bids(spark, root), "bidtime", size)


def hop_assign(spark: SparkSession, root: str, size="10 minutes", slide="5 minutes") -> DataFrame:
    """One row per bid and sliding window containing it."""
    use_utc(spark)
    df = bids(spark, root).select("bid_id", "bidtime", "price", "supplier_id")
    return hop(df, "bidtime", size, slide)


def cumulate_assign(spark: SparkSession, root: str, step="2 minutes", size="10 minutes") -> DataFrame:
    """One row per bid and each cumulative step window of its period ending after it."""
    use_utc(spark)
    df = bids(spark, root).select("bid_id", "bidtime", "price", "supplier_id")
    return cumulate(df, "bidtime", step, size)


def bid_topn_rows(spark: SparkSession, root: str, size="10 minutes", n: int = 3) -> DataFrame:
    """The three highest-priced bids of each ten-minute window, with their rank."""
    use_utc(spark)
    df = tumble(bids(spark, root).where(F.col("price").isNotNull()), "bidtime", size)
    ranked = top_n(df, ["window_end"], [F.desc("price"), F.asc("bidtime"), F.asc("bid_id")], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "bid_id", "bidtime",
                         "price", "item", "supplier_id")


def bid_topn_suppliers(spark: SparkSession, root: str, size="10 minutes", n: int = 3) -> DataFrame:
    """The three suppliers with the largest price total in each ten-minute window."""
    use_utc(spark)
    sums = tumble_agg(bids_by_supplier(spark, root), "bidtime", size, ["supplier_id"],
                      [F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("bid_count")])
    ranked = top_n(sums.where(F.col("price_sum").isNotNull()), ["window_end"],
                   [F.desc("price_sum"), F.asc("supplier_id")], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "supplier_id", "price_sum", "bid_count")


def running_sum_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per bid, the supplier's running price total; other fields from its first bid."""
    use_utc(spark)
    df = _day(bids_by_supplier(spark, root))
    out = run_ops.running(df, ["supplier_id"], ORDER, [("running_sum", "sum", F.col("price"))], chunk="_day")
    firsts = run_ops.first_row(df, ["supplier_id"], F.struct(*ORDER), ["bid_id", "item", "bidtime"])
    return out.join(firsts, "supplier_id").select("supplier_id", "bid_id", "running_sum", "first_bid_id",
                                                  "first_item", "first_bidtime")


def running_min_max_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per bid, the supplier's running minimum and maximum price and its first item."""
    use_utc(spark)
    df = _day(bids_by_supplier(spark, root))
    out = run_ops.running(df, ["supplier_id"], ORDER, [("running_min", "min", F.col("price")),
                                                      ("running_max", "max", F.col("price"))], chunk="_day")
    firsts = run_ops.first_row(df, ["supplier_id"], F.struct(*ORDER), ["item"])
    return out.join(firsts, "supplier_id").select("supplier_id", "bid_id", "running_min", "running_max", "first_item")


def running_max_bid_row(spark: SparkSession, root: str, ties: str = "first") -> DataFrame:
    """Per bid, the whole highest-priced bid of the supplier so far (earliest on ties by default)."""
    use_utc(spark)
    df = _day(bids_by_supplier(spark, root))
    us = ts_micros("bidtime")
    if ties == "first":
        rank = F.struct(F.col("price"), -us, -F.col("bid_id"))
    else:
        rank = F.struct(F.col("price"), us, F.col("bid_id"))
    best = F.when(F.col("price").isNotNull(), F.struct(rank.alias("r"), "bid_id", "price", "item", "bidtime"))
    out = run_ops.running(df, ["supplier_id"], ORDER, [("_best", "max", best)], chunk="_day")
    return out.select("supplier_id", "bid_id", F.col("_best.bid_id").alias("max_bid_id"),
                      F.col("_best.price").alias("max_price"), F.col("_best.item").alias("max_item"),
                      F.col("_best.bidtime").alias("max_bidtime"))


def running_avg_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per bid, the supplier's running mean price (sum over count of non-null prices)."""
    use_utc(spark)
    df = _day(bids_by_supplier(spark, root))
    out = run_ops.running(df, ["supplier_id"], ORDER, [("_s", "sum", F.col("price").cast("double")),
                                                      ("priced_count", "count", F.col("price"))], chunk="_day")
    return out.select("supplier_id", "bid_id", "priced_count",
                      F.when(F.col("priced_count") > 0, F.col("_s") / F.col("priced_count")).alias("running_avg"))


def _positioned(spark, root, key="supplier_id") -> DataFrame:
    df = _day(bids_by_supplier(spark, root) if key == "supplier_id" else bids_by_item(spark, root))
    return run_ops.positions(df, [key], ORDER, "pos", chunk="_day")


def count_tumble_bids(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per supplier, one total for every five consecutive bids; a partial tail gives nothing."""
    use_utc(spark)
    out = counting.count_tumble(_positioned(spark, root), ["supplier_id"], "pos", n,
                                [F.sum("price").alias("price_sum")], "bid_id")
    return out.select("supplier_id", F.col("block").cast("long"), "first_bid_id", "last_bid_id", "price_sum")


def count_slide_bids(spark: SparkSession, root: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Per supplier, every five bids, the total of the last ten bids."""
    use_utc(spark)
    out = counting.sliding_count(_positioned(spark, root), ["supplier_id"], "pos", size, slide, "price", "bid_id")
    return out.select("supplier_id", "last_bid_id", "bid_count", "price_sum")


def count_early_fire(spark: SparkSession, root: str, size: int = 50, fire_at=(20, 40, 50)) -> DataFrame:
    """Blocks of fifty bids per supplier, reported at the 20th and 40th bid and finally at the 50th."""
    use_utc(spark)
    out = counting.count_early_fire(_positioned(spark, root), ["supplier_id"], "pos", size, list(fire_at), "price")
    return out.withColumn("block", F.col("block").cast("long"))


def window_early_fire(spark: SparkSession, root: str, size="5 seconds", every="1 second") -> DataFrame:
    """Five-second totals per supplier with partial results each whole second and a final one."""
    use_utc(spark)
    out = cumulate_agg(bids_by_supplier(spark, root), "bidtime", every, size, ["supplier_id"],
                       [Agg("bid_count", "count"), Agg("price_sum", "sum", "price")])
    end = from_micros(ts_micros("window_start") + F.lit(micros(size)))
    return out.select("supplier_id", "window_start", end.alias("window_end"), F.col("window_end").alias("fire_time"),
                      (F.col("window_end") == end).alias("is_final"), "bid_count", "price_sum")


def global_periodic_total(spark: SparkSession, root: str, period="10 seconds") -> DataFrame:
    """A never-reset running total per supplier, reported at ticks that follow new bids."""
    use_utc(spark)
    df = _day(bids_by_supplier(spark, root))
    return counting.periodic_totals(df, ["supplier_id"], ORDER, "bidtime", period,
                                    [("total_count", "count", F.lit(1)), ("total_price", "sum", F.col("price"))],
                                    chunk="_day")


def last_n_snapshot(spark: SparkSession, root: str, period="5 seconds", n: int = 20) -> DataFrame:
    """At ticks after new bids, aggregate only the newest twenty bids of each supplier."""
    use_utc(spark)
    return counting.last_n_per_tick(_positioned(spark, root), ["supplier_id"], "pos", "bidtime", period, n, "price")


def sum_and_flush(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Per item, emit and clear the price total every fifty bids, the flushing bid included."""
    use_utc(spark)
    out = counting.count_tumble(_positioned(spark, root, "item"), ["item"], "pos", n,
                                [F.sum("price").alias("price_sum")], "bid_id")
    return out.select("item", F.col("block").cast("long").alias("flush"), F.col("last_bid_id").alias("flush_bid_id"),
                      "price_sum")


def rising_price_alert(spark: SparkSession, root: str, duration="1 second") -> DataFrame:
    """One alert per run when an item's bid price keeps rising for one second."""
    use_utc(spark)
    df = bids_by_item(spark, root).where(F.col("price").isNotNull())
    return rising_alerts(df, "item", "bidtime", "bid_id", "price", duration)


def bid_price_v_shape(spark: SparkSession, root: str) -> DataFrame:
    """V-shaped price runs per item: start, two or more strict falls, then a rebound."""
    use_utc(spark)
    df = bids_by_item(spark, root).where(F.col("price").isNotNull())
    return v_shapes(df, "item", "bidtime", "bid_id", "price")


def fn_date_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Date of each bid, a week later, a day before, and days since 2026-03-01."""
    use_utc(spark)
    d = F.to_date("bidtime")
    return bids(spark, root).select("bid_id", d.alias("bid_date"), F.date_add(d, 7).alias("week_later"),
                                    F.date_sub(d, 1).alias("day_before"),
                                    F.datediff(d, F.lit("2026-03-01").cast("date")).alias("days_since"))


def fn_cast_math(spark: SparkSession, root: str) -> DataFrame:
    """Casts, conditional bands and arithmetic on bid prices and ids; never raises."""
    use_utc(spark)
    p = F.col("price")
    return bids(spark, root).select(
        "bid_id", p.try_cast("int").alias("price_int"),
        F.when(p > 100, "high").when(p <= 100, "low").alias("band"),
        (p * 2).try_cast("decimal(12,2)").alias("doubled"),
        F.expr("bid_id div 1000000").alias("id_bucket"))


def fn_now(spark: SparkSession, root: str) -> DataFrame:
    """Current date, timestamp and epoch seconds attached to every bid."""
    use_utc(spark)
    return bids(spark, root).select("bid_id", F.current_date().alias("today"), F.current_timestamp().alias("now"),
                                    F.unix_timestamp().alias("now_epoch_s"))


# Expected results over the same tables, in DuckDB SQL.  ``B`` is the bids table with
# epoch microseconds and the cleaned supplier and item that the jobs use.
_B = r"""(SELECT *, epoch_us(bidtime) AS us, lower(regexp_replace(supplier_id, '^\s+|\s+$', '', 'g')) AS sup,
          regexp_replace(item, '^\s+|\s+$', '', 'g') AS itm FROM bids)"""

BID_TUMBLE_SUM_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       sum(price) AS price_sum, count(*) AS bid_count
FROM (SELECT price, us // 600000000 * 600000000 AS w FROM {_B}) GROUP BY w
"""

BID_HOP_SUM_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       sum(price) AS price_sum, count(*) AS bid_count
FROM (SELECT price, (us // 300000000 - k) * 300000000 AS w FROM {_B}, range(0, 2) t(k)) GROUP BY w
"""

BID_CUMULATE_SUM_SQL = f"""
WITH b AS (SELECT price, us, us // 600000000 * 600000000 AS p FROM {_B}),
ends AS (SELECT DISTINCT p, p + k * 120000000 AS e FROM b, range(1, 6) t(k) WHERE p + k * 120000000 > us)
SELECT make_timestamp(ends.p) AS window_start, make_timestamp(ends.e) AS window_end,
       sum(b.price) AS price_sum, count(*) AS bid_count
FROM ends JOIN b ON b.p = ends.p AND b.us < ends.e GROUP BY ends.p, ends.e
"""

BID_GROUPING_SETS_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end, sup AS supplier_id,
       sum(price) AS price_sum, count(*) AS bid_count
FROM (SELECT price, sup, us // 600000000 * 600000000 AS w FROM {_B}) GROUP BY GROUPING SETS ((w, sup), (w))
"""

BID_CUBE_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end, sup AS supplier_id,
       itm AS item, sum(price) AS price_sum, count(*) AS bid_count
FROM (SELECT price, sup, itm, us // 600000000 * 600000000 AS w FROM {_B})
GROUP BY GROUPING SETS ((w, sup, itm), (w, sup), (w, itm), (w))
"""

BID_CASCADE_WINDOWS_SQL = f"""
WITH f AS (SELECT us // 300000000 * 300000000 AS w, sup, sum(price) AS s FROM {_B} GROUP BY 1, 2)
SELECT '5min' AS stage, make_timestamp(w) AS window_start, make_timestamp(w + 300000000) AS window_end,
       sup AS supplier_id, s AS price_sum FROM f
UNION ALL
SELECT '10min', make_timestamp(w10), make_timestamp(w10 + 600000000), NULL, sum(s)
FROM (SELECT (w + 300000000 - 1000) // 600000000 * 600000000 AS w10, s FROM f) GROUP BY w10
"""

TUMBLE_ASSIGN_SQL = """
SELECT bid_id, bidtime, price, item, supplier_id, make_timestamp(w) AS window_start,
       make_timestamp(w + 600000000) AS window_end, make_timestamp(w + 600000000 - 1000) AS window_time
FROM (SELECT *, epoch_us(bidtime) // 600000000 * 600000000 AS w FROM bids)
"""

HOP_ASSIGN_SQL = """
SELECT bid_id, bidtime, price, supplier_id, make_timestamp(w) AS window_start,
       make_timestamp(w + 600000000) AS window_end, make_timestamp(w + 600000000 - 1000) AS window_time
FROM (SELECT *, (epoch_us(bidtime) // 300000000 - k) * 300000000 AS w FROM bids, range(0, 2) t(k))
"""

CUMULATE_ASSIGN_SQL = """
SELECT bid_id, bidtime, price, supplier_id, make_timestamp(p) AS window_start, make_timestamp(e) AS window_end,
       make_timestamp(e - 1000) AS window_time
FROM (SELECT *, epoch_us(bidtime) // 600000000 * 600000000 AS p,
             epoch_us(bidtime) // 600000000 * 600000000 + k * 120000000 AS e
      FROM bids, range(1, 6) t(k)) WHERE e > epoch_us(bidtime)
"""

BID_TOPN_ROWS_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end, rk::INT AS rank,
       bid_id, bidtime, price, item, supplier_id
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY price DESC, bidtime, bid_id) AS rk
      FROM (SELECT *, us // 600000000 * 600000000 AS w FROM {_B} WHERE price IS NOT NULL)) WHERE rk <= 3
"""

BID_TOPN_SUPPLIERS_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end, rk::INT AS rank,
       sup AS supplier_id, s AS price_sum, c AS bid_count
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY s DESC, sup) AS rk
      FROM (SELECT us // 600000000 * 600000000 AS w, sup, sum(price) AS s, count(*) AS c FROM {_B} GROUP BY 1, 2)
      WHERE s IS NOT NULL) WHERE rk <= 3
"""

_RUN = "(PARTITION BY sup ORDER BY bidtime, bid_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_SUM_PER_SUPPLIER_SQL = f"""
SELECT sup AS supplier_id, bid_id, sum(price) OVER {_RUN} AS running_sum,
       first_value(bid_id) OVER {_RUN} AS first_bid_id, first_value(item) OVER {_RUN} AS first_item,
       first_value(bidtime) OVER {_RUN} AS first_bidtime FROM {_B}
"""

RUNNING_MIN_MAX_PER_SUPPLIER_SQL = f"""
SELECT sup AS supplier_id, bid_id, min(price) OVER {_RUN} AS running_min, max(price) OVER {_RUN} AS running_max,
       first_value(item) OVER {_RUN} AS first_item FROM {_B}
"""

RUNNING_MAX_BID_ROW_SQL = f"""
WITH r AS (SELECT sup, bid_id, bidtime, max(price) OVER {_RUN} AS m FROM {_B}),
c AS (SELECT r.bid_id, b.bid_id AS mid, b.price, b.item, b.bidtime,
             row_number() OVER (PARTITION BY r.bid_id ORDER BY b.bidtime, b.bid_id) AS k
      FROM r JOIN {_B} b ON b.sup = r.sup AND b.price = r.m
       AND (b.bidtime < r.bidtime OR (b.bidtime = r.bidtime AND b.bid_id <= r.bid_id)))
SELECT r.sup AS supplier_id, r.bid_id, c.mid AS max_bid_id, c.price AS max_price, c.item AS max_item,
       c.bidtime AS max_bidtime
FROM r LEFT JOIN c ON c.bid_id = r.bid_id AND c.k = 1
"""

RUNNING_AVG_PER_SUPPLIER_SQL = f"""
SELECT sup AS supplier_id, bid_id, count(price) OVER {_RUN} AS priced_count,
       CAST(sum(price) OVER {_RUN} AS DOUBLE) / nullif(count(price) OVER {_RUN}, 0) AS running_avg FROM {_B}
"""

_POS = f"""(SELECT *, row_number() OVER (PARTITION BY sup ORDER BY bidtime, bid_id) AS rn FROM {_B})"""

COUNT_TUMBLE_BIDS_SQL = f"""
SELECT sup AS supplier_id, (rn - 1) // 5 + 1 AS block, arg_min(bid_id, rn) AS first_bid_id,
       arg_max(bid_id, rn) AS last_bid_id, sum(price) AS price_sum
FROM {_POS} GROUP BY 1, 2 HAVING count(*) = 5
"""

COUNT_SLIDE_BIDS_SQL = f"""
SELECT supplier_id, last_bid_id, bid_count, price_sum FROM (
  SELECT sup AS supplier_id, bid_id AS last_bid_id, rn,
         count(*) OVER (PARTITION BY sup ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS bid_count,
         sum(price) OVER (PARTITION BY sup ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS price_sum
  FROM {_POS}) WHERE rn % 5 = 0
"""

COUNT_EARLY_FIRE_SQL = f"""
WITH p AS (SELECT sup, (rn - 1) // 50 + 1 AS block, (rn - 1) % 50 + 1 AS pos, price FROM {_POS}),
f AS (SELECT * FROM (VALUES (20), (40), (50)) v(k))
SELECT sup AS supplier_id, block, k::INT AS fired_at, k = 50 AS is_final, k::BIGINT AS bid_count,
       sum(price) FILTER (WHERE pos <= k) AS price_sum
FROM p, f GROUP BY sup, block, k HAVING max(pos) >= k
"""

WINDOW_EARLY_FIRE_SQL = f"""
WITH b AS (SELECT sup, price, us, us // 5000000 * 5000000 AS w FROM {_B}),
t AS (SELECT DISTINCT sup, w, w + k * 1000000 AS f FROM b, range(1, 6) r(k) WHERE w + k * 1000000 > us)
SELECT t.sup AS supplier_id, make_timestamp(t.w) AS window_start, make_timestamp(t.w + 5000000) AS window_end,
       make_timestamp(t.f) AS fire_time, t.f = t.w + 5000000 AS is_final, count(*) AS bid_count,
       sum(b.price) AS price_sum
FROM t JOIN b ON b.sup = t.sup AND b.w = t.w AND b.us < t.f GROUP BY t.sup, t.w, t.f
"""

GLOBAL_PERIODIC_TOTAL_SQL = f"""
WITH t AS (SELECT DISTINCT sup, (us // 10000000 + 1) * 10000000 AS tick FROM {_B})
SELECT t.sup AS supplier_id, make_timestamp(t.tick) AS tick_time, count(*) AS total_count,
       sum(b.price) AS total_price
FROM t JOIN {_B} b ON b.sup = t.sup AND b.us < t.tick GROUP BY t.sup, t.tick
"""

LAST_N_SNAPSHOT_SQL = f"""
WITH t AS (SELECT DISTINCT sup, (us // 5000000 + 1) * 5000000 AS tick FROM {_B}),
j AS (SELECT t.sup, t.tick, b.price,
             row_number() OVER (PARTITION BY t.sup, t.tick ORDER BY b.bidtime DESC, b.bid_id DESC) AS k
      FROM t JOIN {_B} b ON b.sup = t.sup AND b.us < t.tick)
SELECT sup AS supplier_id, make_timestamp(tick) AS tick_time, count(*) AS bid_count, sum(price) AS price_sum,
       max(price) AS max_price FROM j WHERE k <= 20 GROUP BY sup, tick
"""

SUM_AND_FLUSH_SQL = f"""
SELECT itm AS item, (rn - 1) // 50 + 1 AS flush, arg_max(bid_id, rn) AS flush_bid_id, sum(price) AS price_sum
FROM (SELECT *, row_number() OVER (PARTITION BY itm ORDER BY bidtime, bid_id) AS rn FROM {_B})
GROUP BY 1, 2 HAVING count(*) = 50
"""

FN_DATE_ARITHMETIC_SQL = """
SELECT bid_id, CAST(bidtime AS DATE) AS bid_date, CAST(bidtime AS DATE) + 7 AS week_later,
       CAST(bidtime AS DATE) - 1 AS day_before, (CAST(bidtime AS DATE) - DATE '2026-03-01')::INT AS days_since
FROM bids
"""

FN_CAST_MATH_SQL = """
SELECT bid_id, CAST(trunc(price) AS INT) AS price_int,
       CASE WHEN price > 100 THEN 'high' WHEN price <= 100 THEN 'low' END AS band,
       CAST(price * 2 AS DECIMAL(12, 2)) AS doubled, CAST(trunc(bid_id / 1000000) AS BIGINT) AS id_bucket
FROM bids
"""
