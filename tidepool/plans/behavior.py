"""Jobs over the behavior log: hot items, top users, distinct users and histograms.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import Aggregate, aggregate
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import Agg, hop_agg, hop_distinct, hop_distinct_of_sketches, hop_histogram, slice_sketches
from tidepool.session import use_utc, work_path
from tidepool.functions.time import clean_label
from tidepool.sources.tables import behavior_events, read_table
from tidepool.streaming.jobs import file_stream, follow_table, run_to_sink

BEHAVIORS = ["pv", "cart", "fav", "buy"]


def ranked_item_views(views: DataFrame, size, slide, n: int, message_id: str | None = None) -> DataFrame:
    """Top ``n`` items by views per sliding window; ties go to the smaller item id.

    With ``message_id``, redelivered copies of a message count once: distinct
    ids are counted per pane, so only (pane, item, id) triples are shuffled.
    """
    count = Agg("view_count", "count") if message_id is None else Agg("view_count", "distinct", message_id)
    counts = hop_agg(views, "ts", size, slide, ["item_id"], [count])
    ranked = top_n(counts, ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "view_count")


def hot_items(spark: SparkSession, root: str, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top three most-viewed items in every hour-long window sliding by five minutes.

    A view is a behavior reading 'pv' in any case or padding; redelivered copies
    of a message count once and late rows still count.
    """
    use_utc(spark)
    views = behavior_events(spark, root, kinds=["pv"], dedupe=False).select("log_id", "item_id", "ts")
    return ranked_item_views(views, size, slide, n, "log_id")


def top_users_per_behavior(spark: SparkSession, root: str, size="60 seconds", slide="15 seconds",
                           n: int = 3) -> DataFrame:
    """The three most active users per behavior in every minute window sliding by 15 s."""
    use_utc(spark)
    ev = behavior_events(spark, root, kinds=BEHAVIORS, need_user=True, dedupe=False).select(
        "log_id", "user_id", F.col("kind").alias("behavior"), "ts")
    counts = hop_agg(ev, "ts", size, slide, ["behavior"], [Agg("event_count", "distinct", "log_id")], many="user_id")
    ranked = top_n(counts, ["window_end", "behavior"], [F.desc("event_count"), F.asc("user_id")], n)
    return ranked.select("window_start", "window_end", "behavior", F.col("rank").cast("int"), "user_id", "event_count")


def behavior_histogram_per_window(spark: SparkSession, root: str, size="60 seconds", slide="15 seconds") -> DataFrame:
    """Per sliding minute window and behavior, a mergeable map of user id to event count."""
    use_utc(spark)
    ev = behavior_events(spark, root, kinds=BEHAVIORS, need_user=True, dedupe=False).select(
        "log_id", "user_id", F.col("kind").alias("behavior"), "ts")
    return hop_histogram(ev, "ts", size, slide, ["behavior"], "user_id", "user_counts", "log_id")


def distinct_users_per_window(spark: SparkSession, root: str, size="60 seconds", slide="20 seconds") -> DataFrame:
    """Exact distinct active users per 60 s window sliding by 20 s (never per user)."""
    use_utc(spark)
    ev = behavior_events(spark, root, need_user=True, dedupe=False).select("user_id", "ts")
    return hop_distinct(ev, "ts", size, slide, [], "user_id", "distinct_users")


def distinct_users_approx(spark: SparkSession, root: str, size="60 seconds", slide="20 seconds", base: str | None = None) -> DataFrame:
    """Estimated distinct users per window (1.6 % standard error), merged from the stored sketches of its time slices.

    New files of the log add sketches to ``<base>/sketches``; events are never read again, nor users shuffled.
    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    use_utc(spark)
    base = base or work_path(spark, "user_sketches")

    def add(batch: DataFrame, batch_id: int) -> None:
        ev = batch.where("user_id is not null and ts_ms is not null").select("user_id", F.timestamp_millis("ts_ms").alias("ts"))
        slice_sketches(ev, "ts", size, slide, [], "user_id").write.mode("overwrite").parquet(f"{base}/sketches/batch={batch_id}")

    follow_table(spark, root, "behavior_log.parquet", f"{base}/checkpoint", add)
    return hop_distinct_of_sketches(spark.read.parquet(f"{base}/sketches"), size, slide, [], "users_estimate")


# Expected result of hot_items over the same tables, in DuckDB SQL.
HOT_ITEMS_SQL = r"""
WITH v AS (
  SELECT DISTINCT log_id, item_id, ts_ms FROM behavior_log
  WHERE lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'pv' AND ts_ms IS NOT NULL),
w AS (SELECT item_id, (ts_ms // 300000 - k) * 300000 AS ws FROM v, range(0, 12) t(k)),
c AS (SELECT ws, item_id, count(*) AS view_count FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       rk::INT AS rank, item_id, view_count
FROM r WHERE rk <= 3
"""


# ---------------------------------------------------------------- joins of carts, buys and views

def _carts_buys(spark, root, need_time: bool):
    ev = behavior_events(spark, root, kinds=["cart", "buy"], need_time=need_time)
    cols = ["log_id", "user_id", "item_id", "ts_ms"]
    return ev.where(F.col("kind") == "cart").select(*cols), ev.where(F.col("kind") == "buy").select(*cols)


def cart_buy_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a user's cart and purchase events, in either order and with no time limit."""
    c, b = _carts_buys(spark, root, need_time=False)
    out = c.alias("c").join(b.alias("b"), F.col("c.user_id") == F.col("b.user_id"))
    return out.select(F.col("c.user_id").alias("user_id"), F.col("c.log_id").alias("cart_log_id"),
                      F.col("b.log_id").alias("buy_log_id"), F.col("c.ts_ms").alias("cart_ts_ms"),
                      F.col("b.ts_ms").alias("buy_ts_ms"), F.col("c.item_id").alias("cart_item_id"),
                      F.col("b.item_id").alias("buy_item_id"))


def _windowed(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("_ws", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms)))


def _bounds(ws: str, size_ms: int):
    return [F.timestamp_millis(F.col(ws)).alias("window_start"),
            F.timestamp_millis(F.col(ws) + F.lit(size_ms)).alias("window_end")]


def cart_buy_window_join(spark: SparkSession, root: str, size_ms: int = 300_000) -> DataFrame:
    """Pairs of a user's cart and purchase in the same five-minute tumbling window."""
    use_utc(spark)
    c, b = _carts_buys(spark, root, need_time=True)
    c, b = _windowed(c, size_ms).alias("c"), _windowed(b, size_ms).alias("b")
    out = c.join(b, (F.col("c.user_id") == F.col("b.user_id")) & (F.col("c._ws") == F.col("b._ws")))
    return out.select(*_bounds("c._ws", size_ms), F.col("c.user_id").alias("user_id"),
                      F.col("c.log_id").alias("cart_log_id"), F.col("b.log_id").alias("buy_log_id"))


def cart_buy_window_full(spark: SparkSession, root: str, size_ms: int = 300_000) -> DataFrame:
    """The window join of carts and purchases, keeping unmatched rows of both sides."""
    use_utc(spark)
    c, b = _carts_buys(spark, root, need_time=True)
    c, b = _windowed(c, size_ms).alias("c"), _windowed(b, size_ms).alias("b")
    out = c.join(b, (F.col("c.user_id") == F.col("b.user_id")) & (F.col("c._ws") == F.col("b._ws")), "full")
    ws = F.coalesce("c._ws", "b._ws")
    return out.select(
        F.timestamp_millis(ws).alias("window_start"), F.timestamp_millis(ws + F.lit(size_ms)).alias("window_end"),
        F.col("c.user_id").alias("cart_user_id"), F.col("c.log_id").alias("cart_log_id"),
        F.col("b.user_id").alias("buy_user_id"), F.col("b.log_id").alias("buy_log_id"))


def carts_with_buy_in_window(spark: SparkSession, root: str, size_ms: int = 300_000) -> DataFrame:
    """Cart events whose user also bought in the same five-minute window (semi join)."""
    use_utc(spark)
    c, b = _carts_buys(spark, root, need_time=True)
    c, b = _windowed(c, size_ms).alias("c"), _windowed(b, size_ms).alias("b")
    out = c.join(b, (F.col("c.user_id") == F.col("b.user_id")) & (F.col("c._ws") == F.col("b._ws")), "left_semi")
    return out.select(*_bounds("_ws", size_ms), "user_id", F.col("log_id").alias("cart_log_id"), "item_id")


def abandoned_carts_in_window(spark: SparkSession, root: str, null_aware: bool = False,
                              size_ms: int = 300_000) -> DataFrame:
    """Carts with no purchase by the same user in the same window (NOT EXISTS, or NOT IN when null-aware).

    The null-aware form needs, per window, whether it holds any purchase and any
    purchase without a user: a one-row-per-window aggregate joined back.
    """
    use_utc(spark)
    c, b = _carts_buys(spark, root, need_time=True)
    c, b = _windowed(c, size_ms), _windowed(b, size_ms)
    kept = c.alias("c").join(b.alias("b"), (F.col("c.user_id") == F.col("b.user_id")) & (F.col("c._ws") == F.col("b._ws")),
                             "left_anti")
    if null_aware:
        stats = b.groupBy("_ws").agg(F.count(F.lit(1)).alias("_buys"),
                                     F.count(F.when(F.col("user_id").isNull(), 1)).alias("_null_buys"))
        kept = kept.join(stats, "_ws", "left").where(
            F.coalesce(F.col("_null_buys"), F.lit(0)) == 0).where(
            F.col("user_id").isNotNull() | (F.coalesce(F.col("_buys"), F.lit(0)) == 0))
    return kept.select(*_bounds("_ws", size_ms), "user_id", F.col("log_id").alias("cart_log_id"), "item_id")


def views_before_purchase(spark: SparkSession, root: str, before_ms: int = 600_000, after_ms: int = 300_000) -> DataFrame:
    """For each purchase, the user's views from ten minutes before to five minutes after it."""
    from tidepool.operators.joins import band_join
    ev = behavior_events(spark, root, kinds=["pv", "buy"], need_user=True)
    buys = ev.where(F.col("kind") == "buy").select("user_id", F.col("log_id").alias("buy_log_id"),
                                                   F.col("ts_ms").alias("buy_ts_ms"), (F.col("ts_ms") * 1000).alias("_bu"))
    views = ev.where(F.col("kind") == "pv").select(F.col("user_id").alias("v_user"), F.col("log_id").alias("view_log_id"),
                                                   F.col("ts_ms").alias("view_ts_ms"), F.col("item_id").alias("view_item_id"),
                                                   (F.col("ts_ms") * 1000).alias("_vu")).withColumn("user_id", F.col("v_user"))
    out = band_join(buys, views, ["user_id"], "_bu", "_vu", -before_ms / 1000, after_ms / 1000)
    return out.select(buys.user_id, "buy_log_id", "buy_ts_ms", "view_log_id", "view_ts_ms", "view_item_id")


def views_before_purchase_stream(spark: SparkSession, root: str, base: str | None = None, before: str = "10 minutes",
                                 after: str = "5 minutes", delay: str = "1 day") -> DataFrame:
    """The pairs of ``views_before_purchase`` from two streams that are joined as they come in.

    Each side waits for the other in the join's state until the watermark, ``delay`` behind the newest
    event, rules out a partner.  Redelivered copies within ``delay`` are dropped.
    A later call with the same folder ``base`` resumes: it reads new files only.
    """
    def logic(log: DataFrame) -> DataFrame:
        ev = (log.where("user_id is not null and ts_ms is not null").withColumn("ts", F.timestamp_millis("ts_ms"))
              .withWatermark("ts", delay).dropDuplicatesWithinWatermark(["log_id"]))
        buys = ev.where("kind = 'buy'").select("user_id", F.col("log_id").alias("buy_log_id"), F.col("ts_ms").alias("buy_ts_ms"), F.col("ts").alias("buy_ts"))
        views = ev.where("kind = 'pv'").select(F.col("user_id").alias("viewer"), F.col("log_id").alias("view_log_id"), F.col("ts_ms").alias("view_ts_ms"),
                                               F.col("item_id").alias("view_item_id"), F.col("ts").alias("view_ts"))
        near = F.expr(f"viewer = user_id AND view_ts >= buy_ts - INTERVAL {before} AND view_ts <= buy_ts + INTERVAL {after}")
        return buys.join(views, near).select("user_id", "buy_log_id", "buy_ts_ms", "view_log_id", "view_ts_ms", "view_item_id")

    def log() -> DataFrame:
        rows = file_stream(spark, root, "behavior_log.parquet").withColumn("kind", clean_label("behavior"))
        return rows.where("kind in ('buy', 'pv')").select("log_id", "user_id", "item_id", "kind", "ts_ms")

    use_utc(spark)
    return run_to_sink(log, logic, "ts_ms", base or work_path(spark, "views_before_purchase"), close=False)[0]


# ---------------------------------------------------------------- profiles and first / latest rows

def _profiles(spark, root) -> DataFrame:
    return read_table(spark, root, "user_profiles")


def enrich_behavior_with_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each message with its user's name, age and sex, or the defaults '1', 1, 1 without a profile."""
    ev = behavior_events(spark, root, need_time=False).select("log_id", "user_id", "behavior", "ts_ms")
    p = _profiles(spark, root).select(F.col("user_id").alias("p_user"), "name", "age", "sex", F.lit(True).alias("_hit"))
    # Messages without a user never match; they bypass the join instead of all
    # hashing to one shuffle partition.
    no_user = ev.where(F.col("user_id").isNull()).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in p.dtypes])
    out = ev.where(F.col("user_id").isNotNull()).join(p, ev.user_id == p.p_user, "left").unionByName(no_user)
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select("log_id", "user_id", "behavior", "ts_ms",
                      F.when(hit, F.col("name")).otherwise(F.lit("1")).alias("name"),
                      F.when(hit, F.col("age")).otherwise(F.lit(1)).alias("age"),
                      F.when(hit, F.col("sex")).otherwise(F.lit(1)).alias("sex"), hit.alias("matched"))


def first_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first purchase (smallest time, then log id), all columns copied."""
    ev = behavior_events(spark, root, kinds=["buy"], need_user=True, dedupe=False)
    first = F.min_by(F.struct("log_id", "item_id", "category_id", "ts_ms"), F.struct("ts_ms", "log_id")).alias("_f")
    return ev.groupBy("user_id").agg(first).select("user_id", "_f.log_id", "_f.item_id", "_f.category_id", "_f.ts_ms")


# ---------------------------------------------------------------- per-row projections and routing

def project_behavior(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned, typed row per raw message: label cleaned (empty to null), event time and second."""
    use_utc(spark)
    k = clean_label("behavior")
    t = F.timestamp_millis("ts_ms")
    return read_table(spark, root, "behavior_log").select(
        "log_id", "user_id", "item_id", "category_id", F.when(k != "", k).alias("behavior"),
        t.alias("event_time"), F.date_trunc("second", t).alias("event_second"))


def routed(spark: SparkSession, root: str) -> DataFrame:
    """Every raw message with ``route``: 'main' for well-formed events, else 'side'."""
    ok = clean_label("behavior").isin(BEHAVIORS) & F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull()
    return read_table(spark, root, "behavior_log").withColumn(
        "route", F.when(F.coalesce(ok, F.lit(False)), "main").otherwise("side"))


def split_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each message written to the main folder or the side folder for malformed events, in one pass, and read back."""
    rows = routed(spark, root).select("log_id", "user_id", "item_id", "behavior", "ts_ms", "route")
    path = work_path(spark, "routes")
    rows.write.partitionBy("route").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def rebalance_by_key(spark: SparkSession, root: str, mode: str = "key", n: int = 8) -> DataFrame:
    """Messages redistributed over ``n`` tasks, tagged with the receiving task."""
    from tidepool.operators.transforms import redistribute
    df = read_table(spark, root, "behavior_log").select("log_id", "user_id", "item_id", "category_id", "behavior", "ts_ms")
    return redistribute(df, mode, n, "item_id")


class RowCounts(Aggregate):
    """Numbers of rows and of rows with a value; partial counts are added."""

    fields = "row_count long, nonnull_count long"

    def start(self):
        return 0, 0

    def add(self, state, rows):
        return state[0] + len(rows), state[1] + int(rows.iloc[:, 0].notna().sum())

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def result(self, state):
        return state


def udaf_count(spark: SparkSession, root: str, own: Aggregate | None = None) -> DataFrame:
    """Per raw behavior value, a user's mergeable aggregate of the category ids: the counts of all rows and of rows with one, unless another is given."""
    return aggregate(read_table(spark, root, "behavior_log"), ["behavior"], ["category_id"], own or RowCounts())


def fn_date_convert(spark: SparkSession, root: str) -> DataFrame:
    """Epoch milliseconds to text, timestamp, date, epoch seconds and a day key (UTC)."""
    use_utc(spark)
    text = F.from_unixtime(F.floor(F.col("ts_ms") / 1000), "yyyy-MM-dd HH:mm:ss")
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    df = read_table(spark, root, "behavior_log").where(F.col("ts_ms").isNotNull())
    return df.select("log_id", text.alias("event_text"), ts.alias("event_ts"), F.to_date(ts).alias("event_day"),
                     F.unix_timestamp(ts).alias("epoch_s"), F.date_format(ts, "yyyyMMdd").alias("day_key"))


_EV = r"""(SELECT DISTINCT log_id, msg_partition, user_id, item_id, category_id, behavior, ts_ms,
          lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) AS kind FROM behavior_log)"""
_CB = f"(SELECT *, ts_ms // 300000 * 300000 AS ws FROM {_EV} WHERE ts_ms IS NOT NULL)"

TOP_USERS_PER_BEHAVIOR_SQL = f"""
WITH w AS (SELECT kind, user_id, (ts_ms // 15000 - k) * 15000 AS ws FROM {_EV}, range(0, 4) t(k)
           WHERE kind IN ('pv', 'cart', 'fav', 'buy') AND user_id IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT ws, kind, user_id, count(*) AS n FROM w GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end, kind AS behavior,
       rk::INT AS rank, user_id, n AS event_count
FROM (SELECT *, row_number() OVER (PARTITION BY ws, kind ORDER BY n DESC, user_id) AS rk FROM c) WHERE rk <= 3
"""

BEHAVIOR_HISTOGRAM_PER_WINDOW_SQL = f"""
WITH w AS (SELECT kind, user_id, (ts_ms // 15000 - k) * 15000 AS ws FROM {_EV}, range(0, 4) t(k)
           WHERE kind IN ('pv', 'cart', 'fav', 'buy') AND user_id IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT ws, kind, user_id, count(*) AS n FROM w GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end, kind AS behavior,
       map_from_entries(list((user_id, n))) AS user_counts FROM c GROUP BY ws, kind
"""

DISTINCT_USERS_PER_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(DISTINCT user_id) AS distinct_users
FROM (SELECT user_id, (ts_ms // 20000 - k) * 20000 AS ws FROM behavior_log, range(0, 3) t(k)
      WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL) GROUP BY ws
"""

CART_BUY_PAIRS_SQL = f"""
SELECT c.user_id, c.log_id AS cart_log_id, b.log_id AS buy_log_id, c.ts_ms AS cart_ts_ms, b.ts_ms AS buy_ts_ms,
       c.item_id AS cart_item_id, b.item_id AS buy_item_id
FROM {_EV} c JOIN {_EV} b ON c.user_id = b.user_id WHERE c.kind = 'cart' AND b.kind = 'buy'
"""

CART_BUY_WINDOW_JOIN_SQL = f"""
SELECT make_timestamp(c.ws * 1000) AS window_start, make_timestamp((c.ws + 300000) * 1000) AS window_end, c.user_id,
       c.log_id AS cart_log_id, b.log_id AS buy_log_id
FROM (SELECT * FROM {_CB} WHERE kind = 'cart') c JOIN (SELECT * FROM {_CB} WHERE kind = 'buy') b
  ON c.user_id = b.user_id AND c.ws = b.ws
"""

CART_BUY_WINDOW_FULL_SQL = f"""
SELECT make_timestamp(coalesce(c.ws, b.ws) * 1000) AS window_start, make_timestamp((coalesce(c.ws, b.ws) + 300000) * 1000) AS window_end,
       c.user_id AS cart_user_id, c.log_id AS cart_log_id, b.user_id AS buy_user_id, b.log_id AS buy_log_id
FROM (SELECT * FROM {_CB} WHERE kind = 'cart') c FULL JOIN (SELECT * FROM {_CB} WHERE kind = 'buy') b
  ON c.user_id = b.user_id AND c.ws = b.ws
"""

CARTS_WITH_BUY_IN_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end, user_id,
       log_id AS cart_log_id, item_id
FROM {_CB} c WHERE kind = 'cart' AND EXISTS (SELECT 1 FROM {_CB} b WHERE b.kind = 'buy' AND b.user_id = c.user_id AND b.ws = c.ws)
"""

ABANDONED_CARTS_IN_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end, user_id,
       log_id AS cart_log_id, item_id
FROM {_CB} c WHERE kind = 'cart' AND NOT EXISTS (SELECT 1 FROM {_CB} b WHERE b.kind = 'buy' AND b.user_id = c.user_id AND b.ws = c.ws)
"""

VIEWS_BEFORE_PURCHASE_SQL = f"""
SELECT b.user_id, b.log_id AS buy_log_id, b.ts_ms AS buy_ts_ms, v.log_id AS view_log_id, v.ts_ms AS view_ts_ms,
       v.item_id AS view_item_id
FROM {_EV} b JOIN {_EV} v ON b.user_id = v.user_id AND v.ts_ms BETWEEN b.ts_ms - 600000 AND b.ts_ms + 300000
WHERE b.kind = 'buy' AND v.kind = 'pv'
"""

ENRICH_BEHAVIOR_WITH_PROFILE_SQL = f"""
SELECT e.log_id, e.user_id, e.behavior, e.ts_ms,
       CASE WHEN p.user_id IS NULL THEN '1' ELSE p.name END AS name, CASE WHEN p.user_id IS NULL THEN 1 ELSE p.age END AS age,
       CASE WHEN p.user_id IS NULL THEN 1 ELSE p.sex END AS sex, p.user_id IS NOT NULL AS matched
FROM {_EV} e LEFT JOIN user_profiles p ON p.user_id = e.user_id
"""

PROJECT_BEHAVIOR_SQL = r"""
SELECT log_id, user_id, item_id, category_id,
       nullif(lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')), '') AS behavior,
       make_timestamp(ts_ms * 1000) AS event_time, date_trunc('second', make_timestamp(ts_ms * 1000)) AS event_second
FROM behavior_log
"""

SPLIT_ROUTES_SQL = r"""
SELECT log_id, user_id, item_id, behavior, ts_ms,
       CASE WHEN coalesce(lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) IN ('pv', 'cart', 'fav', 'buy')
                 AND user_id IS NOT NULL AND ts_ms IS NOT NULL, false) THEN 'main' ELSE 'side' END AS route
FROM behavior_log
"""

UDAF_COUNT_SQL = """
SELECT behavior, count(*) AS row_count, count(category_id) AS nonnull_count FROM behavior_log GROUP BY behavior
"""

FN_DATE_CONVERT_SQL = """
SELECT log_id, strftime(make_timestamp((ts_ms // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_text,
       make_timestamp((ts_ms // 1000) * 1000000) AS event_ts, CAST(make_timestamp((ts_ms // 1000) * 1000000) AS DATE) AS event_day,
       ts_ms // 1000 AS epoch_s, strftime(make_timestamp((ts_ms // 1000) * 1000000), '%Y%m%d') AS day_key
FROM behavior_log WHERE ts_ms IS NOT NULL
"""
