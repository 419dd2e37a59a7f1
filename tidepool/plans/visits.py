"""Jobs over url visits and the broadcast control stream.

Control rules are a small, fixed-size stream: their validity ranges are
computed once and joined by key and time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import scalar
from tidepool.functions.time import from_millis, micros
from tidepool.operators import stateful
from tidepool.operators.keyed import KeyedProcessor, process_keyed as run_logic
from tidepool.operators.joins import FAR_FUTURE_US, as_of_join, gate_ranges, validity_ranges
from tidepool.operators.running import running
from tidepool.operators.windows import Agg, hop_agg, session_agg, tumble_agg
from tidepool.session import use_utc, work_path
from tidepool.sources.tables import read_table, visits
from tidepool.streaming.jobs import file_stream, run_to_sink

ORDER = ["ts_ms", "visit_id"]
DAY_US = 86_400_000_000
DEFAULT_COPIES = {"guest": 2, "devbot": 1}


def _rules(spark, root, kind: str) -> DataFrame:
    return (read_table(spark, root, "control_rules").where(F.col("rule_kind") == kind)
            .withColumn("set_at", F.col("set_at").cast("timestamp")))


def _visit_us() -> F.Column:
    return F.col("ts_ms") * 1000


def visits_with_user_score(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with the latest score rule set for its user at that time, or null."""
    use_utc(spark)
    ranges = (validity_ranges(_rules(spark, root, "user_score"), ["rule_key"], "set_at", "rule_id")
                   .select("rule_key", "rule_id", "score", "_from_us", "_to_us"))
    out = as_of_join(visits(spark, root), ranges, ["user_name"], ["rule_key"], _visit_us())
    return out.select("visit_id", "user_name", "url", "ts_ms", "rule_id", "score")


def visits_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each visit paired with every score rule in effect, marked when the rule is for its user.

    Visits meet the rules of their own day: a rule has a row for each day of visits that it holds on.
    """
    use_utc(spark)
    ranges = (validity_ranges(_rules(spark, root, "user_score"), ["rule_key"], "set_at", "rule_id")
                   .select("rule_key", "rule_id", "score", "_from_us", "_to_us"))
    day = F.floor(_visit_us() / DAY_US)
    seen = visits(spark, root).withColumn("_day", day)
    days = read_table(spark, root, "url_visits").agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    from_day, to_day = F.greatest(F.floor(F.col("_from_us") / DAY_US), "_first"), F.least(F.floor((F.col("_to_us") - 1) / DAY_US), "_last")
    daily = (ranges.join(F.broadcast(days)).where(from_day <= to_day)  # one row
             .select("*", F.explode(F.sequence(from_day, to_day)).alias("_rule_day")))
    out = as_of_join(seen, daily, ["_day"], ["_rule_day"], _visit_us(), "inner")
    return out.select("visit_id", "user_name", "rule_key", "rule_id", "score",
                      (F.col("rule_key") == F.col("user_name")).alias("matches"))


def visits_dynamic_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Visits whose url equals the latest url sent on the control stream ('' before any)."""
    use_utc(spark)
    rules = _rules(spark, root, "url_filter").withColumn("_all", F.lit(0))
    ranges = validity_ranges(rules, ["_all"], "set_at", "rule_id").select(
        F.col("url").alias("r_url"), F.col("rule_id").alias("filter_rule_id"), "_from_us", "_to_us")
    first = rules.agg(F.min(F.unix_micros("set_at")).alias("_to_us")).select(
        F.lit("").alias("r_url"), F.lit(None).cast("long").alias("filter_rule_id"),
        F.lit(-FAR_FUTURE_US).alias("_from_us"), F.coalesce("_to_us", F.lit(FAR_FUTURE_US)).alias("_to_us"))
    ranges = ranges.unionByName(first)
    out = as_of_join(visits(spark, root), ranges, ["url"], ["r_url"], _visit_us(), "inner")
    return out.select("visit_id", "user_name", "url", "ts_ms", "filter_rule_id")


def visits_timed_gate(spark: SparkSession, root: str) -> DataFrame:
    """Visits that pass while a switch has opened their user's gate; every timer closes it."""
    use_utc(spark)
    spans = gate_ranges(_rules(spark, root, "gate"), "rule_key", "set_at", "duration_s", "rule_id")
    out = as_of_join(visits(spark, root), spans, ["user_name"], ["rule_key"], _visit_us(), "inner")
    return out.select("visit_id", "user_name", "url", "ts_ms", F.col("rule_id").alias("gate_rule_id"))


def visit_sessions(spark: SparkSession, root: str, gap="5 seconds") -> DataFrame:
    """Per user, sessions of visits that close after a gap of silence."""
    use_utc(spark)
    v = visits(spark, root).withColumn("ts", from_millis("ts_ms"))
    out = session_agg(v, "user_name", "ts", gap, [F.count(F.lit(1)).alias("visit_count")])
    return out.select("user_name", "session_start", "session_end", "visit_count")


def ingest_time_counts(spark: SparkSession, root: str, size="10 seconds", slide="5 seconds") -> DataFrame:
    """Tumbling and sliding visit counts per user on processing (ingest) time."""
    use_utc(spark)
    v = read_table(spark, root, "url_visits").withColumn("ingest_time", F.current_timestamp())
    t = tumble_agg(v, "ingest_time", size, ["user_name"], [F.count(F.lit(1)).alias("visit_count")])
    h = hop_agg(v, "ingest_time", size, slide, ["user_name"], [Agg("visit_count", "count")])
    return (t.select(F.lit("tumble").alias("kind"), "*").unionByName(h.select(F.lit("slide").alias("kind"), "*")))


def flat_map_repeat(spark: SparkSession, root: str, copies: dict | None = None) -> DataFrame:
    """Each visit emitted as many times as its user's count in ``copies``; others dropped."""
    copies = DEFAULT_COPIES if copies is None else copies
    table = F.create_map(*[x for k, n in copies.items() for x in (F.lit(k), F.lit(int(n)))])
    n = table[F.col("user_name")]
    v = read_table(spark, root, "url_visits").where(n >= 1)
    out = v.select("visit_id", "user_name", "url", "ts_ms", F.explode(F.sequence(F.lit(1), n)).alias("copy"))
    return out.withColumn("copy", F.col("copy").cast("int"))


def running_reduce_visits(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a fold over visits emitting every step: count so far and the latest url and time."""
    v = visits(spark, root).withColumn("_day", F.floor(F.col("ts_ms") / 86_400_000))
    out = running(v, ["user_name"], ORDER, [("visit_count", "count", F.lit(1))], chunk="_day")
    return out.select("user_name", "visit_id", "visit_count", F.col("url").alias("last_url"),
                      F.col("ts_ms").alias("last_ts_ms"))


def periodic_count_ttl(spark: SparkSession, root: str, delay="5 seconds", ttl="10 seconds") -> DataFrame:
    """Per user, the visit count reported 5 s after the arming visit; forgotten after 10 s idle."""
    d, t = micros(delay) // 1000, micros(ttl) // 1000
    return stateful.count_with_ttl(visits(spark, root), "user_name", "ts_ms", ORDER, d, t)


def periodic_url_breakdown(spark: SparkSession, root: str, delay="10 seconds") -> DataFrame:
    """Per user, cumulative views per url reported 10 s after the arming visit; never reset."""
    v = visits(spark, root).where(F.col("url").isNotNull())
    return stateful.map_counts_at_timers(v, "user_name", "url", "ts_ms", ORDER, micros(delay) // 1000)


def fn_search(spark: SparkSession, root: str) -> DataFrame:
    """Positions in visit urls: first '?', second '=', and the last '/' searching backward."""
    u = F.col("url")
    return read_table(spark, root, "url_visits").select(
        "visit_id", F.instr(u, "?").cast("int").alias("q_pos"), scalar.instr_from(u, "=", 1, 2).alias("second_eq"),
        scalar.instr_from(u, "/", -1, 1).alias("last_slash"))


def fn_regexp_extract(spark: SparkSession, root: str) -> DataFrame:
    """Product id and search term extracted from visit urls by capture group ('' when absent)."""
    return read_table(spark, root, "url_visits").select(
        "visit_id", F.regexp_extract("url", r"id=([0-9]+)", 1).alias("product"),
        F.regexp_extract("url", r"q=([^&]*)", 1).alias("query"))


def fn_str_to_map(spark: SparkSession, root: str) -> DataFrame:
    """Query strings of visit urls parsed into maps, and the 'page' parameter."""
    params = scalar.str_to_map_last(scalar.query_string(F.col("url")))
    return read_table(spark, root, "url_visits").select("visit_id", params.alias("params")).select(
        "visit_id", "params", F.col("params")["page"].alias("page"))


def map_partitions_setup(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased urls tagged with the handling task; per-task setup and guaranteed teardown."""
    from tidepool.functions.udfs import map_partitions

    def upper(pdf: pd.DataFrame, _resource: object) -> pd.DataFrame:
        return pd.DataFrame({"visit_id": pdf["visit_id"], "url_upper": pdf["url"].str.upper()})

    v = read_table(spark, root, "url_visits").select("visit_id", "url")
    return map_partitions(v, upper, "visit_id long, url_upper string")


# Expected results over the same tables, in DuckDB SQL.
_V = "(SELECT DISTINCT * FROM url_visits)"
_RULES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_key, set_at ORDER BY rule_id DESC) AS k
             FROM control_rules WHERE rule_kind = '{kind}') WHERE k = 1)"""

VISITS_WITH_USER_SCORE_SQL = f"""
SELECT visit_id, user_name, url, ts_ms, rule_id, score FROM (
  SELECT v.*, r.rule_id, r.score, row_number() OVER (PARTITION BY v.visit_id ORDER BY r.set_at DESC NULLS LAST) AS k
  FROM {_V} v LEFT JOIN {_RULES.format(kind='user_score')} r
    ON r.rule_key = v.user_name AND r.set_at <= make_timestamp(v.ts_ms * 1000)) WHERE k = 1
"""

VISITS_RULE_MATCHES_SQL = f"""
SELECT visit_id, user_name, rule_key, rule_id, score, rule_key = user_name AS matches FROM (
  SELECT v.*, r.rule_key, r.rule_id, r.score,
         row_number() OVER (PARTITION BY v.visit_id, r.rule_key ORDER BY r.set_at DESC) AS k
  FROM {_V} v JOIN {_RULES.format(kind='user_score')} r ON r.set_at <= make_timestamp(v.ts_ms * 1000)) WHERE k = 1
"""

VISITS_DYNAMIC_URL_FILTER_SQL = f"""
SELECT visit_id, user_name, url, ts_ms, rule_id AS filter_rule_id FROM (
  SELECT v.*, r.rule_id, coalesce(r.url, '') AS cur,
         row_number() OVER (PARTITION BY v.visit_id ORDER BY r.set_at DESC NULLS LAST, r.rule_id DESC) AS k
  FROM {_V} v LEFT JOIN (SELECT * FROM control_rules WHERE rule_kind = 'url_filter') r
    ON r.set_at <= make_timestamp(v.ts_ms * 1000)) WHERE k = 1 AND url = cur
"""

VISITS_TIMED_GATE_SQL = f"""
WITH g AS (SELECT rule_key, rule_id, epoch_us(set_at) AS a, epoch_us(set_at) + duration_s * 1000000 AS t
           FROM control_rules WHERE rule_kind = 'gate'),
s AS (SELECT * FROM (SELECT v.*, g.rule_id, g.a,
             row_number() OVER (PARTITION BY v.visit_id ORDER BY g.a DESC, g.rule_id DESC) AS k
      FROM {_V} v JOIN g ON g.rule_key = v.user_name AND g.a <= v.ts_ms * 1000) WHERE k = 1)
SELECT visit_id, user_name, url, ts_ms, rule_id AS gate_rule_id FROM s
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.rule_key = s.user_name AND g.t > s.a AND g.t <= s.ts_ms * 1000)
"""

VISIT_SESSIONS_SQL = f"""
SELECT user_name, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end,
       count(*) AS visit_count
FROM (SELECT *, sum(nw) OVER (PARTITION BY user_name ORDER BY ts_ms, visit_id) AS sid FROM (
      SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, visit_id) <= 5000 THEN 0 ELSE 1 END AS nw
      FROM {_V})) GROUP BY user_name, sid
"""

FLAT_MAP_REPEAT_SQL = """
SELECT visit_id, user_name, url, ts_ms, c::INT AS copy FROM url_visits,
  range(1, 3) t(c) WHERE (user_name = 'guest' AND c <= 2) OR (user_name = 'devbot' AND c <= 1)
"""

RUNNING_REDUCE_VISITS_SQL = f"""
SELECT user_name, visit_id, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, visit_id) AS visit_count,
       url AS last_url, ts_ms AS last_ts_ms FROM {_V}
"""

FN_SEARCH_SQL = """
SELECT visit_id, instr(url, '?') AS q_pos,
       CASE WHEN url IS NULL THEN NULL
            WHEN len(string_split(url, '=')) >= 3 THEN len(string_split(url, '=')[1]) + 1 + len(string_split(url, '=')[2]) + 1
            ELSE 0 END AS second_eq,
       CASE WHEN url IS NULL THEN NULL WHEN instr(url, '/') = 0 THEN 0 ELSE len(url) - instr(reverse(url), '/') + 1 END AS last_slash
FROM url_visits
"""

FN_REGEXP_EXTRACT_SQL = """
SELECT visit_id, regexp_extract(url, 'id=([0-9]+)', 1) AS product, regexp_extract(url, 'q=([^&]*)', 1) AS query
FROM url_visits
"""


class Gate(KeyedProcessor):
    """A switch opens the user's gate and arms a timer that closes it (a switch without a duration
    arms none); visits pass while it is open."""

    fields = "open long"

    def process(self, ctx, row):
        if row["visit_id"] is None:
            ctx.state["open"] = row["rule_id"]
            if row["duration_s"] is not None:
                ctx.register_timer(row["ts_ms"] + row["duration_s"] * 1000)
        elif ctx.state["open"] is not None:
            ctx.emit(row["visit_id"], ctx.key, row["url"], row["ts_ms"], ctx.state["open"])

    def on_timer(self, ctx, t):
        ctx.state["open"] = None


def process_keyed(spark: SparkSession, root: str, base: str | None = None, delay: str = "1 day") -> DataFrame:
    """User logic with keyed state and timers over two keyed streams: visits pass the gate that switches open.

    Gives the rows of ``visits_timed_gate``.  A later call with the same folder ``base`` goes on
    with new visits and switches; without one, the log is taken as finished.
    """
    def both() -> DataFrame:
        gates = file_stream(spark, root, "control_rules.parquet").where("rule_kind = 'gate'")
        switches = gates.select(F.col("rule_key").alias("user_name"), F.unix_millis(F.col("set_at").cast("timestamp")).alias("ts_ms"), "rule_id", "duration_s")
        seen = file_stream(spark, root, "url_visits.parquet").select("user_name", "visit_id", "url", "ts_ms")
        return seen.unionByName(switches, allowMissingColumns=True)

    use_utc(spark)
    schema = "visit_id long, user_name string, url string, ts_ms long, gate_rule_id long"
    # Switches sort before visits of the same time: they have no visit id.
    logic = lambda rows: run_logic(rows, "user_name", "ts_ms", ["visit_id", "rule_id"], Gate(), schema, delay, distinct=True)
    return run_to_sink(both, logic, "ts_ms", base or work_path(spark, "gate"), close=base is None)[0]


class VisitCounts(KeyedProcessor):
    """Counts a user's visits, reports the count some time after the visit that armed a timer, and forgets it when idle."""

    fields = "n long, last long, report long"

    def __init__(self, delay_ms: int, ttl_ms: int):
        self.delay_ms, self.ttl_ms = delay_ms, ttl_ms

    def process(self, ctx, row):
        t = row["ts_ms"]
        if ctx.state["last"] is not None:
            ctx.delete_timer(ctx.state["last"] + self.ttl_ms)
        ctx.state.update(n=(ctx.state["n"] or 0) + 1, last=t)
        if ctx.state["report"] is None:
            ctx.state["report"] = t + self.delay_ms
            ctx.register_timer(t + self.delay_ms)
        ctx.register_timer(t + self.ttl_ms)

    def on_timer(self, ctx, t):
        if t == ctx.state["report"]:
            ctx.emit(ctx.key, t, ctx.state["n"])
            ctx.state["report"] = None
        if ctx.state["last"] is not None and t == ctx.state["last"] + self.ttl_ms:
            ctx.state.update(n=None, last=None)


def periodic_count_stream(spark: SparkSession, root: str, base: str | None = None, delay: str = "1 day") -> DataFrame:
    """The reports of ``periodic_count_ttl`` from a stream that keeps each user's count and timers between runs.

    A later call with the same folder ``base`` goes on with new visits; without one, the log is taken as finished.
    """
    seen = lambda: file_stream(spark, root, "url_visits.parquet").select("user_name", "visit_id", "ts_ms")
    schema = "user_name string, report_ms long, visit_count long"
    logic = lambda rows: run_logic(rows, "user_name", "ts_ms", ["visit_id"], VisitCounts(5_000, 10_000), schema, delay, distinct=True)
    return run_to_sink(seen, logic, "ts_ms", base or work_path(spark, "visit-counts"), close=base is None)[0]


def sessions_per_user_day(spark: SparkSession, root: str, gap="5 seconds") -> DataFrame:
    """Per user and UTC day of the session start: sessions, mean visits per session and the
    longest session in seconds (first visit to last visit)."""
    s = visit_sessions(spark, root, gap)
    length = F.unix_millis("session_end") - F.unix_millis("session_start") - F.lit(micros(gap) // 1000)
    return s.groupBy("user_name", F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"), F.avg("visit_count").alias("avg_visits"),
        (F.max(length) / 1000).alias("longest_s"))


SESSIONS_PER_USER_DAY_SQL = f"""
WITH s AS (
  SELECT user_name, min(ts_ms) AS st, max(ts_ms) AS en, count(*) AS n
  FROM (SELECT *, sum(nw) OVER (PARTITION BY user_name ORDER BY ts_ms, visit_id) AS sid FROM (
        SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, visit_id) <= 5000 THEN 0 ELSE 1 END AS nw
        FROM {_V})) GROUP BY user_name, sid)
SELECT user_name, CAST(make_timestamp(st * 1000) AS DATE) AS day, count(*) AS session_count, avg(n) AS avg_visits,
       max(en - st) / 1000 AS longest_s
FROM s GROUP BY 1, 2
"""
