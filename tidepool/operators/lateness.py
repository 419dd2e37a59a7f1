"""Watermark audits and late-data handling over a recorded log in arrival order.

The watermark at a row depends on the largest event time of all earlier rows:
a prefix maximum over the whole log.  ``prefix_max`` computes it as a
two-level scan so it never runs on one task: rows are cut into ranges of the
arrival column, each range is scanned on its own, the per-range maxima (one row
per range) are accumulated, and that carry is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import micros
from tidepool.operators.running import running

RANGE_WIDTH = 1 << 20


def prefix_max(df: DataFrame, arrival: str, values: dict, inclusive: bool,
               width: int = RANGE_WIDTH, partition: list | None = None) -> DataFrame:
    """Add, per name in ``values`` (name -> Column), the max over earlier rows in ``arrival`` order.

    ``inclusive`` includes the row itself.  ``partition`` optionally restarts the
    scan per key.  Null values are ignored; no earlier value gives null.
    """
    part = list(partition or [])
    rng = F.floor(F.col(arrival) / width)
    d = df.withColumn("_rng", rng)
    for name, c in values.items():
        d = d.withColumn(f"_v_{name}", c)
    hi = 0 if inclusive else -1
    w = Window.partitionBy(*part, "_rng").orderBy(arrival).rowsBetween(Window.unboundedPreceding, hi)
    local = d.select("*", *[F.max(f"_v_{n}").over(w).alias(f"_l_{n}") for n in values])
    # Totals come from the scanned rows, so the input is computed and shuffled once.
    totals = local.groupBy(*part, "_rng").agg(*[F.max(f"_v_{n}").alias(f"_t_{n}") for n in values])
    wc = Window.partitionBy(*part).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, "_rng", *[F.max(f"_t_{n}").over(wc).alias(f"_c_{n}") for n in values])
    out = local.join(carry, [*part, "_rng"], "left")
    for n in values:
        out = out.withColumn(n, F.greatest(F.col(f"_c_{n}"), F.col(f"_l_{n}")))
    drop = ["_rng"] + [f"_{p}_{n}" for n in values for p in ("v", "l", "c")]
    return out.drop(*drop)


def with_watermarks(df: DataFrame, arrival: str, ts_ms: str, delay) -> DataFrame:
    """Add ``max_ts_ms`` (through the row) and ``watermark_ms`` (in force when the row arrives).

    The watermark is the largest earlier event time minus ``delay`` minus 1 ms.
    """
    d_ms = micros(delay) // 1000
    out = prefix_max(df, arrival, {"_prev_max": F.col(ts_ms)}, inclusive=False)
    return (out.withColumn("max_ts_ms", F.greatest(F.col("_prev_max"), F.col(ts_ms)))
            .withColumn("watermark_ms", F.col("_prev_max") - F.lit(d_ms + 1)).drop("_prev_max"))


def late_flags(df: DataFrame, arrival: str, ts_ms: str, delay) -> DataFrame:
    """``is_late`` when the row's time is below the watermark at its arrival; ``lateness_ms``."""
    out = with_watermarks(df, arrival, ts_ms, delay)
    late = F.coalesce(F.col(ts_ms) < F.col("watermark_ms"), F.lit(False))
    return (out.withColumn("is_late", late)
            .withColumn("lateness_ms", F.when(late, F.col("watermark_ms") - F.col(ts_ms)).otherwise(F.lit(0)).cast("long")))


def punctuated(df: DataFrame, arrival: str, ts_ms: str, marker: Column) -> DataFrame:
    """Watermark that only marker rows advance, each to its own time minus 1 ms."""
    out = df.withColumn("is_marker", F.coalesce(marker, F.lit(False)))
    v = F.when(F.col("is_marker"), F.col(ts_ms) - 1)
    return prefix_max(out, arrival, {"watermark_ms": v}, inclusive=False)


def side_output(df: DataFrame, arrival: str, ts_ms: str, size, delay) -> DataFrame:
    """Tumbling counts of accepted rows plus one 'late' row per row whose window had closed.

    A row is diverted when the watermark at its arrival is at or past its
    window's end minus 1 ms.
    """
    s_ms = micros(size) // 1000
    out = with_watermarks(df, arrival, ts_ms, delay)
    out = out.withColumn("_ws", F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(s_ms)))
    late = F.coalesce(F.col("watermark_ms") >= F.col("_ws") + F.lit(s_ms - 1), F.lit(False))
    out = out.withColumn("_late", late)
    windows = (out.where(~F.col("_late")).groupBy("_ws").agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit("window").alias("kind"), "_ws", "row_count", F.lit(None).cast("long").alias(arrival)))
    lates = out.where("_late").select(F.lit("late").alias("kind"), "_ws", F.lit(None).cast("long").alias("row_count"),
                                      arrival)
    both = windows.unionByName(lates)
    return both.select("kind", F.timestamp_millis("_ws").alias("window_start"),
                       F.timestamp_millis(F.col("_ws") + F.lit(s_ms)).alias("window_end"), "row_count",
                       F.col(arrival).alias("log_id"))


#: Steps of event time that one task scans when windows look for the row that closes them.
STEP_RANGE = 10_000


def allowed_lateness(df: DataFrame, arrival: str, ts_ms: str, size, delay, grace) -> DataFrame:
    """Tumbling counts that fire on time, again for each late row within ``grace``, then divert.

    The on-time firing of a window is triggered by the first row whose own time
    reaches the window end plus the delay (that row lifts the watermark to the
    end minus 1 ms).  That first row per window is found from a table with one
    row per window-sized step of event time, accumulated backwards.
    """
    s_ms, d_ms, g_ms = micros(size) // 1000, micros(delay) // 1000, micros(grace) // 1000
    rows = with_watermarks(df, arrival, ts_ms, delay).withColumn(
        "_ws", F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(s_ms)))
    # g(j): the first arrival among rows that close every window ending at or before step j.
    steps = rows.groupBy(F.floor((F.col(ts_ms) - F.lit(d_ms)) / s_ms).alias("_j")).agg(F.min(arrival).alias("_first"))
    wins = rows.select("_ws").distinct().select("_ws", F.floor((F.col("_ws") + s_ms) / s_ms).alias("_j"),
                                                F.lit(None).cast("long").alias("_first"))
    # The trigger of a window ending at step J is the smallest g(j) over j >= J: a running
    # minimum over both small tables in descending step order (steps before windows on ties).
    # It is taken per range of steps, with one carried minimum per range.
    both = steps.select(F.lit(None).cast("long").alias("_ws"), "_j", "_first").unionByName(wins).select(
        "*", F.lit(0).alias("_all"), (-F.col("_j")).alias("_back"), F.floor(-F.col("_j") / STEP_RANGE).alias("_range"))
    least = running(both, ["_all"], ["_back", "_ws"], [("_trig", "min", F.col("_first"))], "_range")
    trig = least.where(F.col("_ws").isNotNull()).select("_ws", "_trig")
    r = rows.join(trig, "_ws", "left")
    end1 = F.col("_ws") + F.lit(s_ms - 1)
    on_time = F.col("_trig").isNull() | (F.col(arrival) <= F.col("_trig"))
    accepted_late = ~on_time & (F.col("watermark_ms") < end1 + F.lit(g_ms))
    r = r.withColumn("_cls", F.when(on_time, 0).when(accepted_late, 1).otherwise(2))
    wv = Window.partitionBy("_ws")
    r = r.withColumn("_on", F.sum(F.when(F.col("_cls") == 0, 1).otherwise(0)).over(wv))
    firsts = (r.where(F.col("_cls") == 0).groupBy("_ws")
              .agg(F.count(F.lit(1)).alias("row_count"), F.first("_trig").alias("trigger_log_id"))
              .select("_ws", F.lit("on_time").alias("kind"), F.lit(1).alias("firing"), "row_count", "trigger_log_id"))
    wl = Window.partitionBy("_ws").orderBy(arrival)
    lates = (r.where(F.col("_cls") == 1)
             .withColumn("_k", F.row_number().over(wl))
             .select("_ws", F.lit("late").alias("kind"),
                     (F.col("_k") + F.when(F.col("_on") > 0, 1).otherwise(0)).cast("int").alias("firing"),
                     (F.col("_on") + F.col("_k")).cast("long").alias("row_count"),
                     F.col(arrival).alias("trigger_log_id")))
    diverted = r.where(F.col("_cls") == 2).select(
        "_ws", F.lit("diverted").alias("kind"), F.lit(None).cast("int").alias("firing"),
        F.lit(None).cast("long").alias("row_count"), F.col(arrival).alias("trigger_log_id"))
    out = firsts.unionByName(lates).unionByName(diverted)
    return out.select(F.timestamp_millis("_ws").alias("window_start"),
                      F.timestamp_millis(F.col("_ws") + F.lit(s_ms)).alias("window_end"),
                      "kind", F.col("firing").cast("int"), F.col("row_count").cast("long"), "trigger_log_id")
