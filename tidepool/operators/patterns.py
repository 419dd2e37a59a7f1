"""Row patterns per key over a total order.

Fixed patterns are built-in column expressions over each row's neighbours,
found per (key, day) slice by ``sequential``; ``sequence`` matches any steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import micros, ts_micros
from tidepool.operators.sequential import carry_next, with_neighbors


def repeated(df: DataFrame, key: str, order, is_hit, n: int = 3, fields=("id", "ts"), chunk: Column | None = None) -> DataFrame:
    """Every ``n`` consecutive hits of a key, other rows allowed between (overlapping).

    Returns the key and, per step i (1-based), the hit's ``<field>_<i>`` values.
    With ``chunk`` (non-decreasing along ``order``, such as the day) the
    following hits are found per (key, chunk) slice.
    """
    hits = df.where(is_hit)
    return _following(hits, key, order, n, fields, chunk).where(F.col(f"{fields[0]}_{n}").isNotNull())


def consecutive(df: DataFrame, key: str, order, is_hit, n: int = 3, fields=("id", "ts"), chunk: Column | None = None) -> DataFrame:
    """Every ``n`` adjacent rows of a key that are all hits (overlapping)."""
    marked = df.withColumn("_hit", F.coalesce(is_hit, F.lit(False)))
    out = _following(marked, key, order, n, [*fields, "_hit"], chunk)
    ok = F.col("_hit_1")
    for i in range(2, n + 1):
        ok = ok & F.coalesce(F.col(f"_hit_{i}"), F.lit(False))
    return out.where(ok).select(key, *[f"{f}_{i}" for i in range(1, n + 1) for f in fields])


def _following(df: DataFrame, key: str, order, n: int, fields, chunk) -> DataFrame:
    """Each row with the ``fields`` of itself and the next ``n - 1`` rows of its key (``<f>_<i>``)."""
    if chunk is None:
        w = Window.partitionBy(key).orderBy(*order)
        cols = [F.col(f).alias(f"{f}_1") for f in fields]
        for i in range(1, n):
            cols += [F.lead(f, i).over(w).alias(f"{f}_{i + 1}") for f in fields]
        return df.select(key, *cols)
    d = with_neighbors(df.withColumn("_chunk", chunk), key, order, "_chunk", list(fields), back=0, ahead=n - 1)
    cols = [F.col(f).alias(f"{f}_1") for f in fields]
    for i in range(1, n):
        cols += [F.col(f"_next{i}_{f}").alias(f"{f}_{i + 1}") for f in fields]
    return d.select(key, *cols)


def _day_chunk(ts: str) -> Column:
    return F.floor(ts_micros(ts) / F.lit(86_400_000_000))


def v_shapes(df: DataFrame, key: str, ts: str, id_col: str, value: str) -> DataFrame:
    """A start, two or more strictly falling rows, then a rebound above the second-last fall.

    The falling run is the longest one, so a match starts at the last non-falling
    row before it and ends at the row right after its bottom; scanning resumes at
    that rebound, which may start the next match.  Rows are scanned per (key, day)
    slice, so a busy key is spread out; one summary row per slice carries its edge
    rows and its last possible start to the slices around it.
    """
    def falls(row: Column, before: Column) -> Column:
        return F.coalesce(row["v"] < before["v"], F.lit(False))

    row, prev = F.col("_row"), F.col("_prev1")
    in_slice = Window.partitionBy(key, "_day").orderBy(ts, id_col)
    d = df.select(key, ts, id_col, _day_chunk(ts).alias("_day"),
                  F.struct(F.col(id_col).alias("i"), F.col(ts).alias("t"), F.col(value).alias("v")).alias("_row"))
    d = d.select(key, ts, id_col, "_day", "_row", F.row_number().over(in_slice).alias("_n"), F.lag("_row", 1).over(in_slice).alias("_prev1"),
                 F.lag("_row", 2).over(in_slice).alias("_prev2"), F.lead("_row", 1).over(in_slice).alias("_next"))
    # A row that doesn't fall is a possible start; the slice's first row needs the slice before it to tell.
    d = d.withColumn("_top", F.when(prev.isNotNull() & ~falls(row, prev), row))
    d = d.withColumn("_seen", F.last("_top", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    days = Window.partitionBy(key).orderBy("_day")
    edges = d.groupBy(key, "_day").agg(F.min_by("_row", "_n").alias("_first"), F.max_by("_row", "_n").alias("_last"),
                                       F.max_by("_prev1", "_n").alias("_second"), F.max_by("_seen", "_n").alias("_start"))
    edges = edges.select(key, "_day", "_first", "_start", F.lag("_last", 1).over(days).alias("_before1"),
                         F.coalesce(F.lag("_second", 1).over(days), F.lag("_last", 2).over(days)).alias("_before2"),
                         F.lead("_first", 1).over(days).alias("_after"))
    edges = edges.withColumn("_first", F.when(~falls(F.col("_first"), F.col("_before1")), F.col("_first")))
    carried = F.last(F.coalesce("_start", "_first"), ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(key, "_day", "_before1", "_before2", "_after", F.coalesce("_first", carried).alias("_carried"))

    d = d.join(edges, [key, "_day"], "left").select(
        key, "_row", F.coalesce("_seen", "_carried").alias("_head"), F.coalesce("_prev1", "_before1").alias("_prev1"),
        F.coalesce("_prev2", F.when(F.col("_n") == 1, F.col("_before2")).otherwise(F.col("_before1"))).alias("_prev2"),
        F.coalesce("_next", "_after").alias("_next"))
    hit = d.where(falls(row, prev) & falls(prev, F.col("_prev2")) & (F.col("_next.v") > prev["v"]))
    return hit.select(key, *[F.col(f"{part}.{field}").alias(f"{name}_{column}")
                             for part, name in (("_head", "start"), ("_row", "bottom"), ("_next", "end"))
                             for field, column in (("i", "bid_id"), ("t", "time"), ("v", "price"))])


def rising_alerts(df: DataFrame, key: str, ts: str, id_col: str, value: str, duration) -> DataFrame:
    """One alert per run of rises that lasts ``duration`` without a non-rise.

    The first rise of a run arms a timer at its time plus ``duration``; the
    run's next non-rise row cancels it when it comes earlier.  Previous prices
    and the next non-rise are found per (key, day) slice (``sequential``).
    """
    d_us = micros(duration)
    order = [ts, id_col]
    d = df.select(key, ts, id_col, value).withColumn("_day", _day_chunk(ts))
    d = with_neighbors(d, key, order, "_day", [value], back=2, ahead=0)
    p, p1, p2 = F.col(value), F.col(f"_prev1_{value}"), F.col(f"_prev2_{value}")
    d = d.withColumn("_rise", F.coalesce(p > p1, F.lit(False))).withColumn("_prev_rise", F.coalesce(p1 > p2, F.lit(False)))
    d = carry_next(d, key, order, "_day", F.when(~F.col("_rise"), ts_micros(ts)), "_stop")
    armed = d.where(F.col("_rise") & ~F.col("_prev_rise"))
    due = ts_micros(ts) + F.lit(d_us)
    fired = armed.where(F.col("_stop").isNull() | (F.col("_stop") >= due))
    return fired.select(key, F.col(id_col).alias("arm_bid_id"), F.timestamp_micros(due).alias("alert_time"))


def location_runs(df: DataFrame, key: str, ts: str, id_col: str, loc: str, action: str, within,
                  start_action: str = "purchase") -> DataFrame:
    """A ``start_action`` row followed by the longest run of adjacent such rows at another place.

    Every row is tried as a start (matches overlap); each run row must come less
    than ``within`` after the start.  Candidate rows are paired with the start by
    a band join on (key, time bucket), bounded by ``within``, never by key.
    """
    from tidepool.operators.joins import band_join
    from tidepool.functions.time import clean_label
    w_us = micros(within)
    base = df.select(key, ts, id_col, action, clean_label(loc).alias("_loc"), ts_micros(ts).alias("_us"))
    starts = base.where((F.col(action) == start_action) & F.col("_loc").isNotNull()).select(
        key, F.col(id_col).alias("_sid"), F.col(ts).alias("_st"), F.col("_loc").alias("_sloc"), F.col("_us").alias("_sus"))
    rows = base.select(F.col(key).alias("_rk"), F.col(id_col).alias("_rid"), F.col(ts).alias("_rt"),
                       F.col(action).alias("_ra"), F.col("_loc").alias("_rloc"), F.col("_us").alias("_rus")).withColumn(key, F.col("_rk"))
    pairs = band_join(starts, rows, [key], "_sus", "_rus", 0, (w_us - 1) / 1_000_000)
    pairs = pairs.where(F.struct("_rus", "_rid") > F.struct("_sus", "_sid"))
    good = (F.col("_ra") == start_action) & F.col("_rloc").isNotNull() & (F.col("_rloc") != F.col("_sloc"))
    ws = Window.partitionBy("_sid")
    pairs = pairs.withColumn("_bad", F.min(F.when(~good, F.struct("_rus", "_rid"))).over(ws))
    run = pairs.where(good & (F.col("_bad").isNull() | (F.struct("_rus", "_rid") < F.col("_bad"))))
    out = run.groupBy(starts[key], "_sid", "_st").agg(
        F.max(F.struct("_rus", "_rid", "_rt", "_ra")).alias("_last"), F.count(F.lit(1)).alias("swipe_count"))
    return out.select(F.col(key), F.col("_sid").alias("start_swipe_id"), F.col("_st").alias("start_time"),
                      F.col("_last._rt").alias("end_time"), F.col("_last._ra").alias("event"),
                      F.col("swipe_count").cast("int"))
