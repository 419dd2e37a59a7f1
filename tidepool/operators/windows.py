"""Event-time windows: tumbling, sliding (hop), cumulative and session.

Windows are half open, ``[window_start, window_end)``, aligned to the epoch, and
``window_time`` is the end minus one millisecond.

Sliding and cumulative aggregates are computed through *panes*: rows are first
aggregated into slices of ``gcd(size, slide)`` (partial aggregation, no row
copies), and only those small pane rows are fanned out to the windows that
contain them.  A row therefore crosses the shuffle once, whatever the ratio of
window size to slide.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, from_micros, micros, ts_micros

ONE_MS = 1_000


@dataclass(frozen=True)
class Agg:
    """A decomposable aggregate: ``fn`` is sum, count, min, max or distinct of ``col``.

    ``count`` with no column counts rows.  ``distinct`` counts distinct values of
    ``col`` and is only decomposable when each value lies in one pane (a message
    id whose copies share their event time): instead of de-duplicating whole
    rows first, only (pane, keys, id) triples, made distinct map-side, travel.  Partial results merge by sum (sum, count,
    distinct), min or max, so they can be computed per pane and combined.
    """
    name: str
    fn: str
    col: str | None = None

    def partial(self) -> Column:
        c = F.lit(1) if self.col is None else F.col(self.col)
        if self.fn == "distinct":
            return F.count_distinct(c).alias(self.name)
        return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[self.fn](c).alias(self.name)

    def merge(self) -> Column:
        return {"sum": F.sum, "count": F.sum, "distinct": F.sum, "min": F.min, "max": F.max}[self.fn](self.name)


def _merge_all(grouped, aggs, dtypes) -> DataFrame:
    return grouped.agg(*[a.merge().cast(dtypes[a.name]).alias(a.name) for a in aggs])


def _with_bounds(df: DataFrame, start_us: Column, size_us: int, time=True) -> DataFrame:
    df = df.withColumn("window_start", from_micros(start_us)).withColumn(
        "window_end", from_micros(start_us + F.lit(size_us)))
    if time:
        df = df.withColumn("window_time", from_micros(start_us + F.lit(size_us - ONE_MS)))
    return df


def tumble(df: DataFrame, ts, size) -> DataFrame:
    """Tag each row with its tumbling window start, end and window time."""
    size_us = micros(size)
    return _with_bounds(df, floor_to(ts_micros(ts), size_us), size_us)


def hop(df: DataFrame, ts, size, slide) -> DataFrame:
    """One row per row and sliding window that contains it."""
    size_us, slide_us = micros(size), micros(slide)
    us = ts_micros(ts)
    last = floor_to(us, slide_us)
    n = -(-size_us // slide_us)
    starts = F.filter(
        F.sequence(last - F.lit((n - 1) * slide_us), last, F.lit(slide_us)),
        lambda s: s + F.lit(size_us) > us)
    return _with_bounds(df.withColumn("_ws", F.explode(starts)), F.col("_ws"), size_us).drop("_ws")


def cumulate(df: DataFrame, ts, step, size) -> DataFrame:
    """One row per row and each step window of its period that ends after it."""
    step_us, size_us = micros(step), micros(size)
    us = ts_micros(ts)
    period = floor_to(us, size_us)
    first_end = floor_to(us, step_us) + F.lit(step_us)
    out = (df.withColumn("_p", period)
           .withColumn("_e", F.explode(F.sequence(first_end, period + F.lit(size_us), F.lit(step_us)))))
    return (out.withColumn("window_start", from_micros("_p"))
            .withColumn("window_end", from_micros("_e"))
            .withColumn("window_time", from_micros(F.col("_e") - F.lit(ONE_MS)))
            .drop("_p", "_e"))


def tumble_agg(df: DataFrame, ts, size, keys=(), aggs=()) -> DataFrame:
    """Aggregate per tumbling window and keys; ``aggs`` are Column expressions."""
    size_us = micros(size)
    start = floor_to(ts_micros(ts), size_us)
    out = df.groupBy(start.alias("_ws"), *keys).agg(*aggs)
    return _with_bounds(out, F.col("_ws"), size_us, time=False).select(
        "window_start", "window_end", *keys, *[c for c in out.columns if c not in ("_ws", *keys)])


def _pane_starts(pane: Column, pane_us: int, size_us: int, slide_us: int) -> Column:
    """Starts of the sliding windows that contain the whole pane, as plain arithmetic.

    They are the multiples of ``slide`` from ``pane + pane_us - size`` (rounded
    up) to ``pane`` (rounded down).
    """
    lo = floor_to(pane + F.lit(pane_us - size_us + slide_us - 1), slide_us)
    return F.sequence(lo, floor_to(pane, slide_us), F.lit(slide_us))


def pane_agg(df: DataFrame, ts, pane_us: int, keys, aggs) -> DataFrame:
    """Partial aggregates per pane of ``pane_us`` microseconds (column ``_pane``)."""
    return df.groupBy(floor_to(ts_micros(ts), pane_us).alias("_pane"), *keys).agg(*[a.partial() for a in aggs])


def _deal(df: DataFrame, *by: str) -> DataFrame:
    """The rows dealt by ``by`` to as many tasks as the session shuffles to.

    Where nearly every row is a group of its own, aggregates hold all rows of a task.  Adaptive execution
    would merge small partitions into ever larger tasks; it keeps a number that is asked for.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def _hop_counts(df: DataFrame, ts, size_us: int, slide_us: int, keys, many: str, aggs) -> DataFrame:
    """Aggregates per window start ``_ws``, ``keys`` and ``many``, a key of so many values that rows seldom share one in a window."""
    pane_us = gcd(size_us, slide_us)
    used = dict.fromkeys([*keys, many, *[a.col for a in aggs if a.col]])
    rows = _deal(df.select(floor_to(ts_micros(ts), pane_us).alias("_pane"), *used), "_pane", *keys)
    panes = rows.groupBy("_pane", *keys, many).agg(*[a.partial() for a in aggs])
    fanned = panes.select(F.explode(_pane_starts(F.col("_pane"), pane_us, size_us, slide_us)).alias("_ws"), *keys, many, *[a.name for a in aggs])
    return _merge_all(_deal(fanned, "_ws", *keys).groupBy("_ws", *keys, many), aggs, dict(panes.dtypes))


def hop_agg(df: DataFrame, ts, size, slide, keys=(), aggs=(), many: str | None = None) -> DataFrame:
    """Decomposable aggregates per sliding window and keys, through panes.

    ``many`` names a further key, such as a user, that rows of a window seldom share: partial
    aggregates wouldn't make them fewer, so rows are dealt by window and the other keys instead.
    """
    size_us, slide_us = micros(size), micros(slide)
    if many is not None:
        out, keys = _hop_counts(df, ts, size_us, slide_us, keys, many, aggs), [*keys, many]
    else:
        pane_us = gcd(size_us, slide_us)
        panes = pane_agg(df, ts, pane_us, keys, aggs)
        # A key's panes meet before they are copied to its windows, so the copies are merged where they are made.
        dealt = _deal(panes, *keys) if keys else panes
        fanned = dealt.withColumn("_ws", F.explode(_pane_starts(F.col("_pane"), pane_us, size_us, slide_us)))
        out = _merge_all(fanned.groupBy("_ws", *keys), aggs, dict(panes.dtypes))
    return _with_bounds(out, F.col("_ws"), size_us, time=False).select(
        "window_start", "window_end", *keys, *[a.name for a in aggs])


def cumulate_agg(df: DataFrame, ts, step, size, keys=(), aggs=()) -> DataFrame:
    """Period-to-date aggregates at every step end after the period's first row.

    Each step pane is fanned out to the step ends of its period at or after its
    own end, so steps without new rows still appear once the period has begun.
    """
    step_us, size_us = micros(step), micros(size)
    panes = pane_agg(df, ts, step_us, keys, aggs)
    dtypes = dict(panes.dtypes)
    period = floor_to(F.col("_pane"), size_us)
    fanned = (panes.withColumn("_ws", period)
              .withColumn("_we", F.explode(F.sequence(F.col("_pane") + F.lit(step_us),
                                                      period + F.lit(size_us), F.lit(step_us)))))
    out = _merge_all(fanned.groupBy("_ws", "_we", *keys), aggs, dtypes)
    return (out.withColumn("window_start", from_micros("_ws")).withColumn("window_end", from_micros("_we"))
            .select("window_start", "window_end", *keys, *[a.name for a in aggs]))


def hop_distinct(df: DataFrame, ts, size, slide, keys, value: str, name: str) -> DataFrame:
    """Exact distinct count of ``value`` per sliding window and keys.

    Distinct (pane, keys, value) rows are formed first, so each value is
    copied to the windows at most once per pane, not once per row.
    """
    size_us, slide_us = micros(size), micros(slide)
    pane_us = gcd(size_us, slide_us)
    panes = _deal(df.select(floor_to(ts_micros(ts), pane_us).alias("_pane"), *keys, value), "_pane", *keys).distinct()
    starts = _pane_starts(F.col("_pane"), pane_us, size_us, slide_us)
    fanned = panes.select(F.explode(starts).alias("_ws"), *keys, value)
    out = _deal(fanned, "_ws", *keys).groupBy("_ws", *keys).agg(F.count_distinct(value).alias(name))
    return _with_bounds(out, F.col("_ws"), size_us, time=False).select("window_start", "window_end", *keys, name)


def slice_sketches(df: DataFrame, ts, size, slide, keys, value: str, lg_k: int = 12) -> DataFrame:
    """(slice_us, *keys, sketch): one mergeable distinct-count sketch of ``value`` per time slice of the windows.

    Sketches are built where the rows are and only they are shuffled.  They hold few values exactly, and at
    most ``2**lg_k`` bytes however many there are.  Rows of one slice may be sketched in several parts.
    """
    width = gcd(micros(size), micros(slide))
    return df.groupBy(floor_to(ts_micros(ts), width).alias("slice_us"), *keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def hop_distinct_of_sketches(slices: DataFrame, size, slide, keys, name: str) -> DataFrame:
    """Estimated distinct count per sliding window from the stored sketches of its slices (1.6 % standard error)."""
    size_us, slide_us = micros(size), micros(slide)
    starts = _pane_starts(F.col("slice_us"), gcd(size_us, slide_us), size_us, slide_us)
    out = (slices.withColumn("_ws", F.explode(starts)).groupBy("_ws", *keys)
           .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name)))
    return _with_bounds(out, F.col("_ws"), size_us, time=False).select("window_start", "window_end", *keys, name)


def hop_histogram(df: DataFrame, ts, size, slide, keys, value: str, name: str, message_id: str | None = None) -> DataFrame:
    """Per sliding window and keys, a map from ``value`` to its number of rows.

    Maps of disjoint row sets merge by adding counts, so partial maps can be
    combined in any order.  With ``message_id`` repeated messages count once.
    """
    n = Agg("_n", "count") if message_id is None else Agg("_n", "distinct", message_id)
    counted = _hop_counts(df, ts, micros(size), micros(slide), keys, value, [n])
    out = counted.groupBy("_ws", *keys).agg(F.map_from_entries(F.collect_list(F.struct(value, "_n"))).alias(name))
    return _with_bounds(out, F.col("_ws"), micros(size), time=False).select("window_start", "window_end", *keys, name)


CHUNK_US = 86_400_000_000


def gap_sessions(df: DataFrame, key: str, us: str, gap_us: int, strict: bool = True,
                 chunk_us: int = CHUNK_US) -> DataFrame:
    """Add ``_sid``: per key, a new session starts after a silence longer than ``gap_us``
    (at least ``gap_us`` when ``strict`` is false).

    Rows are scanned per (key, day) slice; the previous time of a slice's first
    row comes from a table with one row per slice, and session numbers are a
    two-level running count, so a very active key is spread over its days.
    """
    from pyspark.sql import Window
    from tidepool.operators.running import running
    d = df.withColumn("_chunk", F.floor(F.col(us) / F.lit(chunk_us)))
    w = Window.partitionBy(key, "_chunk").orderBy(us)
    d = d.withColumn("_prev", F.lag(us).over(w))
    ends = d.groupBy(key, "_chunk").agg(F.max(us).alias("_last"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    before = ends.select(key, "_chunk", F.lag("_last").over(wc).alias("_prev_chunk_last"))
    d = d.join(before, [key, "_chunk"], "left").withColumn("_prev", F.coalesce("_prev", "_prev_chunk_last"))
    gap = F.col(us) - F.col("_prev")
    new = F.coalesce(gap > F.lit(gap_us) if strict else gap >= F.lit(gap_us), F.lit(True)).cast("int")
    d = d.withColumn("_new", new)
    out = running(d, [key], [us], [("_sid", "sum", F.col("_new"))], chunk="_chunk")
    return out.drop("_chunk", "_prev", "_prev_chunk_last", "_new")


def session_agg(df: DataFrame, key: str, ts, gap, aggs=()) -> DataFrame:
    """Sessions per key that close after ``gap`` of silence; rows exactly one gap apart join.

    ``session_start`` is the first row's time and ``session_end`` the last
    row's time plus the gap.
    """
    gap_us = micros(gap)
    marked = gap_sessions(df.withColumn("_us", ts_micros(ts)), key, "_us", gap_us)
    out = marked.groupBy(key, "_sid").agg(F.min("_us").alias("_s"), F.max("_us").alias("_e"), *aggs)
    return (out.withColumn("session_start", from_micros("_s"))
            .withColumn("session_end", from_micros(F.col("_e") + F.lit(gap_us)))
            .drop("_sid", "_s", "_e"))
