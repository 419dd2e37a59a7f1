"""Count windows, early firings and periodic (tick) reports over keyed, ordered rows.

All of them work from a row's 1-based position within its key (see
``running.positions``) and turn per-block or per-tick state into grouped
aggregates, so no key's rows are ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, from_micros, micros, ts_micros
from tidepool.operators.running import running


def count_tumble(df: DataFrame, keys, pos: str, n: int, aggs, id_col: str) -> DataFrame:
    """One row per complete block of ``n`` consecutive rows of a key.

    ``aggs`` are Column aggregates over the block; the block's first and last
    ``id_col`` come along as ``first_<id>`` and ``last_<id>``.
    """
    blocked = df.withColumn("block", F.floor((F.col(pos) - 1) / n) + 1)
    out = blocked.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(id_col, pos).alias(f"first_{id_col}"),
        F.max_by(id_col, pos).alias(f"last_{id_col}"),
        *aggs)
    return out.where(F.col("_n") == n).drop("_n")


def count_early_fire(df: DataFrame, keys, pos: str, size: int, fire_at, value: str) -> DataFrame:
    """Blocks of ``size`` rows that report at the given positions and purge after the last.

    Each firing covers the block's first ``fired_at`` rows: ``bid_count`` rows and
    the exact sum of the non-null ``value``.
    """
    blocked = (df.withColumn("block", F.floor((F.col(pos) - 1) / size) + 1)
               .withColumn("_in", F.col(pos) - (F.col("block") - 1) * size))
    sums = [F.sum(F.when(F.col("_in") <= k, F.col(value))).alias(f"_s{k}") for k in fire_at]
    out = blocked.groupBy(*keys, "block").agg(F.max("_in").alias("_n"), *sums)
    fired = F.explode(F.array(*[F.struct(F.lit(k).alias("fired_at"), F.col(f"_s{k}").alias("price_sum")) for k in fire_at]))
    return (out.select(*keys, "block", "_n", fired.alias("_f"))
            .where(F.col("_f.fired_at") <= F.col("_n"))
            .select(*keys, "block", F.col("_f.fired_at").cast("int").alias("fired_at"),
                    (F.col("_f.fired_at") == size).alias("is_final"),
                    F.col("_f.fired_at").cast("long").alias("bid_count"), F.col("_f.price_sum").alias("price_sum")))


def tick_of(ts, period) -> F.Column:
    """Epoch microseconds of the first tick strictly after a row's time."""
    p = micros(period)
    return floor_to(ts_micros(ts), p) + F.lit(p)


def periodic_totals(df: DataFrame, keys, order, ts, period, specs, chunk=None) -> DataFrame:
    """Never-reset totals per key, reported at every tick that follows new rows.

    A tick ``t`` (a multiple of ``period``) is reported when the key has a row
    in ``[t - period, t)``; its totals cover all rows before ``t``.
    """
    run = running(df, keys, order, specs, chunk).withColumn("_tick", tick_of(ts, period))
    last = F.max_by(F.struct(*[F.col(n) for n, _, _ in specs]), F.struct(*order)).alias("_last")
    out = run.groupBy(*keys, "_tick").agg(last)
    return out.select(*keys, from_micros("_tick").alias("tick_time"), *[F.col(f"_last.{n}").alias(n) for n, _, _ in specs])


def over_last_n(df: DataFrame, keys, pos: str, n: int, aggs: dict[str, F.Column], block: int = 4096) -> DataFrame:
    """Each row with aggregates over the last ``n`` rows of its key, itself included (fewer at the start).

    A key's rows are dealt to blocks of positions, each with copies of the ``n - 1`` rows before it, so a
    busy key is spread over as many tasks as it has blocks and every row meets the rows it needs once.
    """
    block = max(block, n)
    mine = F.floor((F.col(pos) - 1) / block)
    needed_next = F.pmod(F.col(pos) - 1, F.lit(block)) > block - n
    dealt = df.withColumn("_own", mine).withColumn("_block", F.explode(F.when(needed_next, F.array(mine, mine + 1)).otherwise(F.array(mine))))
    last = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(1 - n, 0)
    return dealt.select("*", *[a.over(last).alias(name) for name, a in aggs.items()]).where("_own = _block").drop("_own", "_block")


def last_n_per_tick(df: DataFrame, keys, pos: str, ts, period, n: int, value: str) -> DataFrame:
    """At each tick after new rows, aggregate only the newest ``n`` rows of the key before it.

    The newest row before tick ``t`` is the key's last row in ``[t - period, t)``.
    """
    aggs = {"bid_count": F.count(F.lit(1)), "price_sum": F.sum(value), "max_price": F.max(value)}
    rows = over_last_n(df.select(*keys, pos, value, tick_of(ts, period).alias("_tick")), keys, pos, n, aggs)
    newest = rows.groupBy(*keys, "_tick").agg(F.max_by(F.struct(*aggs), pos).alias("_last"))
    return newest.select(*keys, from_micros("_tick").alias("tick_time"), "_last.*")


def sliding_count(df: DataFrame, keys, pos: str, size: int, slide: int, value: str, id_col: str) -> DataFrame:
    """Every ``slide`` rows of a key, aggregate the last ``size`` rows (early windows are short)."""
    rows = over_last_n(df.select(*keys, pos, value, id_col), keys, pos, size, {"bid_count": F.count(F.lit(1)), "price_sum": F.sum(value)})
    return rows.where(F.col(pos) % slide == 0).select(*keys, F.col(id_col).alias(f"last_{id_col}"), "bid_count", "price_sum")
