"""Joins that Spark lacks as one operator: band (interval), window, as-of and gate joins.

* ``band_join`` pairs rows whose times differ by a bounded amount.  Both sides
  are keyed by (key, time bucket) so a hot key is spread over its buckets.
* ``validity_ranges`` turns a versioned table into ``[from, to)`` ranges; an
  as-of lookup is then an equi-join plus a range test, one match per row.

Which side is sent to every task is left to Spark, which knows the sizes in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import micros, ts_micros

FAR_FUTURE_US = 253_402_300_799_000_000  # 9999-12-31 23:59:59 UTC


def band_join(left: DataFrame, right: DataFrame, keys, left_us: str, right_us: str,
              lower, upper, how: str = "inner") -> DataFrame:
    """Pairs with equal ``keys`` and ``right_us - left_us`` in ``[lower, upper]`` (inclusive).

    ``left_us`` and ``right_us`` are epoch-microsecond columns.  The left side
    lands in one bucket of width ``upper - lower``; each right row is copied to
    the at most two buckets whose left rows it can match.
    """
    lo, hi = micros(lower), micros(upper)
    width = max(hi - lo, 1)
    lb = left.withColumn("_b", F.floor(F.col(left_us) / width))
    first = F.floor((F.col(right_us) - hi) / width)
    last = F.floor((F.col(right_us) - lo) / width)
    rb = right.withColumn("_b", F.explode(F.sequence(first, last)))
    cond = [lb[k] == rb[k] for k in keys] + [lb["_b"] == rb["_b"],
                                            rb[right_us] - lb[left_us] >= lo, rb[right_us] - lb[left_us] <= hi]
    out = lb.join(rb, cond, how)
    return out.drop(lb["_b"]).drop(rb["_b"])


def validity_ranges(versions: DataFrame, keys, valid_from: str, tiebreak: str | None = None) -> DataFrame:
    """Add ``_from_us`` and ``_to_us``: each version holds from its start until the next one's.

    Among versions of a key with the same start only the one with the largest
    ``tiebreak`` is kept.
    """
    v = versions.withColumn("_from_us", ts_micros(valid_from))
    if tiebreak is not None:
        wt = Window.partitionBy(*keys, "_from_us").orderBy(F.desc(tiebreak))
        v = v.withColumn("_k", F.row_number().over(wt)).where("_k = 1").drop("_k")
    w = Window.partitionBy(*keys).orderBy("_from_us")
    return v.withColumn("_to_us", F.coalesce(F.lead("_from_us").over(w), F.lit(FAR_FUTURE_US)))


def as_of_join(rows: DataFrame, ranges: DataFrame, left_keys, right_keys, at_us: Column, how="left") -> DataFrame:
    """Each row joined to the version whose range holds ``at_us`` (at most one)."""
    cond = [rows[a] == ranges[b] for a, b in zip(left_keys, right_keys)]
    cond += [at_us >= ranges["_from_us"], at_us < ranges["_to_us"]]
    return rows.join(ranges, cond, how)


def gate_ranges(switches: DataFrame, key: str, at: str, duration_s: str, id_col: str) -> DataFrame:
    """Open intervals of a gate per key: a switch opens it, every timer closes it.

    A switch at ``a`` sets a timer at ``a + duration``; any timer closes the key
    even when a later switch reopened it; a switch without a duration sets no
    timer.  On equal times the timer acts first.  Returns (key, ``_from_us``, ``_to_us``, switch id) for open spans.
    """
    a = ts_micros(at)
    opens = switches.select(F.col(key), a.alias("_t"), F.lit(1).alias("_kind"), F.col(id_col).alias("_id"))
    closes = switches.where(F.col(duration_s).isNotNull()).select(F.col(key), (a + F.col(duration_s).cast("long") * 1_000_000).alias("_t"),
                             F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_id"))
    ev = opens.unionByName(closes)
    w = Window.partitionBy(key).orderBy("_t", "_kind", "_id")
    spans = ev.withColumn("_to_us", F.coalesce(F.lead("_t").over(w), F.lit(FAR_FUTURE_US)))
    return (spans.where((F.col("_kind") == 1) & (F.col("_to_us") > F.col("_t")))
            .select(key, F.col("_t").alias("_from_us"), "_to_us", F.col("_id").alias(id_col)))
