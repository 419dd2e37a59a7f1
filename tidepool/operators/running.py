"""Running (prefix) aggregates per key in a total order.

``running`` computes sums, counts, minima and maxima of every row's key prefix.
Given a ``chunk`` column that grows with the order (for example the day of the
event time) it runs as a two-level scan: each (key, chunk) slice is scanned on
its own task, the per-slice totals are accumulated per key on a table with one
row per slice, and the carry is joined back.  A key holding a third of all rows
is then spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FN = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if fn == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if fn == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def running(df: DataFrame, keys, order, specs, chunk: str | None = None) -> DataFrame:
    """Add prefix aggregates ``specs`` = [(name, fn, column)], fn in sum/count/min/max.

    The frame runs from the key's first row through the current row.  With
    ``chunk`` set, the chunk must be non-decreasing along ``order``.
    """
    keys = list(keys)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[_FN[fn](c).over(w).alias(name) for name, fn, c in specs])
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[_FN[fn](c).over(w).alias(f"_l_{name}") for name, fn, c in specs])
    # Totals come from the scanned rows, so the input is computed and shuffled once.
    totals = local.groupBy(*keys, chunk).agg(*[_FN[fn](c).alias(f"_t_{name}") for name, fn, c in specs])
    wc = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, chunk, *[_MERGE[fn](f"_t_{name}").over(wc).alias(f"_c_{name}") for name, fn, _ in specs])
    dtypes = dict(local.dtypes)
    out = local.join(carry, [*keys, chunk], "left")
    for name, fn, _ in specs:
        out = out.withColumn(name, _combine(fn, F.col(f"_c_{name}"), F.col(f"_l_{name}")).cast(dtypes[f"_l_{name}"]))
    return out.drop(*[f"_l_{n}" for n, _, _ in specs], *[f"_c_{n}" for n, _, _ in specs])


def positions(df: DataFrame, keys, order, name: str = "pos", chunk: str | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, [(name, "count", F.lit(1))], chunk)


def first_row(df: DataFrame, keys, order_struct: Column, fields, prefix: str = "first_") -> DataFrame:
    """Per key, the fields of its first row in ``order_struct`` order (partial aggregation)."""
    packed = F.min(F.struct(order_struct.alias("o"), *[F.col(f) for f in fields])).alias("_first")
    firsts = df.groupBy(*keys).agg(packed)
    return firsts.select(*keys, *[F.col(f"_first.{f}").alias(prefix + f) for f in fields])
