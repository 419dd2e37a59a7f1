"""Neighbouring rows per key without gathering a key on one task.

Ordered patterns need each row's previous and next rows.  Rows are scanned per
(key, chunk) slice, where the chunk (for example the UTC day) grows with the
order; the few rows a slice needs from its neighbours come from a table with
one row per slice.  A key holding a third of all rows is therefore spread over
as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, key: str, order, chunk: str, cols, back: int = 1, ahead: int = 1) -> DataFrame:
    """Add ``_prev{j}_{c}`` (j = 1..back) and ``_next{j}_{c}`` (j = 1..ahead) for each column ``c``.

    They hold the value of column ``c`` j rows earlier or later within the key,
    across chunk borders; null where no such row exists.
    """
    cols = list(cols)
    w = Window.partitionBy(key, chunk).orderBy(*order)
    d = df.withColumn("_i", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(key, chunk)))
    row = F.struct(*[F.col(c) for c in cols])
    # per slice: its first ``ahead`` and last ``back`` rows, in order
    edge = d.where((F.col("_i") <= ahead) | (F.col("_i") > F.col("_n") - back)).groupBy(key, chunk).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), row.alias("r")))).alias("_rows"))
    edge = edge.select(key, chunk, F.transform("_rows", lambda e: e["r"]).alias("_rows"))
    wc = Window.partitionBy(key).orderBy(chunk)
    # rows of up to ``back`` earlier slices and ``ahead`` later slices, flattened in order
    empty = F.array().cast(edge.schema["_rows"].dataType)
    before = F.flatten(F.collect_list("_rows").over(wc.rowsBetween(-back, -1))) if back else empty
    after = F.flatten(F.collect_list("_rows").over(wc.rowsBetween(1, ahead))) if ahead else empty
    edge = edge.select(key, chunk, F.slice(F.reverse(before), 1, max(back, 1)).alias("_before"),
                       F.slice(after, 1, max(ahead, 1)).alias("_after"))
    d = d.join(edge, [key, chunk], "left")
    for c in cols:
        for j in range(1, back + 1):
            inside = F.lag(c, j).over(w)
            d = d.withColumn(f"_prev{j}_{c}", F.when(F.col("_i") > j, inside).otherwise(
                F.get(F.col("_before"), j - F.col("_i"))[c]))
        for j in range(1, ahead + 1):
            inside = F.lead(c, j).over(w)
            d = d.withColumn(f"_next{j}_{c}", F.when(F.col("_i") + j <= F.col("_n"), inside).otherwise(
                F.get(F.col("_after"), F.col("_i") + j - F.col("_n") - 1)[c]))
    return d.drop("_i", "_n", "_before", "_after")


def carry_last(df: DataFrame, key: str, order, chunk: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row within its key."""
    w = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_val", value).withColumn("_loc", F.last("_val", ignorenulls=True).over(w))
    last_in = d.groupBy(key, chunk).agg(F.max_by("_val", F.when(F.col("_val").isNotNull(), F.struct(*order))).alias("_cl"))
    wc = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in.select(key, chunk, F.last("_cl", ignorenulls=True).over(wc).alias("_carry"))
    d = d.join(carry, [key, chunk], "left")
    return d.withColumn(name, F.coalesce("_loc", "_carry")).drop("_val", "_loc", "_carry")


def carry_next(df: DataFrame, key: str, order, chunk: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the first non-null ``value`` strictly after each row within its key."""
    rev = [F.col(c).desc() for c in order]
    w = Window.partitionBy(key, chunk).orderBy(*rev).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn("_val", value).withColumn("_loc", F.last("_val", ignorenulls=True).over(w))
    first_in = d.groupBy(key, chunk).agg(F.min_by("_val", F.when(F.col("_val").isNotNull(), F.struct(*order))).alias("_cf"))
    wc = Window.partitionBy(key).orderBy(F.col(chunk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = first_in.select(key, chunk, F.last("_cf", ignorenulls=True).over(wc).alias("_carry"))
    d = d.join(carry, [key, chunk], "left")
    return d.withColumn(name, F.coalesce("_loc", "_carry")).drop("_val", "_loc", "_carry")
