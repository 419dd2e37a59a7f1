"""Change feeds applied to keyed tables.

A change is an upsert (``op`` r, c or u with an ``after`` row) or a delete
(``op`` d with a ``before`` row).  Per key, a change's precombine value is the
row's ``ts`` (``after.ts`` for upserts, ``before.ts`` for deletes).  An upsert
is accepted when its value is not below the largest value of all earlier
changes of the key; a delete always removes the row and keeps its value, so an
older update cannot revive the row.

That rule needs only the running maximum of earlier values per key, so the
whole replay is a two-level prefix scan plus one ``max_by`` aggregate: no key's
history is gathered into one task or list.  The state kept per key (live or
deleted, current value, winning row) is also what a compacted base snapshot
stores, so pending changes can be applied on top of a base later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.lateness import prefix_max
from tidepool.sources.json import is_object, parsed

ROW_FIELDS = [("order_id", "bigint"), ("order_date", "ts"), ("customer_name", "string"), ("price", "decimal(10,5)"),
              ("product_id", "int"), ("order_status", "boolean"), ("ts", "ts")]


def _row(v: Column, side: str) -> Column:
    base = f"$.{side}"
    fields = []
    for name, kind in ROW_FIELDS:
        path = f"{base}.{name}"
        if kind == "ts":
            c = F.timestamp_millis(F.try_variant_get(v, path, "bigint"))
        elif kind.startswith("decimal"):
            c = F.try_variant_get(v, path, "string").try_cast(kind)
            c = F.coalesce(c, F.try_variant_get(v, path, kind))
        else:
            c = F.try_variant_get(v, path, kind)
        fields.append(c.alias(name))
    obj = F.coalesce(F.schema_of_variant(F.try_variant_get(v, base, "variant")).startswith("OBJECT"), F.lit(False))
    return F.when(obj, F.struct(*fields))


def decode(changes: DataFrame, value: str = "msg_value", keep_invalid: bool = False) -> DataFrame:
    """Unpack change envelopes: op, typed before/after rows, source database and table, times.

    Tombstones (null values) and values that are not JSON objects are left
    out (``count_skipped`` reports them); with ``keep_invalid`` they stay, with
    null fields.  The fields come out of ``inline``, below which Spark pushes no
    filter on them, so that each message is parsed once.
    """
    v = F.col("_v")
    fields = F.struct(
        is_object(v).alias("_ok"), F.try_variant_get(v, "$.op", "string").alias("op"),
        _row(v, "before").alias("before"), _row(v, "after").alias("after"),
        F.try_variant_get(v, "$.source.db", "string").alias("db_name"),
        F.try_variant_get(v, "$.source.table", "string").alias("table_name"),
        F.timestamp_millis(F.try_variant_get(v, "$.source.ts_ms", "bigint")).alias("operation_ts"),
        F.timestamp_millis(F.try_variant_get(v, "$.ts_ms", "bigint")).alias("change_ts"))
    out = changes.withColumn("_v", parsed(value)).select(*changes.columns, F.inline(F.array(fields)))
    if not keep_invalid:
        out = out.where("_ok")
    return out.withColumn("order_id", F.coalesce(F.col("after.order_id"), F.col("before.order_id"))).drop("_ok")


def count_skipped(changes: DataFrame, value: str = "msg_value") -> DataFrame:
    """Numbers of tombstones and of invalid (non-object) values."""
    v = parsed(value)
    return changes.agg(F.count(F.when(F.col(value).isNull(), 1)).alias("tombstones"),
                       F.count(F.when(F.col(value).isNotNull() & ~is_object(v), 1)).alias("invalid"))


def events(decoded: DataFrame, precombine=None) -> DataFrame:
    """Changes as events: ``_up`` (upsert or delete), ``_val`` precombine value, ``_row``.

    ``precombine`` maps a row struct column to its value; by default the row
    ``ts`` in epoch milliseconds.
    Changes with another or no ``op`` get a null ``_up`` and value: they never
    count, and ``replay`` leaves them out after its first shuffle.
    """
    pc = precombine or (lambda r: F.unix_millis(r["ts"]))
    up = F.col("op").isin("r", "c", "u")
    dele = F.col("op") == "d"
    return (decoded.withColumn("_up", F.when(up | dele, up))
            .withColumn("_val", F.when(up, pc(F.col("after"))).when(dele, pc(F.col("before"))))
            .withColumn("_row", F.when(up, F.col("after"))))


def effective(ev: DataFrame, key: str, seq: str) -> DataFrame:
    """The changes that count, with the largest earlier value in ``_prev``: deletes, and upserts not below it."""
    scanned = prefix_max(ev, seq, {"_prev": F.col("_val")}, inclusive=False, partition=[key])
    accepted = F.col("_prev").isNull() | (F.col("_val") >= F.col("_prev"))
    return scanned.where(F.col(key).isNotNull() & F.col("_up").isNotNull() & (~F.col("_up") | accepted))


def replay(ev: DataFrame, key: str, seq: str, extra=(), with_current: bool = True) -> DataFrame:
    """Per key: ``_live``, the current value ``_cur`` and the winning change (``_row``, ``seq``, extras).

    ``ev`` may start with base-state rows (carrying a smaller ``seq``) followed
    by changes.  ``with_current=False`` leaves out ``_cur``, which only a stored
    base snapshot needs.
    """
    last = F.max_by(F.struct(F.col("_up").alias("_live"), "_row", F.col(seq).alias(seq), *extra), F.col(seq))
    cur = [F.max("_prev").alias("_p"), F.max("_val").alias("_v")] if with_current else []
    state = effective(ev, key, seq).groupBy(key).agg(last.alias("_s"), *cur)
    out = state.select(key, "_s._live", "_s._row", F.col(f"_s.{seq}").alias(seq),
                       *[F.col(f"_s.{e}").alias(e) for e in extra], *(["_p", "_v"] if with_current else []))
    if not with_current:
        return out
    return out.withColumn("_cur", F.greatest("_p", "_v")).drop("_p", "_v")


def live_rows(state: DataFrame, extra=()) -> DataFrame:
    """The current rows of live keys, with the row's fields as columns."""
    return state.where("_live").select(*[F.col(f"_row.{n}").alias(n) for n, _ in ROW_FIELDS], *extra)


def state_as_events(state: DataFrame, key: str, seq: str, base_seq: int, extra=()) -> DataFrame:
    """A stored key state turned into one leading event, so new changes can be applied on top."""
    return state.select(key, F.col("_live").alias("_up"), F.col("_cur").alias("_val"), "_row",
                        F.lit(base_seq).cast("long").alias(seq), *extra)
