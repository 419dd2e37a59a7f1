"""User logic with keyed state and event-time timers over streams.

State, timers and checkpoints are those of Spark's ``transformWithState``, so a
restarted stream goes on where it stopped.  Rows may arrive out of order: each waits in
its key's state until the watermark has passed it, and then meets the user's
``KeyedProcessor`` in event-time order, between the timers due before and after it.
A key's state thus holds its rows of the watermark's delay and what the processor
keeps; a key that keeps nothing leaves no state behind.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import ArrayType, StructField, StructType

#: Rows at this time only move the watermark: they end a stream and reach no processor.
END_MS = 253_370_764_800_000
#: Waiting rows that are stored as one entry of a key's state, column by column: each entry costs a call.
BLOCK = 10_000


class Context:
    """What a processor sees: the key, its stored fields, timers and the output.

    A key has at most one timer for a time, however often it is registered;
    deleting a timer that isn't set does nothing.
    """

    def __init__(self, key, state: dict, timers: list[int]):
        self.key, self.state, self.timers, self.out = key, state, set(timers), []

    def register_timer(self, t: int) -> None:
        self.timers.add(t)

    def delete_timer(self, t: int) -> None:
        self.timers.discard(t)

    def emit(self, *values) -> None:
        self.out.append(values)


class KeyedProcessor:
    """Override ``process`` (one row) and ``on_timer`` (one due timer).

    ``fields`` declares what is stored for a key; all of it is null at first.
    """

    fields = ""

    def process(self, ctx: Context, row: Row) -> None:
        raise NotImplementedError

    def on_timer(self, ctx: Context, t: int) -> None:
        pass


class _InOrder(StatefulProcessor):
    """Hands a key's rows and timers to a processor as the watermark passes them."""

    def __init__(self, processor: KeyedProcessor, fields: list[str], rows: StructType, ts: str, order: list[str], output: list[str],
                 distinct: bool):
        self.processor, self.fields, self.schema, self.ts, self.order, self.output, self.distinct = processor, fields, rows, ts, order, output, distinct

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", StructType([StructField(f.name, ArrayType(f.dataType)) for f in self.schema]))
        self.kept = handle.getValueState("kept", ", ".join(filter(None, [self.processor.fields, "timers_ array<long>"])))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        at, width = self.schema.names.index(self.ts), len(self.schema)
        new = [row[:width] for row in rows]
        self.waiting.appendList(_blocks(new))
        self.handle.registerTimer(min(row[at] for row in new))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        names = self.schema.names
        at, *order = [names.index(c) for c in (self.ts, *self.order)]
        found = [row for block in self.waiting.get() for row in zip(*block)]
        rows = list(dict.fromkeys(found)) if self.distinct else found
        due = sorted((r for r in rows if r[at] <= now), key=lambda r: (r[at], *[(r[i] is not None, r[i]) for i in order]))
        before = self.kept.get()
        stored = before or (*[None] * len(self.fields), [])
        named = Row(*names)
        ctx = Context(key[0], dict(zip(self.fields, stored)), stored[-1])
        for row in [*due, None]:
            upto = now if row is None else row[at]
            while ctx.timers and (t := min(ctx.timers)) <= upto:
                ctx.timers.discard(t)
                self.processor.on_timer(ctx, t)
            if row is not None:
                self.processor.process(ctx, named(*row))
        later = [r for r in rows if r[at] > now]
        if later and len(later) < len(found):
            self.waiting.put(_blocks(later))
        elif found and not later:
            self.waiting.clear()
        values = tuple(ctx.state.get(f) for f in self.fields)
        if ctx.timers or any(v is not None for v in values):
            self.kept.update((*values, sorted(ctx.timers)))
        elif before:
            self.kept.clear()
        if later or ctx.timers:
            self.handle.registerTimer(min([row[at] for row in later] + list(ctx.timers)))
        return map(Row(*self.output), *zip(*ctx.out)) if ctx.out else iter(())

    def close(self) -> None:
        pass


def _blocks(rows: list[tuple]) -> list[tuple]:
    """The columns of every ``BLOCK`` rows."""
    return [tuple(map(list, zip(*rows[i:i + BLOCK]))) for i in range(0, len(rows), BLOCK)]


def process_keyed(stream: DataFrame, key: str, ts_ms: str, order: list[str], processor: KeyedProcessor, schema: str, delay: str,
                  distinct: bool = False) -> DataFrame:
    """Run a processor over the rows of a stream, per key in (``ts_ms``, *order) order; its outputs match ``schema``.

    A timer at ``T`` fires before rows at or after ``T``.  Rows that come more than
    ``delay`` after later ones are dropped, and so are rows without a time.  Two inputs are
    read as one stream with a column that tells them apart.  Columns must be numbers, texts or booleans.
    With ``distinct``, rows that are equal in all columns count once.
    The query must keep its state in RocksDB, see ``streaming.jobs.run_to_sink``.
    """
    spark = stream.sparkSession
    fields = spark.createDataFrame([], processor.fields).columns if processor.fields else []
    output = StructType.fromDDL(schema)
    timed = (stream.where(F.col(ts_ms).isNotNull()).withColumn("at_", F.timestamp_millis(ts_ms)).withWatermark("at_", delay)
             # On the event time, so that it isn't moved before the watermark.
             .where(F.col("at_") < F.timestamp_millis(F.lit(END_MS))))
    logic = _InOrder(processor, fields, stream.schema, ts_ms, list(order), output.names, distinct)
    return timed.groupBy(key).transformWithState(logic, output, "append", "eventtime")
