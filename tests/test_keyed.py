"""User keyed processors on streams: event-time order, timers, and state that outlives a restart."""

import os
import tempfile
from unittest.mock import MagicMock

from pyspark.sql import Row
from pyspark.sql.types import LongType, StringType, StructType

from sqlcheck import odd_root
from tidepool.operators import keyed
from tidepool.operators.keyed import KeyedProcessor, process_keyed
from tidepool.plans import visits
from tidepool.streaming.jobs import run_to_sink


DAY = 86_400_000


def run(spark, folder, base, processor, schema, out, order, close=True, delay="1 hour"):
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    got, _ = run_to_sink(stream, lambda s: process_keyed(s, "k", "t", order, processor, out, delay), "t", base, close)
    return sorted(tuple(r) for r in got.collect())


def test_timers_fire_before_rows_at_their_time(spark):
    # defined here so that it travels to the Python workers by value
    class CountThenReport(KeyedProcessor):
        """Counts rows; the first row after a report arms a timer 5 ms later that reports the count."""

        fields = "n long, armed boolean"

        def process(self, ctx, row):
            ctx.state["n"] = (ctx.state["n"] or 0) + 1
            if not ctx.state["armed"]:
                ctx.state["armed"] = True
                ctx.register_timer(row["t"] + 5)

        def on_timer(self, ctx, t):
            ctx.emit(ctx.key, t, ctx.state["n"])
            ctx.state["armed"] = False

    folder, base = tempfile.mkdtemp(prefix="keyed-"), tempfile.mkdtemp(prefix="state-")
    # Files bring the rows out of order.
    for rows in ([("a", 6), ("a", 0), ("b", 1)], [("a", 20), ("a", 3), ("a", 5), ("c", None)]):
        rows = [(k, None if t is None else DAY + t) for k, t in rows]
        spark.createDataFrame(rows, "k string, t long").coalesce(1).write.mode("append").parquet(folder)
    got = run(spark, folder, base, CountThenReport(), "k string, t long", "k string, at long, n long", [])
    got = [(k, t - DAY, n) for k, t, n in got]
    # a: timer at 5 sees rows 0 and 3; row 5 re-arms for 10, seeing rows 5 and 6; row 20 arms 25 (end of input)
    assert got == [("a", 5, 2), ("a", 10, 4), ("a", 25, 5), ("b", 6, 1)]


def test_large_ids_and_single_timers(spark):
    class Echo(KeyedProcessor):
        def process(self, ctx, row):
            ctx.delete_timer(row["t"] + 1)
            for _ in range(2):
                ctx.register_timer(row["t"] + 1)
            ctx.emit(row["id"], None)

        def on_timer(self, ctx, t):
            ctx.emit(None, t)

    folder, base = tempfile.mkdtemp(prefix="keyed-"), tempfile.mkdtemp(prefix="state-")
    spark.createDataFrame([("a", 1, 2**60 + 1), ("a", 5, None)], "k string, t long, id long").write.mode("append").parquet(folder)
    stream = lambda: spark.readStream.schema("k string, t long, id long").parquet(folder)
    got, _ = run_to_sink(stream, lambda s: process_keyed(s, "k", "t", ["id"], Echo(), "id long, at long", "1 hour"), "t", base, True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(2**60 + 1, None), (None, 2), (None, None), (None, 6)], key=str)


def test_a_restarted_stream_gives_the_reports_of_one_run(spark):
    root, base = tempfile.mkdtemp(prefix="visits-"), tempfile.mkdtemp(prefix="state-")
    log = spark.read.parquet(os.path.join(odd_root(), "url_visits.parquet"))
    cuts = [0, *log.approxQuantile("visit_id", [0.3, 0.7], 0), 1e18]
    seen = []
    for low, high in zip(cuts, cuts[1:]):
        log.where(f"visit_id >= {low} and visit_id < {high}").coalesce(1).write.mode("append").parquet(f"{root}/url_visits.parquet")
        seen.append(visits.periodic_count_stream(spark, root, base).count())
    assert seen == sorted(seen) and 0 < seen[1] < seen[2]
    want = sorted(tuple(r) for r in visits.periodic_count_ttl(spark, odd_root()).collect())
    streamed = sorted(tuple(r) for r in visits.periodic_count_stream(spark, root, base).collect())
    # What the watermark has not passed yet is still to come.
    assert set(streamed) < set(want) and len(streamed) == len(set(streamed))
    whole = visits.periodic_count_stream(spark, odd_root())
    assert sorted(tuple(r) for r in whole.collect()) == want


def test_gate_stream_equals_the_range_join(spark):
    got, want = visits.process_keyed(spark, odd_root()), visits.visits_timed_gate(spark, odd_root())
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect())) != []


def test_waiting_rows_take_one_entry_per_block(monkeypatch):
    class Echo(KeyedProcessor):
        def process(self, ctx, row):
            ctx.emit(row["k"], row["t"], row["id"])

    monkeypatch.setattr(keyed, "BLOCK", 4)
    schema = StructType().add("k", StringType()).add("t", LongType()).add("id", LongType())
    logic = keyed._InOrder(Echo(), [], schema, "t", ["id"], schema.names, True)
    handle = MagicMock()
    handle.getValueState.return_value.get.return_value = None
    logic.init(handle)
    rows = [("a", t, None if t == 3 else 2**60 + t) for t in (5, 3, 9, 1, 5, 7)]
    list(logic.handleInputRows(("a",), (Row("k", "t", "id", "at_")(*row, None) for row in rows), None))
    entries = handle.getListState.return_value.appendList.call_args[0][0]
    assert len(entries) == 2
    handle.getListState.return_value.get.return_value = iter(entries)
    out = logic.handleExpiredTimer(("a",), MagicMock(getCurrentWatermarkInMs=lambda: 7), None)
    assert list(map(tuple, out)) == sorted({row for row in rows if row[1] <= 7}, key=lambda row: row[1])
    assert handle.getListState.return_value.put.call_args[0][0] == [(["a"], [9], [2**60 + 9])]
