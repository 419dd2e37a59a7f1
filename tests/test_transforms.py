"""Row-preserving jobs keep every row: redistribution modes, per-task mapping, routing."""

from pyspark.sql import functions as F

from sqlcheck import odd_root
from tidepool.plans import behavior, visits
from tidepool.sources.tables import read_table


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rebalance_modes_keep_rows(spark):
    cols = ["log_id", "user_id", "item_id", "category_id", "behavior", "ts_ms"]
    raw = _multiset(read_table(spark, odd_root(), "behavior_log"), cols)
    for mode in ("key", "rebalance", "rescale", "single"):
        out = behavior.rebalance_by_key(spark, odd_root(), mode, 4)
        assert _multiset(out, cols) == raw
        tasks = {r["task"] for r in out.select("task").distinct().collect()}
        assert tasks <= set(range(4))
        if mode == "single":
            assert tasks == {0}
    keyed = behavior.rebalance_by_key(spark, odd_root(), "key", 4)
    assert keyed.groupBy("item_id").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
    copies = behavior.rebalance_by_key(spark, odd_root(), "broadcast", 4)
    assert copies.count() == 4 * len(raw)
    assert copies.groupBy("task").count().count() == 4


def test_map_partitions_and_routes(spark):
    out = visits.map_partitions_setup(spark, odd_root())
    raw = read_table(spark, odd_root(), "url_visits")
    assert out.count() == raw.count()
    bad = out.join(raw.dropDuplicates(["visit_id"]), "visit_id").where(
        ~F.col("url_upper").eqNullSafe(F.upper("url")))
    assert bad.count() == 0
    routed = behavior.split_routes(spark, odd_root())
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == raw.sparkSession.read.parquet(f"{odd_root()}/behavior_log.parquet").count()
