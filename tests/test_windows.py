"""Windows over keys that rows seldom share: their groups must not meet in ever larger tasks."""

import pytest

from tidepool.operators.windows import Agg, hop_agg, hop_distinct, hop_histogram


@pytest.mark.parametrize("counts", [
    lambda df: hop_agg(df, "ts", "60 seconds", "15 seconds", ["kind"], [Agg("n", "distinct", "id")], many="user"),
    lambda df: hop_histogram(df, "ts", "60 seconds", "15 seconds", ["kind"], "user", "users", "id"),
    lambda df: hop_distinct(df, "ts", "60 seconds", "20 seconds", [], "user", "users")], ids=["counts", "maps", "distinct"])
def test_small_partitions_are_not_merged(spark, counts):
    df = spark.range(1000).selectExpr("id", "id % 7 as user", "string(id % 2) as kind", "timestamp_seconds(id) as ts")
    assert counts(df).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_for_windows_are_not_shuffled(spark):
    """Each pane is copied to all its windows; those copies must be merged in the task that makes them."""
    df = spark.range(1000).selectExpr("id", "id % 7 as item", "timestamp_seconds(id) as ts")
    counts = hop_agg(df, "ts", "1 hour", "5 minutes", ["item"], [Agg("n", "distinct", "id")])
    above, found, _ = counts._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert found and "Exchange" not in above


def test_null_keys_and_repeated_ids(spark):
    rows = [(1, None, 10), (1, None, 10), (2, None, 70), (3, 5, 70), (4, 5, 130)]
    df = spark.createDataFrame(rows, "id long, item long, t long").selectExpr("id", "item", "timestamp_seconds(t) as ts")
    counts = hop_agg(df, "ts", "2 minutes", "1 minute", ["item"], [Agg("n", "distinct", "id")])
    got = {(r.item, r.s, r.n) for r in counts.selectExpr("item", "unix_seconds(window_start) as s", "n").collect()}
    assert got == {(None, -60, 1), (None, 0, 2), (None, 60, 1), (5, 0, 1), (5, 60, 2), (5, 120, 1)}
