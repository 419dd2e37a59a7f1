"""Join helpers: the size-checked broadcast and the bucketed band join against a plain theta join."""

import random

from pyspark.sql import functions as F

from tidepool.operators.joins import band_join, validity_ranges, as_of_join


def test_band_join_equals_theta_join(spark):
    rnd = random.Random(7)
    # one hot key holds most rows, as skewed keys do
    left = [(rnd.choice(["hot"] * 8 + ["a", "b"]), rnd.randrange(0, 10_000) * 1000) for _ in range(300)]
    right = [(rnd.choice(["hot"] * 8 + ["a", None]), rnd.randrange(0, 10_000) * 1000) for _ in range(300)]
    lf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "lid long, k string, lu long")
    rf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(right)], "rid long, k string, ru long")
    got = band_join(lf, rf, ["k"], "lu", "ru", -0.5, 0.25).select("lid", "rid").collect()
    want = [(i, j) for i, (k1, t1) in enumerate(left) for j, (k2, t2) in enumerate(right)
            if k1 == k2 and k2 is not None and -500_000 <= t2 - t1 <= 250_000]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_as_of_join_picks_the_version_in_force(spark):
    versions = spark.createDataFrame([("EUR", 1, "2020-01-01 00:00:00"), ("EUR", 2, "2020-01-02 00:00:00"),
                                      ("USD", 3, "2020-01-01 12:00:00")], "c string, v int, f string") \
        .withColumn("f", F.col("f").cast("timestamp"))
    rows = spark.createDataFrame([(1, "EUR", "2019-12-31 00:00:00"), (2, "EUR", "2020-01-01 05:00:00"),
                                  (3, "EUR", "2020-01-02 00:00:00"), (4, "USD", "2020-01-03 00:00:00"),
                                  (5, "GBP", "2020-01-03 00:00:00")], "id int, c string, t string") \
        .withColumn("t", F.col("t").cast("timestamp"))
    ranges = validity_ranges(versions, ["c"], "f").select(F.col("c").alias("vc"), "v", "_from_us", "_to_us")
    out = as_of_join(rows, ranges, ["c"], ["vc"], F.unix_micros("t"))
    assert sorted((r["id"], r["v"]) for r in out.collect()) == [(1, None), (2, 1), (3, 2), (4, 3), (5, None)]
