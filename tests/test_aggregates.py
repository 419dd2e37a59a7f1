"""Users' own aggregates, and aggregates over a key's last rows, for any parting of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators.aggregates import Aggregate, aggregate
from tidepool.operators.counting import over_last_n


@pytest.mark.parametrize("parts", [1, 7])
def test_own_aggregate_is_the_same_for_any_parting(spark, parts):
    # defined here so that it travels to the Python workers by value
    class TwoLargest(Aggregate):
        fields = "first long, second long, n long"

        def start(self):
            return [], 0

        def add(self, state, rows):
            return self.merge(state, (rows["x"].dropna().tolist(), len(rows)))

        def merge(self, a, b):
            return sorted(a[0] + b[0])[-2:], a[1] + b[1]

        def result(self, state):
            top = [None, None, *state[0]]
            return top[-1], top[-2], state[1]

    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 5]), rng.choice([None, 2**60 + rng.randint(0, 99)])) for _ in range(400)] + [("one", 1, None)]
    df = spark.createDataFrame(rows, "k string, g long, x long").repartition(parts)
    got = {(r.k, r.g): (r.first, r.second, r.n) for r in aggregate(df, ["k", "g"], ["x"], TwoLargest()).collect()}
    want = {}
    for key in {r[:2] for r in rows}:
        mine = [r[2] for r in rows if r[:2] == key]
        top = [None, None, *sorted(x for x in mine if x is not None)]
        want[key] = (top[-1], top[-2], len(mine))
    assert got == want
    assert aggregate(df.limit(0), ["k"], ["x"], TwoLargest()).count() == 0


@pytest.mark.parametrize("block", [1, 5, 8, 4096])
def test_last_rows_over_blocks(spark, block):
    values = [random.Random(3).randint(-9, 9) for _ in range(60)]
    df = spark.createDataFrame([("k", i + 1, v) for i, v in enumerate(values)] + [("z", 1, 4)], "k string, pos long, v long")
    got = {(r.k, r.pos): (r.s, r.m) for r in over_last_n(df, ["k"], "pos", 5, {"s": F.sum("v"), "m": F.max("v")}, block).collect()}
    want = {("k", i + 1): (sum(w := values[max(0, i - 4):i + 1]), max(w)) for i in range(60)} | {("z", 1): (4, 4)}
    assert got == want
