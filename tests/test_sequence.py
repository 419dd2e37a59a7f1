"""The general matcher against a plain scan of each key, over slices of a few rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators.sequence import Step, match_rows


def _scan(rows, steps, within=None, apart=False, skip="next_row"):
    """Matches of (t, letter) rows as (first t, last t, rows): every start in turn, each step as long as it can be."""
    out, start = [], 0
    while start < len(rows):
        at = start
        fits = lambda n: (at < len(rows) and rows[at][1] in steps[n][0] and (within is None or rows[at][0] - rows[start][0] < within)
                          and not (apart and at > start and rows[at][1] == rows[start][1]))
        for n, (_, repeat) in enumerate(steps):
            if not fits(n):
                break
            at += 1
            while repeat and fits(n):
                at += 1
        else:
            out.append((rows[start][0], rows[at - 1][0], at - start))
            start = max(start + 1, {"next_row": 0, "past_last": at, "to_last": at - 1}[skip])
            continue
        start += 1
    return out


def _match(spark, keyed, steps, apart=False, **options):
    rows = [(k, t, t, x) for k, found in keyed.items() for t, x in found]
    df = spark.createDataFrame(rows, "who string, t long, id long, x string")
    made = [Step(F.col("x").isin(*letters), repeat) for letters, repeat in steps]
    got = match_rows(df, "who", "t", "id", made, apart="x" if apart else None, slice_ms=7, **options).collect()
    assert all((r["first_ms"], r["last_ms"]) == (r["first_id"], r["last_id"]) for r in got)
    return sorted((r["who"], r["first_id"], r["last_id"], r["row_count"]) for r in got)


def test_three_failures_skip_modes(spark):
    rows = {"u": list(enumerate("ffffoffff"[:8]))}
    steps = [("f", False)] * 3
    assert _match(spark, rows, steps) == [("u", 0, 2, 3), ("u", 1, 3, 3), ("u", 5, 7, 3)]
    assert _match(spark, rows, steps, skip="past_last") == [("u", 0, 2, 3), ("u", 5, 7, 3)]
    assert _match(spark, rows, steps, skip="to_last") == [("u", 0, 2, 3), ("u", 5, 7, 3)]


def test_greedy_repeat_and_time_limit(spark):
    rows = {"u": [(0, "a"), (1, "b"), (2, "b"), (9, "b"), (10, "c")]}
    steps = [("a", False), ("b", True)]
    assert _match(spark, rows, steps) == [("u", 0, 9, 4)]
    assert _match(spark, rows, steps, within_ms=5) == [("u", 0, 2, 3)]


@pytest.mark.parametrize("steps, options", [
    ([("ab", False), ("b", True), ("ac", False)], {"skip": "to_last"}),
    ([("a", True), ("b", True)], {"skip": "past_last"}),
    ([("abc", False), ("ab", True), ("c", True)], {"within_ms": 9}),
    ([("abc", False), ("abc", True)], {"within_ms": 12, "apart": True}),
    ([("ab", True), ("bc", False), ("ac", True)], {"skip": "past_last", "within_ms": 20}),
    ([("abc", True)], {"apart": True, "skip": "past_last"}),
])
def test_random_rows(spark, steps, options):
    rng = random.Random(5)
    keyed = {}
    for k in range(12):
        times = sorted(rng.sample(range(150), rng.choice([1, 5, 60, 120])))
        keyed[f"k{k}"] = [(t, rng.choices("abc", [5, 4, 1])[0]) for t in times]
    want = dict(within=options.get("within_ms"), apart=options.get("apart", False), skip=options.get("skip", "next_row"))
    assert _match(spark, keyed, steps, **options) == sorted((k, *m) for k, rows in keyed.items() for m in _scan(rows, steps, **want))


def test_no_rows_and_rows_without_key_or_time(spark):
    df = spark.createDataFrame([(None, 1, 1), ("u", None, 2)], "who string, t long, id long")
    assert match_rows(df, "who", "t", "id", [Step(F.lit(True))], skip="past_last").count() == 0


def test_many_small_groups_are_not_handed_over_one_by_one(spark):
    rows = spark.range(4000).selectExpr("concat('k', id % 2000) who", "id div 2000 * 10 t", "id")
    found = match_rows(rows, "who", "t", "id", [Step(F.lit(True)), Step(F.lit(True))], skip="past_last", slice_ms=10)
    assert sorted((r.who, r.first_id, r.last_id) for r in found.collect()) == sorted((f"k{i}", i, i + 2000) for i in range(2000))
    plan = found._jdf.queryExecution().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
