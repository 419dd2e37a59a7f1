"""Periodic runs against a search of every period at every word."""

import random
import re

import pytest

from tidepool.llm import periodic_runs


def every_run(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def kept(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "é é\té\x0bé é é", "\x85 \x85 \x85 \x85 \x85 \x85", "a b " * 3 + "a", "x" * 5000, "a " * 3000]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([10, 60, 400, 1500]):
            block = rng.choices("abc" if rng.random() < 0.5 else [f"w{i}" for i in range(50)], k=rng.choice([1, 2, 3, 7, 20, 90]))
            words += (block * rng.randint(1, 9))[:rng.randint(1, 700)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("tile", [32, 256, periodic_runs.TILE])
def test_runs_and_collapsed_texts_equal_a_full_search(spark, tile):
    texts = made_texts()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, period int")
    got = {r.doc_id: r for r in periodic_runs.collapse(df, tile=tile).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = every_run(words)
        assert got[i].n == len(words) and [tuple(r) for r in got[i].runs] == want, i
        assert got[i].collapsed == " ".join(kept(words, want))


def test_rows_without_an_id_or_with_a_shared_one(spark):
    texts = ["a " * 9, "b c " * 9, None, "a " * 9, "plain words"]
    df = spark.createDataFrame([(i, t) for i in (None, 7) for t in texts], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.collapsed, len(r.runs)) for r in periodic_runs.collapse(df).collect())
    assert got == [(i, t, n) for i in (0, 7) for t, n in [("", 0), ("a", 1), ("a", 1), ("b c", 1), ("plain words", 0)]]
    assert periodic_runs.summary(periodic_runs.collapse(df.limit(0))).count() == 0


def test_summary_picks_the_run_of_most_periods(spark):
    # 13/3 of a period beat 4; of two equal runs, the first counts.
    text = "x y " * 4 + "q " + "a b c " * 4 + "a r " + "d e f " * 4 + "d"
    row = periodic_runs.summary(periodic_runs.collapse(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 9, 13, 3, 4333)
    none = periodic_runs.summary(periodic_runs.collapse(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
