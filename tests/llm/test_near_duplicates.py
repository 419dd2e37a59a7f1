"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pandas as pd
import pytest

from tidepool.llm.components import component_ids
from tidepool.llm.near_duplicates import links_within, near_duplicates


def expected(rows, width, percent=80):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, width):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "ONE two"), (7, "É é"), (8, "é É"), (9, "a a a a a a a a")]
    for base in range(12):
        text = rng.choices(words, k=rng.choice([6, 30, 200]))
        for _ in range(12):  # copies that differ from the base, and more from one another
            copy = [rng.choice(words) if rng.random() < 0.05 / width * 2 else w for w in text]
            rows.append((len(rows) + 1, " ".join(copy)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, width=width).collect()}
    assert got == expected(rows, width)


def test_links_between_parts_of_a_large_block():
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(9), rng.choice([4, 5, 6]))) for _ in range(1_300)]
    parts = [rng.randrange(40) for _ in sets]
    found = links_within(pd.DataFrame({"id": range(len(sets)), "component_id": parts, "shingles": [np.array(s) for s in sets]}), 80)
    alike = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    assert all(alike(set(sets[a]), set(sets[b])) for a, b in zip(found["a"], found["b"]))
    distinct = {(p, frozenset(s)) for p, s in zip(parts, sets)}
    near = {s: [t for t in {t for _, t in distinct} if alike(s, t)] for _, s in distinct}
    having = {s: {p for p, t in distinct if t == s} for _, s in distinct}
    want = {(p, q) for p, s in distinct for t in near[s] for q in having[t] if p < q}
    assert sorted(tuple(sorted((parts[a], parts[b]))) for a, b in zip(found["a"], found["b"])) == sorted(want)


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(df).collect()) == [(3, 3), (5, 3), (5, 3)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    got = {r.id: r.component_id for r in component_ids(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}
