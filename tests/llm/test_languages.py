"""Language prediction on made-up languages, measured on rows that taught nothing."""

import random

import numpy as np

from tidepool.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "keit"], "cc": ["да", "не", "по", "ста"]}


def made_text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))).capitalize() + rng.choice(["", ",", "!"]) for _ in range(n))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    rows = [(i, made_text(rng, lang := "aabbcc"[i % 3 * 2:][:2], rng.randint(3, 60)), lang if i % 7 else None, i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = languages.fit(docs.where("doc_id % 4 != 0"), examples=150)
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(1000, None), (1001, ""), (1002, "12 ½ ... _"), (None, "ungkeit"), (None, "ungkeit"), (1003, "lomitu " * 200_000)]
    got = languages.predict(docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string")), model).collect()
    new = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    assert len(new) == 225 and np.mean([r.lang_pred == "aabbcc"[r.doc_id % 3 * 2:][:2] for r in new]) >= 0.99
    assert np.mean([r.sure for r in new]) > 0.9 and all(0 < r.score <= 1 for r in new)
    rest = {r.doc_id: r.lang_pred for r in got if r.doc_id is None or r.doc_id >= 1000}
    assert len(got) == 906 and rest == {1000: "und", 1001: "und", 1002: "und", None: "bb", 1003: "aa"}


def test_no_languages_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, "some text", "aa")], "doc_id long, text string, lang string")
    model = languages.fit(docs)
    assert [(r.lang_pred, r.score) for r in languages.predict(docs, model).collect()] == [("und", 0.0)] * 2
    assert languages.predict(docs.limit(0), model).count() == 0


def test_long_texts_give_the_groups_of_the_whole(monkeypatch):
    text = made_text(random.Random(1), "aa", 300)
    whole = np.bincount(np.concatenate(list(languages.groups(text))), minlength=1 << languages.BITS)
    monkeypatch.setattr(languages, "SPAN", 100)
    assert (np.bincount(np.concatenate(list(languages.groups(text))), minlength=1 << languages.BITS) == whole).all()


def test_cutoff_keeps_wrong_answers_rare():
    rng = np.random.default_rng(3)
    model = languages.Model(["aa", "bb"])
    model.vectors[:2] = [[1] + [0] * (languages.SIZE - 1), [-1] + [0] * (languages.SIZE - 1)]
    model.weights[:, 0] = [3, -3]
    # The further a text is from the middle, the surer its language.
    share = rng.random(2000).astype(np.float32)
    truth = (rng.random(2000) > 1 / (1 + np.exp(-4 * (2 * share - 1)))).astype(int)
    examples = [(np.array([0, 1]), np.array([s, 1 - s], np.float32), int(t)) for s, t in zip(share, truth)]
    model.calibrate(examples, 0.05)
    odds = model.probabilities(np.array([s @ model.vectors[r] for r, s, _ in examples]))
    sure = odds.max(1) >= model.cutoff
    assert 0 < sure.mean() < 1 and (odds.argmax(1) != truth)[sure].mean() <= 0.05
    assert abs(odds.max(1).mean() - (odds.argmax(1) == truth).mean()) < 0.03
