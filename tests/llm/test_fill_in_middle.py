"""Fill-in-middle examples against plain string work, and back to the texts they came from."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidepool.llm import fill_in_middle

TEXTS = [None, "", "a", " ", "<P> in the text", "a <M", "<S", "don't stop 12", "é ﬁ\x00 日本 語😀 abc", "a\r\nb\n", "word, " * 5000, "x" * 30_000]


def example(key, text):
    """Made with regular expressions and slices; never plain by chance."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digits = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    one, two, _, order = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text or ""
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if order % 100 < 20 else "psm"
    start = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(units), form, len(prefix), len(middle), f"{start}<M>{middle}"


def test_examples_and_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle.arrange(df, plain=0).withColumn("again", fill_in_middle.restored("output", "form")).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"} and len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == example(r.doc_id, text) and r.again == (text or "")
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()


def test_shares_of_forms_and_odd_ids(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text here").alias("text"))
    got = {r.form: r["count"] for r in fill_in_middle.arrange(df).groupBy("form").count().collect()}
    assert abs(got["plain"] - 400) < 80 and abs(got["spm"] - 720) < 100
    odd = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(r["count"] for r in fill_in_middle.arrange(odd).groupBy("doc_id", "output").count().collect()) == [2, 2]
    assert fill_in_middle.arrange(odd.limit(0)).count() == 0


def test_sentinels_that_could_be_misread_are_refused(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for bad in (("<P>", "<P>", "<M>"), ("aa", "ab", "ac"), ("<P>", "[S]", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle.arrange(df, sentinels=bad)
