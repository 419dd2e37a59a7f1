"""Stages of the corpus pipeline on made-up documents without ids or with shared ones."""

import random
import re

import corpus_pipeline


def test_rejections_reach_rows_without_an_id_and_rows_that_share_one(spark, tmp_path):
    rng = random.Random(3)
    text = lambda *more: " ".join([*rng.choices([f"w{i}" for i in range(500)], k=40), *more])
    rows = [(i, text("vile", "nasty") if i % 4 == 0 else text(), "en") for i in range(10, 410)]
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, copy, toxic = text(), text(), text("vile", "nasty")
    odd = [(None, "too short", "en"), (None, toxic, "en"), (None, good, "en"), (5, copy, "en"), (5, copy, "en"), (None, copy, "en"), (6, "short", "en"), (6, text(), "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    left = lambda stage: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).where("doc_id is null or doc_id < 10").collect())
    want = lambda *gone: sorted((i or 0, t) for i, t, _ in odd if t not in gone)
    assert left(corpus_pipeline.good_quality) == want("too short", "short")
    assert left(corpus_pipeline.not_toxic) == want(toxic)
    assert left(corpus_pipeline.one_of_each_group) == sorted([*want(copy), (5, copy)])


def test_documents_stay_where_they_are_when_copies_go(spark, capsys):
    docs = spark.createDataFrame([(i, f"one text of {i // 2} words or more") for i in range(8)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        left = corpus_pipeline.one_of_each_group(spark, docs, "")
        left.explain("formatted")
        assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if re.search(r"\brow#", columns)]
