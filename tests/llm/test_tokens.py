"""Packing and encoding against the tokenizer libraries."""

import os

import numpy as np
import pytest

from tidepool.llm import packing, pieces
from tidepool.llm.word_ids import BytePieces, MarkedPieces

TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "don't stop", "x\ty  z", "日本 語 😀", "a▁b ▁", "end <|endoftext|> of", "é ﬁ\x00 1234",
         "word " * 3000, "x" * 5000, "a \x85b c"]


def byte_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def marked_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_word_tables_give_the_ids_of_whole_texts():
    table = BytePieces(byte_model())
    table.most = 3
    for text in TEXTS * 2:
        assert np.frombuffer(table.encode(text), table.dtype).tolist() == table.model.encode(text or "", add_special_tokens=False).ids
    table = MarkedPieces(marked_model())
    for text in TEXTS:
        assert np.frombuffer(table.encode(text), table.dtype).tolist() == table.model.encode(text or "")


def test_encoding_round_trip(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(df, marked_model()), marked_model()).collect()}
    model = MarkedPieces(marked_model()).model
    for i, text in enumerate(TEXTS):
        ids = [1, *model.encode(text or ""), 2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].decoded == model.decode(ids)


@pytest.mark.parametrize("targets", [None, {"a": 3, "b": 1}])
def test_packing_places_every_token_once(spark, targets):
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(TEXTS * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = packing.pack(df, byte_model(), length=64, window=2, targets=targets).collect()
    places = sorted(r.sequence_id * 64 + r.offset + k for r in got for k in range(r.length))
    assert places == list(range(len(places))) and all(r.offset + r.length <= 64 for r in got)
    model = BytePieces(byte_model()).model
    for i, text, _ in rows:
        mine = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u2").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0] and mine[0].doc_tokens == len(ids)
    assert packing.pack(df.limit(0), byte_model()).count() == 0


def test_windows_keep_the_mixture():
    totals = {"a": 6000, "b": 2000, "c": 500}
    table = packing.shares(totals, {"a": 1, "b": 1})
    assert table[table["s0"] == 0].set_index("source")["q"].to_dict() == {"a": 2000, "b": 2000}
    spans = {k: [tuple(map(int, r[1:])) for r in packing.shares(totals, None).itertuples(index=False) if r[0] == k] for k in totals}
    sent = {k: [0] * 9 for k in totals}
    for source, total in totals.items():
        for _, n, place in packing.runs_of(0, total, spans[source], 1000):
            sent[source][place // 1000] += n
    assert all(abs(n - 1000 * totals[k] / 8500) <= 1 for k in totals for n in sent[k][:8])
