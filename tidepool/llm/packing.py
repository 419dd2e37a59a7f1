"""Packing documents into training sequences with a controlled mixture of sources.

Deficit round-robin in closed form.  Every source is a queue of its documents'
tokens.  A window is ``window`` sequences; in each window every queue may send
its target share of the tokens, and what rounding leaves it short is carried
into the next window.  The carried deficits are exact: after ``w`` windows a
queue has sent the whole part of its share of all tokens so far, so a token's
position in its queue alone tells its place in the packed stream.  Each task
packs its own documents from three numbers per queue, and deficits cross window
and partition borders without any task waiting for another.

Without ``targets`` each source's share is its share of the corpus, so that all
queues run dry together and every sequence but the last is full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.word_ids import BytePieces
from tidepool.session import work_path
from tidepool.sources.tables import read_table


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(id, source, part, start, n_tokens, ids): each document's ids as 16-bit bytes, ``end_id`` last.

    ``start`` counts the tokens of the same source before it in its partition ``part``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, part, sent = BytePieces(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u2").tobytes()
        for batch in batches:
            ids = [table.encode(t) + end for t in batch["text"]]
            sizes, starts = [len(x) // 2 for x in ids], []
            for source, size in zip(batch["source"], sizes):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + size
            yield pd.DataFrame({"id": batch["id"], "source": batch["source"], "part": part,
                                "start": starts, "n_tokens": sizes, "ids": ids})

    return docs.mapInPandas(run, "id long, source string, part int, start long, n_tokens long, ids binary")


def shares(totals: dict[str, int], targets: dict[str, float] | None) -> pd.DataFrame:
    """Spans of the packed stream, one row per span and source.

    Within a span the mixture is constant; a new span begins when a source runs
    dry and the others share its part.  Columns: source, ``q0`` (tokens it sent
    before the span), ``q`` (tokens it sends in it), ``s0`` and ``s`` (start and
    length of the span), ``below`` (tokens that sources before it send in it).
    """
    left, rows, s0 = {k: v for k, v in sorted(totals.items()) if v > 0}, [], 0
    weight = {k: max(float((targets or totals).get(k, 0)), 0.0) for k in left}
    while left:
        live = {k: weight[k] for k in left if weight[k] > 0} or {k: left[k] for k in left}
        dry = min(live, key=lambda k: (left[k] / live[k], k))
        turns = left[dry] / live[dry]
        sends = {k: left[k] if k == dry or targets is None else min(left[k], round(turns * w)) for k, w in live.items()}
        s, below = sum(sends.values()), 0
        for k, q in sends.items():
            if q:
                rows.append((k, totals[k] - left[k], q, s0, s, below))
                below += q
                left[k] -= q
        left = {k: v for k, v in left.items() if v}
        s0 += s
    return pd.DataFrame(rows, columns=["source", "q0", "q", "s0", "s", "below"])


def runs_of(first: int, size: int, spans: list[tuple[int, int, int, int, int]], window: int) -> list[tuple[int, int, int]]:
    """(offset in the run, length, place in the packed stream) of queue positions ``first`` to ``first + size``."""
    out, done = [], 0
    for q0, q, s0, s, below in spans:
        while done < size and q0 <= first + done < q0 + q:
            x = first + done - q0
            w = x * s // (q * window)  # the window in which this queue's share reaches position x
            while (w + 1) * window < s and _sent(w + 1, window, s, below + q) - _sent(w + 1, window, s, below) <= x:
                w += 1
            while w and _sent(w, window, s, below + q) - _sent(w, window, s, below) > x:
                w -= 1
            low, high = _sent(w, window, s, below), _sent(w, window, s, below + q)
            end = min((w + 1) * window, s)
            upto = _sent(w + 1, window, s, below + q) - _sent(w + 1, window, s, below) if end < s else q
            take = min(upto - x, size - done)
            ahead = (_sent(w + 1, window, s, below) if end < s else below) - low
            out.append((done, take, s0 + w * window + ahead + x - (high - low)))
            done += take
    return out


def _sent(windows: int, window: int, total: int, tokens: int) -> int:
    """Tokens sent after so many windows by queues that hold ``tokens`` of the span's ``total``."""
    return min(windows * window, total) * tokens // total


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         length: int = 1024, window: int = 256, end_id: int = 0, targets: dict[str, float] | None = None) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    Columns: id, start (tokens of the document before the piece), length, ids
    (16-bit little-endian bytes), doc_tokens, sequence_id, offset (place in the
    sequence).  Sequences have no gaps; only the last may be short.  ``window``
    is the number of sequences that share one mixture, ``targets`` the wanted
    shares of named sources; sources without a target follow when these are
    used up.  A null text is an empty document (its end token alone), a null
    source is a source of its own, repeated rows are packed as often as given.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    path = work_path(spark, "packing")
    tokenized(texts, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    per_part = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("sent"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = per_part.select("source", "part", F.coalesce(F.sum("sent").over(before), F.lit(0)).alias("base"))
    totals = {r["source"]: r["sent"] for r in per_part.groupBy("source").agg(F.sum("sent").alias("sent")).collect()}
    spans: dict[str, list[tuple]] = {}
    for row in shares(totals, targets).itertuples(index=False):
        spans.setdefault(row[0], []).append(tuple(map(int, row[1:])))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, source, first, size, ids in zip(batch["id"], batch["source"], batch["first"], batch["n_tokens"], batch["ids"]):
                for start, n, place in runs_of(first, size, spans[source], window * length):
                    while n:
                        take = min(n, length - place % length)
                        rows.append((doc, start, take, ids[2 * start:2 * (start + take)], size, place // length, place % length))
                        start, place, n = start + take, place + take, n - take
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(queues, ["source", "part"]).select(
        "id", "source", (F.col("base") + F.col("start")).alias("first"), "n_tokens", "ids")
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return placed.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids as 32-bit integers in place of the ids."""
    @F.pandas_udf("long")
    def crc(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()))

    return pieces.select("doc_id", "start", "length", crc("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens, each piece with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return checksums(pack(read_table(spark, root, "documents"), tokenizer))
