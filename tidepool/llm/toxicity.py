"""Toxicity by nearest labelled examples.

Terms are a text's words and their first letters.  From a bounded sample of
labelled texts, the terms that occur in toxic texts mostly, and far more often than by
chance, are kept; a text is its TF-IDF vector over these.  Its score is the vote of the
``k`` examples of highest cosine, weighted by similarity, and these examples are
its evidence.  Texts without such a term get the share of toxic ones among the
examples without any.

The search is exact.  Examples lie in blocks, and an inverted index holds each
term's highest weight per block, which bounds any score in it: blocks are opened
in order of their bound until no bound reaches the k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: Labelled texts that the model is fitted on, terms it keeps, and letters of a word's stem.
MAX_EXAMPLES, MAX_TERMS, STEM = 20_000, 5_000, 5
BLOCK = 64


def terms_of(token: str) -> tuple[str, ...]:
    """The word in a run of characters between white space, and its stem if it is longer."""
    word = token.lower().strip("\"'`.,;:!?()[]{}<>*#&%$|-_=+/\\~^“”„«»¡¿…")
    return () if not word else (word, word[:STEM] + "*") if len(word) > STEM else (word, word + "*") if len(word) == STEM else (word,)


class Terms(dict):
    """Token to the numbers of its kept terms; most tokens have none."""

    def __init__(self, number: dict[str, int], most: int = 700_000):
        super().__init__()
        self.number, self.most = number, most

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        found = self[token] = tuple(self.number[t] for t in terms_of(token) if t in self.number)
        return found

    def counts(self, text: str | None) -> Counter:
        return Counter(i for found in filter(None, map(self.__getitem__, (text or "").split())) for i in found)


class Examples:
    """Labelled TF-IDF vectors in a block-max inverted index."""

    def __init__(self, ids: list[int], toxic: list[int], counts: list[dict[int, int]], idf: np.ndarray):
        self.idf = idf
        bare = [t for t, c in zip(toxic, counts) if not c]
        self.without_terms = (sum(bare) + 0.5 * sum(toxic) / max(len(toxic), 1)) / (len(bare) + 0.5)
        kept = sorted((sorted(c), i, t, c) for i, t, c in zip(ids, toxic, counts) if c)  # alike examples share blocks
        self.ids = np.array([i for _, i, _, _ in kept], np.int64)
        self.toxic = np.array([t for _, _, t, _ in kept], float)
        self.blocks = -(-len(kept) // BLOCK)
        rows: dict[int, list[tuple[int, float]]] = {}
        for row, (_, _, _, c) in enumerate(kept):
            for term, weight in self.vector(c).items():
                rows.setdefault(term, []).append((row, weight))
        self.postings = {}
        for term, found in rows.items():
            at, weight = np.array([r for r, _ in found]), np.array([w for _, w in found])
            best = np.zeros(self.blocks)
            np.maximum.at(best, at // BLOCK, weight)
            self.postings[term] = (at, weight, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK), best)

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the ``k`` examples most like a text, the best first; ties go to the smaller id."""
        asked = [(w, *self.postings[t]) for t, w in self.vector(counts).items() if t in self.postings]
        bound = sum((w * best for w, *_, best in asked), np.zeros(self.blocks))
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        order = np.argsort(-bound, kind="stable")
        for start in range(0, len(order), 8):
            opened = [b for b in order[start:start + 8] if bound[b] > 0 and (len(rows) < k or bound[b] >= cosines[-1] - 1e-12)]
            if not opened:
                break
            for b in opened:
                scores = np.zeros(BLOCK)
                for w, at, weight, cut, _ in asked:
                    lo, hi = cut[b], cut[b + 1]
                    scores[at[lo:hi] - b * BLOCK] += w * weight[lo:hi]
                hit = np.flatnonzero(scores)
                rows, cosines = np.append(rows, hit + b * BLOCK), np.append(cosines, scores[hit])
            best = np.lexsort((self.ids[rows], -cosines.round(12)))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_examples: int = MAX_EXAMPLES) -> tuple[dict[str, int], Examples]:
    """The kept terms and the indexed examples, from texts of ``docs`` labelled in ``labels`` (id, toxic).

    Of more than ``max_examples`` labels, a fixed random share near that number is used.
    """
    labels = labels.where(f"toxic is not null and {id_col} is not null").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample has a fixed bound, so sending it to every task is safe at any size of the corpus.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({t for token in set((text or "").split()) for t in terms_of(token)})
                seen[toxic][""] += 1
        rows = [(t, seen[0][t], seen[1][t]) for t in seen[0].keys() | seen[1].keys()]
        yield pd.DataFrame(rows, columns=["term", "clean", "toxic"])

    used = texts.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    total = used.where("term = ''").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    base = toxic / max(clean + toxic, 1)
    both = F.col("clean") + F.col("toxic")
    # Deviation of a term's toxic texts from what its frequency predicts, in standard deviations.
    excess = (F.col("toxic") - both * base) / F.sqrt(both * max(base * (1 - base), 1e-9))
    kept = (used.where((F.col("term") != "") & (F.col("toxic") >= 4) & (F.col("toxic") > max(0.5, base) * both)).withColumn("excess", excess)
            .where("excess > 5").orderBy(F.desc("excess"), "term").limit(MAX_TERMS).collect())
    number = {r["term"]: i for i, r in enumerate(kept)}
    idf = np.array([math.log(1 + (clean + toxic) / (r["clean"] + r["toxic"])) for r in kept])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Terms(number)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "counts": [dict(table.counts(t)) for t in batch["text"]]})

    rows = texts.mapInPandas(describe, "id long, toxic int, counts map<int,int>").collect()
    return number, Examples([r["id"] for r in rows], [r["toxic"] for r in rows], [r["counts"] for r in rows], idf)


def scores(text: str | Column, model: tuple[dict[str, int], Examples], k: int = 15) -> Column:
    """Column (score, evidence) of a text column: evidence lists the nearest examples' ids, the nearest first.

    Null and empty texts have no terms and no evidence.
    """
    number, examples = model

    @F.pandas_udf("struct<score: double, evidence: array<long>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = Terms(number)
        for texts in batches:
            scores, evidence = [], []
            for text in texts:
                counts = table.counts(text)
                rows, near = examples.nearest(counts, k) if counts else ((), np.empty(0))
                votes = float((near * examples.toxic[rows]).sum()) if len(near) else 0.0
                # Half a vote for what texts without evidence get.
                scores.append((votes + 0.5 * examples.without_terms) / (float(near.sum()) + 0.5))
                evidence.append(examples.ids[rows].tolist() if len(near) else [])
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return run(text)


def score(docs: DataFrame, model: tuple[dict[str, int], Examples], id_col: str = "doc_id", text_col: str = "text",
          k: int = 15) -> DataFrame:
    """(id, score, evidence) of each row, see ``scores``.  Repeated rows score alike; other columns are ignored."""
    return docs.select(id_col, scores(text_col, model, k).alias("found")).select(id_col, "found.*")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from three quarters of ``labels``; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
