"""Language of a text, from averaged embeddings of its letter groups.

The letters of each word, with a mark at both ends, are cut into groups of two to
four, and each group is hashed to one of a fixed number of learned vectors.  A text
is the mean of its groups' vectors, and a linear softmax over that mean gives the
languages' probabilities.  Vectors and softmax are trained together by stochastic
gradient descent on a bounded sample.  A part of it is kept back: on it, a
temperature is set so that probabilities mean what they say, and the cutoff under
which an answer counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: Texts of each language that the model is fitted on, at most.
EXAMPLES = 750
#: Number of hashed vectors, as a power of two, and their length.
BITS, SIZE = 16, 16
GROUPS = (2, 3, 4)
#: Characters looked at in one go, which bounds memory on long texts.
SPAN = 1 << 18
#: What a text without letters is taken for.
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, that of its lower-case letter; 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def groups(text: str | None) -> Iterator[np.ndarray]:
    """Numbers of the letter groups of a text, in arrays of bounded size; nothing for a text without letters."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le"), "<u4")]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    if len(codes) < 2:
        return
    for at in range(0, len(codes), SPAN):
        part = codes[at:at + SPAN + GROUPS[-1] - 1]
        for n in GROUPS:
            starts = min(SPAN, len(part) - n + 1)
            if starts <= 0:
                continue
            value, inside = np.full(starts, n, np.uint32), np.ones(starts, bool)
            for i in range(n):
                letter = part[i:i + starts]
                value = (value ^ letter) * np.uint32(2654435761)
                value ^= value >> np.uint32(15)
                if 0 < i < n - 1:
                    inside &= letter > 0
            yield value[inside] >> np.uint32(32 - BITS)


class Model:
    """Learned vectors, softmax, temperature and cutoff."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages, self.temperature, self.cutoff = languages, 1.0, 0.0
        self.vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (1 << BITS, SIZE)).astype(np.float32)
        self.weights, self.bias = np.zeros((len(languages), SIZE), np.float32), np.zeros(len(languages), np.float32)

    def mean(self, text: str | None) -> np.ndarray | None:
        """Mean vector of a text's groups; None if it has no letter."""
        total, count = np.zeros(SIZE), 0
        for part in groups(text):
            total += self.vectors[part].sum(0, dtype=np.float64)
            count += len(part)
        return total / count if count else None

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means @ self.weights.T + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def train(self, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 4.0, seed: int = 1) -> None:
        """Passes over examples (groups, their shares of the text, language) in random order, with a falling rate."""
        draw, steps, done = np.random.default_rng(seed), epochs * len(examples), 0
        for _ in range(epochs):
            for i in draw.permutation(len(examples)):
                rows, share, language = examples[i]
                mean = share @ self.vectors[rows]
                error = self.probabilities(mean)
                error[language] -= 1
                step = rate * (1 - done / steps)
                back = error @ self.weights
                self.weights -= step * np.outer(error, mean)
                self.bias -= 0.01 * step * error
                # Each group takes part of the step; the square root keeps rare groups of long texts moving.
                self.vectors[rows] -= step * np.outer(np.sqrt(share), back)
                done += 1

    def calibrate(self, examples: list[tuple[np.ndarray, np.ndarray, int]], max_error: float) -> None:
        """Sets temperature and cutoff on examples that training didn't see.

        The cutoff is the lowest score from which on at most ``max_error`` of the answers are wrong.
        """
        if not examples:
            return
        means = np.array([share @ self.vectors[rows] for rows, share, _ in examples])
        truth = np.array([language for *_, language in examples])
        losses = {}
        for self.temperature in np.geomspace(0.1, 10, 41):
            losses[self.temperature] = -np.log(self.probabilities(means)[np.arange(len(truth)), truth] + 1e-9).mean()
        self.temperature = float(min(losses, key=losses.get))
        odds = self.probabilities(means)
        order = np.argsort(-odds.max(1), kind="stable")
        wrong = np.cumsum(odds.argmax(1)[order] != truth[order]) / np.arange(1, len(truth) + 1)
        good = np.flatnonzero(wrong <= max_error)
        self.cutoff = float(odds.max(1)[order[good[-1]]]) if len(good) else 1.0


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        examples: int = EXAMPLES, max_error: float = 0.01) -> Model:
    """The model of the languages in ``docs``, from at most ``examples`` whole texts of each.

    A hash of the id picks them.  Rows without id, language or letters teach nothing.  A fifth is kept for calibration.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    drawn = rows.where("id is not null and lang is not null").select("id", "lang", F.xxhash64("id").alias("draw"))
    # First within 64 parts of each language, so that no task gets the candidates of all others.
    for part in (["lang", F.pmod("draw", F.lit(64))], ["lang"]):
        drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy(*part).orderBy("draw", "id"))).where(F.col("place") <= examples)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, lang in zip(batch["id"], batch["text"], batch["lang"]):
                parts = [np.unique(part, return_counts=True) for part in groups(text)]
                if any(len(part) for part, _ in parts):
                    total = np.bincount(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
                    used = np.flatnonzero(total)
                    found.append((key, lang, used.astype("<u4").tobytes(), (total[used] / total.sum()).astype("<f4").tobytes()))
            yield pd.DataFrame(found, columns=["id", "lang", "rows", "share"])

    # The ids are few whatever the corpus's size, so sending them to every task is safe.
    picked = rows.join(F.broadcast(drawn.select("id", "lang")), ["id", "lang"]).select("id", "text", "lang")
    sample = picked.mapInPandas(describe, "id long, lang string, rows binary, share binary").collect()
    sample.sort(key=lambda r: (r["id"], r["lang"], r["rows"]))
    languages = sorted({r["lang"] for r in sample})
    described = [(np.frombuffer(r["rows"], "<u4"), np.frombuffer(r["share"], "<f4"), languages.index(r["lang"])) for r in sample]
    model = Model(languages)
    model.train([e for i, e in enumerate(described) if i % 5])
    model.calibrate(described[::5], max_error)
    return model


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, sure) of each row; ``score`` is the probability of the language, ``sure`` whether it reaches the cutoff.

    Null texts and texts without a letter get ``und`` with score 0, and so do all if the model knows no language.
    Repeated rows get equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double, sure: boolean>")
    def run(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for text in texts:
            mean = model.mean(text) if model.languages else None
            if mean is None:
                out.append((UNKNOWN, 0.0, False))
            else:
                odds = model.probabilities(mean)
                out.append((model.languages[odds.argmax()], float(odds.max()), bool(odds.max() >= model.cutoff)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "sure"])

    return docs.select(F.col(id_col), run(text_col).alias("found")).select(id_col, "found.*")


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``documents``, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    return predict(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
