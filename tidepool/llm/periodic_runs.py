"""Stretches of a text that repeat one block of words again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal)
that is at least four periods and six words long and can't be extended.  Collapsing
a text keeps the first period of each run.

A document is exploded into overlapping tiles, a set for each octave of periods: the
longer the periods, the longer the tiles.  Tiles overlap by four periods, so
whatever a tile cuts short lies whole in the next one, or overlaps its part there.
Each tile is solved on its own; the fragments found then meet by document and
period, where overlapping ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in the shortest tile.  It serves all octaves of periods up to a sixteenth of it.
TILE = 16_384
#: Type of a text's runs.
LIST = "array<struct<start: long, length: long, period: long>>"


def tiles(n: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, stop, low, high) of the tiles of ``n`` words; a tile is searched for periods from 2**low to below 2**high."""
    low = 0
    while n > size:
        high = size.bit_length() - 5
        for start in range(0, n - size // 4, size - size // 4):
            yield start, min(start + size, n), low, high
        low, size = high, size * 2
    yield 0, n, low, max(n.bit_length() - 2, low)


def names_of_windows(words: np.ndarray) -> list[np.ndarray]:
    """For each k, numbers that are equal where windows of 2**k words are; ends before the first k without equal windows."""
    levels, pairs = [], words
    while True:
        found, names = np.unique(pairs, return_inverse=True)
        if len(found) == len(names):
            return levels
        levels.append(names)
        half = 1 << (len(levels) - 1)
        if len(names) <= half:
            return levels
        pairs = names[:-half] * len(found) + names[half:]


def fragments(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Rows (start, stop, period) of the longest stretches of each period in a tile, of four periods at least.

    A stretch of four periods holds a boundary (a multiple of 2**(k+1))
    whose next 2**k words return one period later.  How far the words from the boundary
    on, and those before it, agree with the ones a period later gives the whole stretch:
    the Z-functions at the boundary, forwards and backwards, read from the names of windows.
    Of several periods of one stretch, the smallest of the tile is given.
    """
    levels, found = names_of_windows(words), []
    for k in range(low, min(high, len(levels))):
        names, step = levels[k], 2 << k
        rows = np.concatenate([names, np.full(-len(names) % step, -1)]).reshape(-1, step)
        row, column = np.nonzero(rows[:, step // 2:] == rows[:, :1])
        if not len(row):
            continue
        left, period = row * step, column + step // 2
        right = left + period
        ahead, behind = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for j in reversed(range(len(levels))):
            names, size = levels[j], 1 << j
            at = right + ahead
            fits = at < len(names)
            ahead += size * (fits & (names[np.where(fits, left + ahead, 0)] == names[np.where(fits, at, 0)]))
            at = left - behind - size
            fits = at >= 0
            behind += size * (fits & (names[np.where(fits, at, 0)] == names[np.where(fits, at + period, 0)]))
        whole = ahead + behind >= 3 * period
        found.append(np.stack([left - behind, right + ahead, period], 1)[whole])
    if not found:
        return np.empty((0, 3), np.int64)
    every = np.unique(np.concatenate(found), axis=0)
    first = np.ones(len(every), bool)
    first[1:] = (every[1:, :2] != every[:-1, :2]).any(1)
    return every[first]


def _words(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab and the four line and page breaks of ASCII."""
    return (text or "").encode().split()


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(row.key, row.at + s, row.at + e, q) for row in batch.itertuples()
                 for s, e, q in fragments(np.frombuffer(row.words, "<i4"), row.low, row.high).tolist()]
        yield pd.DataFrame(found, columns=["key", "start", "stop", "period"])


def runs(docs: DataFrame, key: str = "key", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """(key, start, length, period) of every run; rows with equal keys must have equal texts.  A null text has none.

    ``tile`` is the number of words in the shortest tiles, a power of two.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                words = _numbers(_words(text))
                rows += [(key, start, low, high, words[start:stop].tobytes()) for start, stop, low, high in tiles(len(words), tile)]
            yield pd.DataFrame(rows, columns=["key", "at", "low", "high", "words"])

    docs = docs.select(F.col(key).cast("string").alias("key"), F.col(text_col).alias("text"))
    dealt = docs.mapInPandas(cut, "key string, at long, low int, high int, words binary").repartition("key", "at", "low")
    found = dealt.mapInPandas(_solve, "key string, start long, stop long, period long")
    # Stretches of one period that overlap by a whole period are parts of one stretch.
    before = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("new", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("long"))
    whole = (parts.withColumn("part", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("key", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    smallest = whole.groupBy("key", "start", "stop").agg(F.min("period").alias("period")).withColumn("length", F.col("stop") - F.col("start"))
    return smallest.where("length >= 6").select("key", "start", "length", "period")


def _numbers(words: list[bytes]) -> np.ndarray:
    number: dict[bytes, int] = {}
    return np.array([number.setdefault(w, len(number)) for w in words], "<i4")


def _collapsed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of words, runs and kept words of texts with their runs; a text with null for runs is solved here, as one tile."""
    for texts, found in batches:
        out = []
        for text, runs in zip(texts, found):
            words = _words(text)
            if runs is None:
                rows = fragments(_numbers(words), 0, len(words).bit_length()).tolist()
                runs = [{"start": s, "length": e - s, "period": q} for s, e, q in sorted(rows, key=lambda r: (r[0], r[2])) if e - s >= 6]
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            out.append((len(words), runs, b" ".join(words[i] for i in np.flatnonzero(kept)).decode() if len(runs) else b" ".join(words).decode()))
        yield pd.DataFrame(out, columns=["n", "runs", "collapsed"])


def collapse(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """(id, n, runs, collapsed) of each row: its number of words, its runs by start and period, and the words kept, joined by spaces.

    Texts of fewer than ``2 * tile`` characters fit one tile each and are solved where they are.  Longer ones go
    tile by tile to other tasks, and only these texts move to meet their runs.  A null text has no words.  Rows may
    lack an id or share one, and repeated rows get equal results; other columns are ignored.
    """
    text, run = F.coalesce(F.col(text_col), F.lit("")), F.struct("start", "length", "period")
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    short, none = F.length("text") < 2 * tile, F.array().cast(LIST)
    by_start = F.array_sort(F.collect_list(run), lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                            .otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    long = docs.where(~short).withColumn("key", F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")), F.hex(F.xxhash64("text"))))
    found = runs(long, tile=tile).groupBy("key").agg(by_start.alias("runs"))
    solved = long.join(found, "key", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    every = docs.where(short).withColumn("runs", F.lit(None).cast(LIST)).union(solved)
    made = F.pandas_udf(_collapsed, f"struct<n: long, runs: {LIST}, collapsed: string>")("text", "runs")
    return every.select(F.col("id").alias(id_col), made.alias("made")).select(id_col, "made.*")


def summary(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``collapse``: number of runs, the run of most periods, and digests of all runs and of the kept words.

    Of runs with equally many periods, the first one counts, then the one of smaller period.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.when(F.size("runs") > 0, F.reduce("runs", F.col("runs")[0], more))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return collapsed.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
