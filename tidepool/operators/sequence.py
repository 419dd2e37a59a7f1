"""Row patterns per key from named steps: repetition, time limits and skip modes, one row per match.

Rows are scanned per (key, time slice), so a busy key uses as many tasks as it has slices.
Going back from a slice's last row, every row learns where each step would lead if it began
there: to a match, to none, or out of the slice in some step.  What the first row learned
is the slice's map from entry to exit, a few rows that are then chained per key from the
newest slice to the oldest.  Skip modes choose among matches in the same way: every slice
says at which position it is left for each position at which it may be entered.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.sequential import carry_last, carry_next
from tidepool.session import work_path

SKIPS = ("next_row", "past_last", "to_last")
DAY_MS = 86_400_000


@dataclass(frozen=True)
class Step:
    """A row that meets ``cond``, or with ``repeat`` the longest run of such rows.

    ``cond`` may use any column of the row, those of ``with_neighbors`` too; null is not met.
    """
    cond: Column
    repeat: bool = False


def match_rows(df: DataFrame, key: str, ts_ms: str, id_col: str, steps: list[Step], within_ms: int | None = None,
               apart: str | None = None, skip: str = "next_row", slice_ms: int = DAY_MS) -> DataFrame:
    """(key, first_id, last_id, first_ms, last_ms, row_count) of each match of adjacent rows in (``ts_ms``, ``id_col``) order.

    Steps follow each other without gaps and never give back a row.  All rows of a match come less than ``within_ms``
    after its first, and their column ``apart`` differs from the first row's; a final repeated step ends before a row
    that breaks this.  ``skip``: 'next_row' tries every row as a start, 'past_last' resumes after a match's last
    row, 'to_last' resumes at it.  Rows without a key, time or id take no part; ids must be whole numbers.
    """
    if skip not in SKIPS:
        raise ValueError(f"skip must be one of {SKIPS}")
    rows = df.select(F.col(key).alias("k"), F.floor(F.col(ts_ms) / slice_ms).alias("s"), F.col(ts_ms).cast("long").alias("t"),
                     F.col(id_col).cast("long").alias("i"), F.struct(key, *([apart] if apart else [])).alias("like"),
                     *[F.coalesce(step.cond, F.lit(False)).alias(f"c{n}") for n, step in enumerate(steps)]).where("k is not null and t is not null and i is not null")
    upto = Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    sizes = rows.groupBy("k", "s").agg(F.count("*").alias("n")).select("k", "s", F.sum("n").over(upto).alias("top"))
    back = Window.partitionBy("k", "s").orderBy(F.desc("t"), F.desc("i"))
    placed = rows.join(sizes, ["k", "s"]).withColumn("row", F.struct((F.col("top") - F.row_number().over(back) + 1).alias("pos"), "t", "i"))

    scanned = _outcomes(placed, steps, back)
    found = _across_slices(scanned, len(steps))
    if within_ms is not None or apart:
        found = _cut(found, placed, within_ms, apart, slice_ms)
    found = found.select("k", "s", F.col("first.pos").alias("first_pos"), F.col("last.pos").alias("last_pos"), F.col("first.i").alias("first_id"),
                         F.col("last.i").alias("last_id"), F.col("first.t").alias("first_ms"), F.col("last.t").alias("last_ms"))
    if skip != "next_row":
        found = _in_turn(found, 1 if skip == "past_last" else 0)
    return found.select(F.col("k").alias(key), "first_id", "last_id", "first_ms", "last_ms", (F.col("last_pos") - F.col("first_pos") + 1).cast("int").alias("row_count"))


def _outcomes(placed: DataFrame, steps: list[Step], back) -> DataFrame:
    """Adds ``o<n>``, what comes of step n if it begins at the row: null, a match, or ``goto``, the state in which it leaves the slice.

    State n stands before step n, state ``len(steps) + n`` inside its repetition.
    ``begin`` is the position at which the last step began and ``last`` the last row so far.
    """
    final = len(steps) - 1
    no_row = F.lit(None).cast(placed.schema["row"].dataType)

    def outcome(goto: int | None, begin: Column = F.lit(None), last: Column = no_row) -> Column:
        return F.struct(F.lit(goto).cast("int").alias("goto"), begin.cast("long").alias("begin"), last.alias("last"))

    later = back.rowsBetween(Window.unboundedPreceding, -1)
    d = placed.select("*", F.lead("row").over(back).alias("before"), F.lag("row").over(back).alias("next"), F.first("row").over(back).alias("edge"))
    for n in range(final, -1, -1):
        met, pos = F.col(f"c{n}"), F.col("row.pos")
        if steps[n].repeat:
            # The first later row outside the repetition tells how it goes on.
            stop = F.last(F.when(~met, F.struct(F.col("before" if n == final else f"o{n + 1}").alias("then"))), ignorenulls=True).over(later)
            d = d.withColumn("stop", stop)
            leaves = outcome(len(steps) + n, pos, F.col("edge")) if n == final else outcome(len(steps) + n)
            goes_on = outcome(None, pos, F.col("stop.then")) if n == final else F.col("stop.then")
            result = F.when(F.col("stop").isNull(), leaves).otherwise(goes_on)
        elif n == final:
            result = outcome(None, pos, F.col("row"))
        else:
            result = F.when(F.col("next").isNull(), outcome(n + 1)).otherwise(F.lag(f"o{n + 1}").over(back))
        d = d.withColumn(f"o{n}", F.when(met, result))
    return d


def _across_slices(scanned: DataFrame, steps: int) -> DataFrame:
    """(k, s, first, begin, last) of all matches, those that leave their slice too."""
    inside = [F.when(F.col(f"c{n}"), F.col(f"o{n}")) if n == steps - 1 else F.when(F.col(f"c{n}"), F.col(f"o{n}")).otherwise(F.col(f"o{n + 1}"))
              for n in range(steps)]
    entries = [F.struct(F.lit(state).alias("state"), o.alias("o")) for state, o in enumerate([*[F.col(f"o{n}") for n in range(steps)], *inside])]
    maps = (scanned.where("before is null").select("k", "s", F.explode(F.array(*entries)).alias("e"))
            .select("k", "s", "e.state", "e.o.goto", "e.o.begin", "e.o.last.*")
            .where("state = 0 or goto is not null or pos is not null")  # state 0 also stands for slices that lead nowhere
            .fillna(-1))  # nulls would turn ids into floating numbers

    def rests(rows: Iterator[tuple]) -> Iterator[tuple]:
        """What comes of a run that leaves a slice in some state."""
        ahead = {}
        for (key, s), entered in groupby(rows, itemgetter(0, 1)):
            yield from ((key, s, state, *found) for state, found in ahead.items())
            here = {}
            for _, _, state, goto, begin, *last in entered:
                if goto in ahead:
                    here[state] = (ahead[goto][0] if begin < 0 else begin, *ahead[goto][1:])
                elif last[0] >= 0:
                    here[state] = (begin, *last)
            ahead = here

    key_type = scanned.schema["k"].dataType.simpleString()
    rest = _per_group(maps, ["k"], F.desc("s"), rests, f"k {key_type}, s long, goto int, begin long, pos long, t long, i long")
    rest = rest.select("k", "s", "goto", F.col("begin").alias("rest_begin"), F.struct("pos", "t", "i").alias("rest"))
    runs = scanned.where("o0 is not null").select("k", "s", F.col("row").alias("first"), "o0.*")
    return (runs.join(rest, ["k", "s", "goto"], "left")
            .select("k", "s", "first", F.coalesce("begin", "rest_begin").alias("begin"), F.coalesce("rest", "last").alias("last")).where("last is not null"))


def _cut(found: DataFrame, placed: DataFrame, within_ms: int | None, apart: str | None, slice_ms: int) -> DataFrame:
    """Ends matches before the first row that comes too late or is like their first row."""
    at = lambda t, i: F.struct(t.alias("t"), i.cast("long").alias("i"))
    limits = []
    if within_ms is not None:
        limits.append(at(F.col("first.t") + within_ms, F.lit(None)))
    if apart:
        same = carry_next(placed.select("k", "s", "t", "i", "like", "row"), "like", ["t", "i"], "s", at(F.col("t"), F.col("i")), "again")
        found = found.join(same.where("again is not null").select("k", "s", F.col("row").alias("first"), "again"), ["k", "s", "first"], "left")
        limits.append(F.col("again"))
    limit = limits[0] if len(limits) == 1 else F.least(*limits)
    found = found.select("k", "s", "first", "begin", "last", limit.alias("limit"))
    late = F.coalesce(at(F.col("last.t"), F.col("last.i")) >= F.col("limit"), F.lit(False))
    # Each limit is put before the row it names and looks back for the row before it.
    marks = found.where(late).select("k", F.floor(F.col("limit.t") / slice_ms).alias("s"), "limit.*", F.struct("s", "first", "begin").alias("match"))
    both = placed.select("k", "s", "t", "i", "row").unionByName(marks, allowMissingColumns=True).withColumn("real", F.col("match").isNull())
    ended = carry_last(both, "k", ["t", "i", "real"], "s", F.col("row"), "last").where("not real and last.pos >= match.begin")
    return found.where(~late).drop("limit").unionByName(ended.select("k", "match.*", "last"))


def _in_turn(found: DataFrame, gap: int) -> DataFrame:
    """The matches that are left if each begins at least ``gap`` rows after the end of the one before it."""
    spark, path = found.sparkSession, work_path(found.sparkSession, "matches")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    def exits(rows: Iterator[tuple]) -> Iterator[tuple]:
        keys, slices, first, left = map(list, zip(*rows))
        for n in reversed(range(len(left))):
            then = bisect_left(first, left[n])
            left[n] = left[then] if then < len(left) else left[n]
        # Ways that have met stay together; one entry stands for all of them.
        own = [n for n, at in enumerate(left) if left[n + 1:n + 2] != [at]]
        yield keys[0], slices[0], [first[n] for n in own], [left[n] for n in own]

    def entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        at = 0
        for key, s, upto, left in rows:
            yield key, s, at
            n = bisect_left(upto, at)
            at = int(left[n]) if n < len(upto) else at

    def chosen(rows: Iterator[tuple]) -> Iterator[tuple]:
        at = 0
        for *match, resume, entry in rows:
            if match[2] >= max(at, entry):
                yield tuple(match)
                at = resume

    key_type = found.schema["k"].dataType.simpleString()
    resume = F.greatest(F.col("last_pos") + gap, F.col("first_pos") + 1).alias("resume")
    maps = _per_group(found.select("k", "s", "first_pos", resume), ["k", "s"], "first_pos", exits, f"k {key_type}, s long, upto array<long>, left array<long>")
    entered = _per_group(maps, ["k"], "s", entries, f"k {key_type}, s long, entry long")
    return _per_group(found.select("*", resume).join(entered, ["k", "s"]), ["k", "s"], "first_pos", chosen, found.schema)


def _per_group(df: DataFrame, by: list[str], order: Column | str, logic: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType | str) -> DataFrame:
    """The rows that ``logic`` makes of each group's rows in ``order``; ``by`` are the first columns of ``df``, which holds no nulls.

    A task reads its groups as one stream, so that many small groups cost no more than their rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(*(batch[c].tolist() for c in batch)) for batch in batches)
        made = chain.from_iterable(logic(group) for _, group in groupby(rows, itemgetter(*range(len(by)))))
        while some := list(islice(made, 10_000)):
            yield pd.DataFrame(some)

    return df.repartition(*by).sortWithinPartitions(*by, order).mapInPandas(run, schema)
