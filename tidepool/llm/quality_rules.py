"""Quality rules whose cutoffs carry a guarantee.

A rule rejects documents in which a measure (such as symbols per word) exceeds a
cutoff.  The cutoffs are chosen on labelled documents, per stratum and rule, from
a fixed ladder: the strictest step at which an exact binomial test still shows
that the rule rejects less than its part of ``RISK`` of the good documents.
Stricter steps reject no fewer documents, so the ladder is tested in a fixed
order and needs no correction of its own; the error is divided over strata and
rules.  With probability ``1 - ERROR``, every stratum keeps its promise.  A rule
that the labels can't vouch for is not applied.

Everything is built-in SQL; texts are read once, and only counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources.tables import read_table

#: Good documents of a stratum that all rules together may reject, and the chance that a stratum exceeds it.
RISK, ERROR = 0.02, 0.05
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: Steps of each rule's ladder, from lenient to strict; measures are shares between 0 and 1.
LADDER = [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(windows: Column) -> Column:
    """Words that lie in a window equal to another one."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twice = F.filter(s, lambda e, j: (F.get(s, j - 1)["x"] == e["x"]) | (F.get(s, j + 1)["x"] == e["x"]))
        return F.sort_array(F.transform(twice, lambda e: e["i"]))

    def total(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda a, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - a, F.lit(WINDOW)))),
                           F.lit(0), lambda s, x: s + x)

    return _bound(_bound(ordered, starts), total)


def repeat_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that the text holds twice or more, the first run included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _bound(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) > WINDOW, _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))).otherwise(0)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str, more: list[Column]) -> DataFrame:
    """Counts of each whole text, with ``more`` columns; a null text counts as empty."""
    rows = docs.select(*more, F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    trimmed, spaces = F.btrim("text", F.lit(SPACES)), F.lit(SPACES)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, spaces) != "")
    text = F.col("text")
    counts = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"), repeat_words(w).alias("n_repeat_words")))
    named = docs.select(*more).columns
    return rows.select(
        *named, "id", "stratum", counts.alias("w"), _without(text, SPACES).alias("word_chars"),
        (F.length(text) - _without(text, "#*$%&|<>")).alias("n_symbols"), (F.length(text) - _without(text, UPPER)).alias("n_upper"),
        (F.length(text) - _without(text, "!?")).alias("n_marks"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"),
    ).select(*named, "id", "stratum", *[F.col(c).cast("long").alias(n) for c, n in (
        ("w.n_words", "n_words"), ("word_chars", "word_chars"), ("n_symbols", "n_symbols"), ("l.dup", "n_dup_lines"),
        ("w.n_repeat_words", "n_repeat_words"), ("l.n", "n_lines"), ("n_upper", "n_upper"), ("n_marks", "n_marks"))])


def measures() -> dict[str, Column]:
    """Rule name to its measure, a share of the text's words, characters or lines."""
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))
    return {"symbols": share("n_symbols", "n_words"), "capitals": share("n_upper", "word_chars"), "marks": share("n_marks", "n_words"),
            "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines")}


def _log_factorial(n: Column) -> Column:
    """Stirling's series at ``n + 8``, brought back to ``n``; exact to 12 digits."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - F.log((n + 1) * (n + 2) * (n + 3) * (n + 4)) - F.log((n + 5) * (n + 6) * (n + 7) * (n + 8))


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) of a binomial X with n trials of chance p; terms too small to count are left out."""
    k, n = k.cast("double"), n.cast("double")
    first = F.greatest(F.lit(0), F.floor(k - 40 * F.sqrt(k + 1)))
    term = lambda i: F.exp(_log_factorial(n) - _log_factorial(i.cast("double")) - _log_factorial(n - i) + i * F.log(p) + (n - i) * F.log(1 - p))
    return F.least(F.lit(1.0), F.aggregate(F.sequence(first.cast("long"), k.cast("long")), F.lit(0.0), lambda s, i: s + term(i)))


def cutoffs(good: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, rule, cutoff, n, rejected, chance) from the measures of good documents."""
    rules = measures()
    listed = good.select("stratum", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), m.alias("x")) for r, m in rules.items()])).alias("m"))
    counted = listed.groupBy("stratum", "m.rule").agg(
        F.count("*").alias("n"), F.array(*[F.struct(F.lit(c).alias("cutoff"), F.count_if(F.col("m.x") > c).alias("rejected")) for c in LADDER]).alias("steps"))
    tests = max(good.select("stratum").distinct().count(), 1) * len(rules)
    tested = (counted.select("stratum", "rule", "n", F.inline("steps"))
              .withColumn("chance", binomial_tail(F.col("rejected"), F.col("n"), F.lit(risk / len(rules))))
              .where(F.col("chance") <= error / tests))
    best = F.min(F.struct("cutoff", "n", "rejected", "chance")).alias("best")
    return tested.groupBy("stratum", "rule").agg(best).select("stratum", "rule", "best.*")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          risk: float = RISK, error: float = ERROR, with_rows: bool = False) -> DataFrame:
    """Counts and verdict for each row of ``docs``; ``labels`` is (id, quality) with 1 for good documents.

    ``base_failed`` marks texts of under 20 words and texts that are over 30 %
    repetition; of the others, ``broken`` lists the rules that reject them and
    ``kept`` is true if there are none.  Null and empty texts have no words and
    fail.  Repeated rows are judged alike; a null stratum is a stratum of its own.
    ``with_rows`` adds ``row``, the whole row of ``docs``, which saves joining verdicts to texts.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "quality")
    measured(docs, id_col, text_col, stratum_col, [F.struct("*").alias("row")] if with_rows else []).write.parquet(f"{path}/counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = spark.read.parquet(f"{path}/counts").withColumn("base_failed", failed)
    good = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    chosen = cutoffs(rows.where("not base_failed").join(good, "id", "left_semi"), risk, error)
    # Written out, so that Spark knows its size and can send it to every task while it is small.
    (chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
     .write.parquet(f"{path}/limits"))
    limits = spark.read.parquet(f"{path}/limits")
    broken = F.array_compact(F.array(*[F.when(m > F.col("limits")[r], F.lit(r)) for r, m in measures().items()]))
    return (rows.join(limits, "stratum", "left").withColumn("broken", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
            .withColumnRenamed("id", id_col).drop("limits"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every row of ``documents``, with cutoffs from ``labels``."""
    found = judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
