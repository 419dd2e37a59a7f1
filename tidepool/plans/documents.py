"""Word counts over document texts: totals, running counts per occurrence, counters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import NON_WORD, pieces_of, words
from tidepool.sources.tables import read_table

#: Ids of the documents whose words are counted together.
DOC_RANGE = 1 << 10


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences per distinct word (partial counts per task before the shuffle)."""
    out = docs.select(F.explode(pieces_of(F.col("text"))).alias("word")).where(F.col("word") != "")
    return out.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Every word's number of occurrences over all document texts."""
    return count_words(read_table(spark, root, "documents"))


def running_word_count(docs: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Each word occurrence with the word's running count in (doc id, position) order.

    Documents are counted in ranges of ids.  Only the count of each word of a range is shuffled by word; it
    tells where the next ranges begin, which then number their own occurrences.

    Returns (result, input observation, output observation) as ``observed_word_count`` does.
    """
    docs_seen, words_seen = Observation("input_documents"), Observation("output_words")
    texts = lambda d: d.select("doc_id", F.floor(F.col("doc_id") / DOC_RANGE).alias("_range"), F.lower("text").alias("text"))
    totals = (texts(docs).mapInArrow(_words_of_ranges, "_range long, word string, _n long")
              .groupBy("word", "_range").agg(F.sum("_n").alias("_n")))
    earlier = Window.partitionBy("word").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("word", "_range", F.sum("_n").over(earlier).alias("_before")).where("_before is not null")
    counted = docs.observe(docs_seen, F.count(F.lit(1)).alias("documents"))
    out = (texts(counted).groupBy("_range").cogroup(before.groupBy("_range"))
           .applyInArrow(_count_range, "doc_id long, position int, word string, running_count long"))
    return out.observe(words_seen, F.count(F.lit(1)).alias("words")), docs_seen, words_seen


def _cut(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The words of lower-cased texts as ``functions.text.words`` has them, and the number of each one's text."""
    pieces = pc.split_pattern_regex(texts, NON_WORD)
    word = pc.list_flatten(pieces)
    real = pc.not_equal(word, "")
    return word.filter(real), pc.list_parent_indices(pieces).filter(real)


def _words_of_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in the documents of each range, batch by batch."""
    for docs in batches:
        word, doc = _cut(docs["text"])
        found = pa.table({"_range": docs["_range"].take(doc), "word": word}).group_by(["_range", "word"]).aggregate([([], "count_all")])
        yield from found.rename_columns({"count_all": "_n"}).select(["_range", "word", "_n"]).to_batches()


def _count_range(docs: pa.Table, before: pa.Table) -> pa.Table:
    """The occurrences in a range of documents, counted on from the words' totals ``before`` it."""
    docs = docs.sort_by("doc_id").combine_chunks()
    word, doc = _cut(docs["text"].combine_chunks())
    doc = np.asarray(doc)
    position = np.arange(len(doc)) - np.searchsorted(doc, doc) + 1
    coded = word.dictionary_encode()
    codes = np.asarray(coded.indices)
    by_word = np.argsort(codes, kind="stable")
    count, ordered = np.empty(len(codes), np.int64), codes[by_word]
    count[by_word] = np.arange(len(codes)) - np.searchsorted(ordered, ordered) + 1
    start = before["_before"].take(pc.index_in(coded.dictionary, before["word"])).fill_null(0)
    return pa.table({"doc_id": docs["doc_id"].take(pa.array(doc)), "position": pa.array(position, pa.int32()), "word": word,
                     "running_count": count + np.asarray(start, np.int64)[codes]})


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """Each word occurrence with the word's running count in (doc id, position) order."""
    return running_word_count(read_table(spark, root, "documents"))[0]


def observed_word_count(docs: DataFrame):
    """Word counts with two named counters beside the result: input documents and output words.

    Returns (result, input observation, output observation); the counters are
    filled once the result has been computed.
    """
    docs_seen, words_seen = Observation("input_documents"), Observation("output_words")
    counted = docs.observe(docs_seen, F.count(F.lit(1)).alias("documents"))
    occ = counted.select(F.explode(words(F.col("text"))).alias("word")).observe(
        words_seen, F.count(F.lit(1)).alias("words"))
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("word_count")), docs_seen, words_seen


def observe_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents read, words produced and distinct words, as one row."""
    docs = read_table(spark, root, "documents")
    stats = docs.agg(F.count(F.lit(1)).alias("doc_count"), F.sum(F.size(words(F.col("text")))).cast("long").alias("word_total"))
    distinct = count_words(docs).agg(F.count(F.lit(1)).alias("distinct_words"))
    return stats.crossJoin(distinct).select("doc_count", F.coalesce("word_total", F.lit(0)).alias("word_total"),
                                            "distinct_words")


# Expected results over the same tables, in DuckDB SQL.
_OCC = """(SELECT doc_id, generate_subscripts(w, 1) AS position, unnest(w) AS word FROM (
             SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w
             FROM documents WHERE text IS NOT NULL))"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS word_count FROM {_OCC} GROUP BY word"

WORD_COUNT_RUNNING_SQL = f"""
SELECT doc_id, position::INT AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM {_OCC}
"""

OBSERVE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM documents) AS doc_count, (SELECT count(*) FROM {_OCC}) AS word_total,
       (SELECT count(DISTINCT word) FROM {_OCC}) AS distinct_words
"""
