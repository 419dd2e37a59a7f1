"""Near-duplicate documents: one-permutation MinHash, star-shaped candidates, exact confirmation.

1. Every text becomes its set of word shingles; equal sets form one class, and
   only the class's smallest id goes on, so copies never meet again.
2. A densified one-permutation sketch of each set is cut into bands.  Sets that
   agree in a band share a bucket; each bucket proposes only the links from its
   smallest member to the others, so candidates grow with bucket sizes, not pairs.
3. Candidates are confirmed on the full sets.
4. A star can miss a link between two members that are both unlike its centre.
   Buckets that still hold several components are therefore compared in full, as
   blocks of bounded size inside tasks; no pairs leave a task but new links.

Four rows and 32 bands find a pair of similarity 0.8 with probability 1 - 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import component_ids
from tidepool.llm.shingles import Sketcher, WordHashes, shingle_set
from tidepool.session import work_path
from tidepool.sources.tables import in_buckets, read_table

#: Shingles and texts that one side of a block comparison holds on average (a single larger set fills a block of its own).
BLOCK_SHINGLES, BLOCK_TEXTS = 300_000, 3_000


def sketches(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of each row of ``texts`` (id, text)."""
    import hashlib

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sketcher = WordHashes(), Sketcher(bands, rows)
        for batch in batches:
            sets = [shingle_set(t, width, table) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [sketcher.band_keys(s) if len(s) else None for s in sets]})

    return texts.mapInPandas(run, "id long, n_shingles long, set_key binary, bands array<long>")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of each row of ``texts`` (id, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, width, table).view(np.int64) for t in batch["text"]]})

    return texts.mapInPandas(run, "id long, shingles array<long>")


def _alike(a: Column, b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common * 100 >= (F.size(a) + F.size(b) - common) * percent


def links_within(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """One link for each two components of ``group`` (id, component_id, shingles) that some pair joins."""
    group = group.drop_duplicates("id")
    ids, parts = group["id"].to_numpy(), group["component_id"].to_numpy()
    sizes = group["shingles"].str.len().to_numpy()
    doc = np.repeat(np.arange(len(ids)), sizes)
    _, column, seen = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    common = np.zeros((len(ids), len(ids)), np.float32)
    shared = seen[column] > 1
    doc, column = doc[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        lo, hi = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((len(ids), 2048), np.float32)
        has[doc[lo:hi], column[lo:hi] - start] = 1
        common += has @ has.T
    found = [pd.DataFrame({"a": [], "b": [], "x": [], "y": []}, dtype=np.int64)]
    for top in range(0, len(ids), 512):  # in strips, so that only the counts of common shingles take a full matrix
        strip, part = common[top:top + 512], parts[top:top + 512, None]
        link = (100 * strip >= percent * (sizes[top:top + 512, None] + sizes - strip)) & (part != parts)
        a, b = np.nonzero(np.triu(link, top + 1))
        a += top
        pairs = pd.DataFrame({"a": ids[a], "b": ids[b], "x": np.minimum(parts[a], parts[b]), "y": np.maximum(parts[a], parts[b])})
        found.append(pairs.drop_duplicates(["x", "y"]))
    return pd.concat(found).drop_duplicates(["x", "y"])[["a", "b"]]


def _rest(members: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links that stars missed: full comparison of buckets whose members lie in several components."""
    placed = (members.join(parts, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
    open_ = (placed.groupBy("key")
             .agg(F.count("*").alias("n"), F.min("component_id").alias("lo"), F.max("component_id").alias("hi"),
                  F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).alias("blocks"))
             .where("n > 2 and lo < hi").select("key", "blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (placed.join(open_, "key").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "id", "component_id"))
    return (dealt.join(sets, "id").groupBy("key", "i", "j")
            .applyInPandas(lambda group: links_within(group, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """(id, n_shingles, component_id, kept) of each row of ``docs``.

    Two texts are linked when their distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest id reachable over links and ``kept`` marks its owner.  A text that
    is null or has no words has no shingles, is linked with nothing and is kept;
    repeated rows are copies like any others.  Ids tell texts apart: where different
    texts may share one, number the rows first.  Further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = work_path(spark, "near-duplicates")
    sketches(texts, width, bands, rows).write.parquet(f"{path}/sketches")
    sketched = spark.read.parquet(f"{path}/sketches")

    classes = sketched.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    keyed = (sketched.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
             .select("id", "n_shingles", F.explode("bands").alias("key")))
    buckets = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    keyed.join(buckets.drop("last"), "key").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    # Sets are larger than texts and joined three times; in buckets they don't move.
    compared = texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = in_buckets(full_sets(compared, width), "id", f"{path}/sets")
    stars = members.where("id <> centre").select("id", "centre").distinct()
    links = (stars.join(sets, "id").join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("others")), "centre")
             .where(_alike(F.col("shingles"), F.col("others"), percent))
             .select(F.col("centre").alias("a"), F.col("id").alias("b")))
    parts = component_ids(links)
    more = _rest(members, sets, parts, percent)
    parts = component_ids(more.union(parts.select(F.col("component_id").alias("a"), F.col("id").alias("b"))))

    named = classes.join(parts.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    found = sketched.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    owner = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", owner.alias("component_id"),
                        F.coalesce(owner == F.col("id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal ``documents`` by two-word shingles: size of each set, group and the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"), width=2)
