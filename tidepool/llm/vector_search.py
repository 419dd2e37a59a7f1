"""Exact top-k search by histogram selection.

Every query is scored against every vector, in blocks.  No score list is kept:
each pass only counts how many scores fall into each of ``BINS`` bins of a
query's current range, sums the counts over all blocks, and narrows the range to
the bin that holds the k-th highest score.  When a bin is one integer wide the
k-th score is known, and a last pass returns the scores that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources.tables import read_table

BINS = 4096
#: Vectors and queries in one scored block.
ROWS, QUERIES = 4096, 256


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal length packed into matrices: (dim, ids, data) of up to ``rows`` rows, as bytes."""
    extra = [c for c in vectors.columns if c not in ("id", "v")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, same in batch.groupby(batch["v"].str.len()):
                for i in range(0, len(same), rows):
                    part = same.iloc[i:i + rows]
                    yield pd.DataFrame({"dim": [dim], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                        "data": [np.stack(part["v"].to_numpy()).astype(np.float64).tobytes()],
                                        **{c: [part[c].to_numpy(np.int64).tobytes()] for c in extra}})

    return vectors.mapInPandas(run, "dim int, ids binary, data binary" + "".join(f", {c} binary" for c in extra))


def _scored(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector ids, query ids, integer scores); a query's score with itself is the lowest integer."""
    ids, queries = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
    scores = (np.frombuffer(row.data).reshape(len(ids), -1) @ np.frombuffer(row.q_data).reshape(len(queries), -1).T).astype(np.int64)
    scores[ids[:, None] == queries[None, :]] = np.iinfo(np.int64).min
    return ids, queries, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` vectors of highest integer inner product.

    Both inputs are (id, v) with ``v`` an array of whole numbers whose products
    stay below 2^53.  Ties go to the smaller id; a query never finds its own id;
    vectors of another length are not compared; fewer than ``k`` others give all
    of them.  Rows with a null id or vector take no part.  A query's id is asked
    once, with its smallest vector if it has several; a repeated vector is found
    as often as it occurs.
    """
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "vector-search")
    vectors, queries = (d.where("id is not null and size(v) > 0").select("id", "v") for d in (vectors, queries))
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    _blocks(vectors, ROWS).write.parquet(path)
    blocks = spark.read.parquet(path)
    # Queries go to as many slots as there are blocks, so that the work spreads at any size.
    slots = max(blocks.count(), 1)
    blocks = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = math.sqrt((vectors.agg(F.max(norm)).first()[0] or 0.0)) + 1
    # Every score lies strictly between -reach and reach.
    reach = F.ceil(F.sqrt(norm) * longest).cast("long") + 1
    passes = max(1, math.ceil(math.log(2 * longest * longest + 4, BINS)))
    state = queries.select("id", "v", (-reach).alias("low"), F.lit(k).cast("long").alias("need"))

    def against_all(state: DataFrame) -> DataFrame:
        asked = _blocks(state, QUERIES)
        asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), "dim",
                             *[F.col(c).alias(f"q_{c}") for c in asked.columns if c != "dim"])
        return blocks.join(asked, ["slot", "dim"])

    def count(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, queries, scores = _scored(row)
                low = np.frombuffer(row.q_low, np.int64)
                own = scores == np.iinfo(np.int64).min
                bins = np.where(own | (scores < low), -1, np.minimum((scores - low) // width, BINS))
                # Bins below a block's own k-th highest can't hold the k-th of all; scores above the range are counted already.
                bins = np.where(bins == BINS, -1, bins)
                best = np.sort(bins, axis=0)[-k:] if len(bins) <= k else np.partition(bins, -k, axis=0)[-k:]
                found = pd.DataFrame({"id": np.tile(queries, len(best)), "bin": best.ravel()})
                yield found[found["bin"] >= 0].groupby(["id", "bin"]).size().reset_index(name="n")

    for width in (BINS ** i for i in reversed(range(passes))):
        counts = (against_all(state).mapInPandas(partial(count, width=width), "id long, bin long, n long")
                  .groupBy("id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        reached = (counts.withColumn("upto", F.sum("n").over(down)).join(state.select("id", "need"), "id")
                   .where("upto >= need").groupBy("id").agg(F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("above")), "bin").alias("hit")))
        state = (state.join(reached, "id", "left")
                 .select("id", "v", F.coalesce(F.col("low") + F.col("hit.bin") * width, "low").alias("low"),
                         (F.col("need") - F.coalesce("hit.above", F.lit(0))).alias("need"))).checkpoint()

    def reach_kth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, queries, scores = _scored(row)
                at, of = np.nonzero((scores >= np.frombuffer(row.q_low, np.int64)) & (scores > np.iinfo(np.int64).min))
                found = pd.DataFrame({"query_id": queries[of], "id": ids[at], "score": scores[at, of]})
                # Of many equal scores a block needs to name only the k smallest ids.
                yield found.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (against_all(state).mapInPandas(reach_kth, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every 50th row of ``embeddings`` with all other rows, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    vectors = (read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v")))
    return top_k(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
