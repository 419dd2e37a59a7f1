"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import near_duplicates, packing, quality_rules, surrogates, toxicity
from tidepool.session import work_path
from tidepool.sources.tables import in_buckets, read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects; cutoffs come from the ``labels`` of documents still here."""
    return quality_rules.judge(docs, read_table(spark, root, "labels"), with_rows=True).where("kept").select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under 0.3, learned from the ``labels`` of documents still here."""
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.scores("text", model)["score"] < 0.3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of smallest id of every group of near duplicates; one without an id only if none has any."""
    # Rows get numbers, since they may lack an id or share one.  Written out: Spark may number a row anew each time it reads it.
    # In buckets by number, they move once and not for each join.
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    rows = in_buckets(numbered.repartition("number"), "number", work_path(spark, "numbered"))
    groups = near_duplicates.near_duplicates(rows.select("number", "row.text"), "number").select("number", "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")
    first = groups.join(rows.select("number", order.alias("order")), "number").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets and ``n_chars`` counted anew."""
    replaced = surrogates.with_surrogates(docs, "pipeline key").drop("n_replaced")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", good_quality), ("toxicity", not_toxic), ("near duplicates", one_of_each_group),
          ("personal data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all ``documents`` that pass the stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
