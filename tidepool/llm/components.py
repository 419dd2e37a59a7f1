"""Connected components of a link table, each named by its smallest member.

Alternating star contraction: links are re-pointed at the smallest neighbour
until every member points straight at its component's smallest id.  All steps
are groupings with map-side aggregation and joins; each round is cut off with a
checkpoint in the shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import shared_dir


def _point(links: DataFrame) -> DataFrame:
    """Every ``a`` links its neighbours (and itself) to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def component_ids(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in the pairs ``a``, ``b``, except the smallest of each component.

    Loops, repeated and mirrored pairs are allowed; a null end drops the pair.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _point(large)
        links = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
