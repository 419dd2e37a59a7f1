"""Top-N per group.

The rank filter compares ``row_number`` with a literal, which Spark turns into
a ``WindowGroupLimit``: each task keeps at most ``n`` rows per group before the
shuffle, so a group with many candidates never travels whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by, order_by, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in a total order, numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
