"""User-defined functions and per-task mapping.

Built-in expressions are preferred everywhere; these exist for user code that
needs Python.  They run vectorized (pandas over Arrow batches), never one
Python call per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.scalar import utf16_units


def string_length(a: Column, b: Column | None = None) -> Column:
    """UTF-16 length of one string, or the sum for two; null counts as zero."""
    one = F.coalesce(utf16_units(a), F.lit(0))
    return one if b is None else one + F.coalesce(utf16_units(b), F.lit(0))


def split_tokens(text: Column, sep: str = ",") -> Column:
    """Tokens of a text split at every ``sep``, trailing empty tokens dropped.

    An empty text gives one empty token; leading and inner empty tokens stay.
    """
    parts = F.split(text, F.lit(re.sub(r"(\W)", r"\\\1", sep)), -1)
    keep = F.filter(F.transform(parts, lambda p, i: F.struct(p.alias("t"), i.alias("i"))),
                    lambda e: F.exists(F.slice(parts, e["i"] + 1, F.size(parts)), lambda q: q != ""))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.transform(keep, lambda e: e["t"]))


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
                   setup: Callable[[], object] = lambda: None, teardown: Callable[[object], None] = lambda resource: None) -> DataFrame:
    """Apply ``fn(rows, resource)`` to Arrow batches.

    ``setup`` makes a task's resource before its first row; ``teardown`` gets it
    after the last one, also when the task fails.  Output rows carry ``task``,
    the index of the task (partition) that made them.
    """
    def run(batches):
        from pyspark import TaskContext
        task, resource = TaskContext.get().partitionId(), setup()
        try:
            for pdf in batches:
                yield fn(pdf, resource).assign(task=task)
        finally:
            teardown(resource)

    return df.mapInPandas(run, f"{schema}, task int")
