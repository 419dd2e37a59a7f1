"""Aggregates written by users, computed in parts and merged.

Every task folds its rows into one state per group, and only these states are
shuffled, so a group may hold any share of the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Groups that a task holds before it hands their states on.
MOST_GROUPS = 100_000


class Aggregate:
    """Override the four steps; a state is any value that can be pickled.

    ``fields`` declares the columns that ``result`` gives.  ``merge`` must give the same state
    however the rows were parted.
    """

    fields = ""

    def start(self):
        """The state of no rows."""
        raise NotImplementedError

    def add(self, state, rows: pd.DataFrame):
        """The state with more rows of its group."""
        raise NotImplementedError

    def merge(self, a, b):
        """The state of the rows of both."""
        raise NotImplementedError

    def result(self, state) -> tuple:
        """Values of ``fields``."""
        return (state,)


def aggregate(df: DataFrame, keys: list[str], columns: list[str], own: Aggregate) -> DataFrame:
    """(*keys, *fields) with one row per group; null keys form groups of their own.

    ``add`` gets the named columns, with Arrow types, so that large numbers and nulls stay as they are.
    """
    rows = df.select(*keys, *[c for c in columns if c not in keys])
    key_types = StructType([rows.schema[k] for k in keys])
    partial = StructType(list(key_types)).add("state_", "binary")
    final = StructType([*key_types, *StructType.fromDDL(own.fields)])
    partial_arrow, final_arrow = to_arrow_schema(partial), to_arrow_schema(final)

    def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, object] = {}
        for batch in batches:
            for key, part in batch.to_pandas(types_mapper=pd.ArrowDtype).groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in key)
                states[key] = own.add(states[key] if key in states else own.start(), part[columns])
            if len(states) >= MOST_GROUPS:
                yield batch_of([(*k, pickle.dumps(s)) for k, s in states.items()], partial_arrow)
                states = {}
        yield batch_of([(*k, pickle.dumps(s)) for k, s in states.items()], partial_arrow)

    def join(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        state = reduce(own.merge, map(pickle.loads, parts["state_"].to_pylist()))
        return pa.Table.from_batches([batch_of([(*[k.as_py() for k in key], *own.result(state))], final_arrow)])

    return rows.mapInArrow(fold, partial).groupBy(*keys).applyInArrow(join, final)
