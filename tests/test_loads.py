"""Loads that stop and go on: the same tables as from one run, with bad rows set aside."""

import os
import tempfile

from pyspark.sql import functions as F

from sqlcheck import assert_same, odd_root
from tidepool.plans import behavior


def in_two_runs(spark, table, job):
    """The result of ``job`` after two runs, each with half of a table's rows and some that the other has too."""
    root, base = tempfile.mkdtemp(prefix="load-"), tempfile.mkdtemp(prefix="state-")
    rows = spark.read.parquet(os.path.join(odd_root(), f"{table}.parquet"))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(10))
    for share in (part < 6, part > 3):
        rows.where(share).repartition(2).write.mode("append").parquet(f"{root}/{table}.parquet")
        result = job(spark, root, base)
    return result, base


def test_routes_are_two_folders(spark):
    rows = behavior.split_routes(spark, odd_root())
    folders = {os.path.basename(os.path.dirname(r[0])) for r in rows.select(F.input_file_name()).distinct().collect()}
    assert folders == {"route=main", "route=side"}
