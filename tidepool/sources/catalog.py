"""Catalog tables: partitioned tables created, filled, scanned and repaired through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.files import grouped_for_writing


def create_partitioned(spark: SparkSession, name: str, schema: str, parts, location: str, fmt: str = "orc") -> None:
    """Create the table if absent, stored as ``fmt`` at ``location`` and partitioned by ``parts``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'")


def insert_static(spark: SparkSession, name: str, rows: DataFrame, static: dict, dynamic) -> None:
    """INSERT with fixed values for ``static`` partition columns and the rest from the rows."""
    view = f"_src_{name}"
    grouped_for_writing(rows, dynamic).createOrReplaceTempView(view)
    spec = ", ".join([f"{k}='{v}'" for k, v in static.items()] + list(dynamic))
    cols = [c for c in rows.columns if c not in static]
    spark.sql(f"INSERT INTO {name} PARTITION ({spec}) SELECT {', '.join(cols)} FROM {view}")


def insert_dynamic(spark: SparkSession, name: str, rows: DataFrame, parts) -> None:
    """INSERT whose partition values all come from the rows."""
    view = f"_src_{name}"
    grouped_for_writing(rows, parts).createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {name} PARTITION ({', '.join(parts)}) SELECT {', '.join(rows.columns)} FROM {view}")


def load_partition(spark: SparkSession, name: str, folder: str, spec: dict) -> None:
    """Make the data files in ``folder`` the partition ``spec`` of the table; they stay where they are."""
    values = ", ".join(f"{k}='{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {name} ADD PARTITION ({values}) LOCATION '{folder}'")


def recover(spark: SparkSession, name: str) -> None:
    """Register partition folders written beside the table by another job."""
    spark.catalog.recoverPartitions(name)


def partitions(spark: SparkSession, name: str, keys) -> DataFrame:
    """The partitions the catalog knows, one column per partition key."""
    spec = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))
    return spark.sql(f"SHOW PARTITIONS {name}").select(*[spec[k].alias(k) for k in keys])
