"""Loading the raw tables of a data folder.

Each raw input is one Parquet table named after its content under a common
folder (``ratings.parquet``, ``topic_messages.parquet`` and so on).  Reads
are lazy: column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
