"""Session settings the jobs rely on.

All times in the data are UTC, so jobs pin the session time zone to UTC
before building plans that truncate or format timestamps.  Lineage is cut
by reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make day, hour and date formatting follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    The cluster names it in ``spark.checkpoint.dir``; a folder already set on
    the SparkContext is used next, then ``_checkpoints`` under the SQL
    warehouse, which a cluster keeps on shared storage.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if current is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if current:
        return current
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables a job writes.

    The base is ``reelkit.output.dir`` when set, else ``tables`` beside the
    checkpoints.  Each run gets its own sub-folder, so runs never overwrite
    one another.
    """
    base = spark.conf.get("reelkit.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/../reelkit-tables"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable, eager)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
