"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import checkpoint_dir


def scratch_path(df: DataFrame, name: str) -> str:
    """A new path for ``name`` in the shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage like a checkpoint.  The files also give Spark the
    true size of the table, so it broadcasts it in later joins only if it is
    under the session's threshold.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns``, plus every input column packed in ``_row``.

    An operator can then add columns of any name; ``select("_row.*")`` gives
    the input back unchanged.
    """
    return df.select(*columns, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))


def body(column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
