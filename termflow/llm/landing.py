"""Intermediate tables kept on shared storage, so that later steps neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termflow.session import fresh_path


def landed(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below the work root and read it back.

    The copy cuts the lineage: later steps read files that survive lost
    executors instead of repeating the work above.  The folder is new for
    every call and belongs to the run that made it.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
