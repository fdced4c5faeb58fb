"""Global sorts, ordered limits and top-k, globally and per group.

Ties are always broken by an explicit key so results are deterministic;
strings compare by UTF-8 bytes (Spark's default binary collation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rnk") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task
    keeps its own best ``k``), so only ``k`` rows per task reach the final
    merge; the numbering then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rnk"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
