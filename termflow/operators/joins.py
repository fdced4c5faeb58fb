"""Equi-joins and the filter of a table by a small, bounded key set."""

from __future__ import annotations

from pyspark.sql import DataFrame


def inner_join(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Inner equi-join on ``key``; repeated keys multiply.

    By SQL rules a null key matches nothing; ``null_safe`` makes null keys
    match each other.  The strategy (broadcast, shuffled hash or sort-merge,
    with skew splitting) is left to the optimizer and adaptive execution.
    """
    if not null_safe:
        return left.join(right, key, "inner")
    cond = left[key].eqNullSafe(right[key])
    return left.join(right, cond, "inner").drop(right[key])


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``.

    Spark chooses the strategy; a caller whose key set is bounded, such as the
    output of a top-k, can mark it with ``broadcast``.
    """
    return df.join(keys, key, "left_semi")
