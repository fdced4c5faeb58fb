"""Keyed aggregates: fold, gather, count and seeded two-level aggregates per key.

All of them are plain ``groupBy`` plans, so Spark aggregates partially on the
map side before the shuffle (the combiner of a MapReduce job) and a hot key
costs one partial row per task, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, key: str, value: Column | str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key as a 64-bit integer; null when a key has no values."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(v.cast("bigint")).alias(name))


def group_by_key(df: DataFrame, key: str, value: str, name: str = "vals") -> DataFrame:
    """All values per key, duplicates kept, sorted ascending.

    The list of a key is built in one task, so this is for groups whose
    values fit in memory; use :func:`reduce_by_key` when a fold is enough.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key; a null key forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(
    df: DataFrame, key: str, bucket: str, value: str, zero: int, name: str = "agg"
) -> DataFrame:
    """Seeded maximum per key and bucket, then the sum of those maxima per key.

    The bucket is an explicit column, so the result never depends on how rows
    are split into partitions.
    """
    per_bucket = df.groupBy(key, bucket).agg(
        F.greatest(F.lit(zero), F.coalesce(F.max(value), F.lit(zero))).alias("_m")
    )
    return per_bucket.groupBy(key).agg(F.sum(F.col("_m").cast("bigint")).alias(name))


def count_distinct_keys(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Number of distinct values of ``key``, a null key counting as one value."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(name))


def predicate_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with the number of rows matching each predicate, in one scan."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def token_counts(df: DataFrame, tokens: Column, name: str = "token", count_name: str = "cnt") -> DataFrame:
    """Occurrences of each element of the array column ``tokens`` over all rows."""
    return (
        df.select(F.explode(tokens).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
