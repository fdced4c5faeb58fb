"""Partitioned reads of an external relational database table over JDBC.

A single database cursor becomes a parallel scan: the bounds of a numeric or
date split column are read with one small aggregate query, then Spark issues
``partitions`` range queries, one per task.  Filters and column projections
applied to the result are pushed into those queries by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest value of ``column`` in ``table``, read with one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    # Databases differ in the case they give unquoted column aliases.
    values = {name.lower(): value for name, value in row.asDict().items()}
    return values["lo"], values["hi"]


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries split on ``column``.

    Rows whose split value is null or outside the bounds are still read (the
    first and last ranges are open-ended), so the scan returns every row.
    """
    props = dict(properties or {})
    lower, upper = split_bounds(spark, url, table, column, props)
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=max(1, partitions),
        properties=props,
    )
