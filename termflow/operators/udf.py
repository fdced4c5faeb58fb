"""User-written functions run through Arrow batches, for logic kept in Python.

Each helper here has a native twin elsewhere in the library; these exist for
users whose logic is easier to state in Python.  All of them move data in
Arrow batches (vectorized), never one Python call per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import StringType

from termflow.functions.text import WORD_PATTERN
from termflow.session import ship_to_executors


def _grade_letter(score: pd.Series) -> pd.Series:
    """Letter grade of a score: A 90-100, B 80-89, C 70-79, D 60-69, F 0-59, else null."""
    import numpy as np

    s = score.astype("float64").to_numpy()
    valid = (s >= 0) & (s <= 100)
    letters = np.select([s >= 90, s >= 80, s >= 70, s >= 60], ["A", "B", "C", "D"], default="F")
    return pd.Series(np.where(valid, letters, None), index=score.index, dtype="object")


def grade_letter(score: Column) -> Column:
    """Vectorized user function giving the letter grade of ``score``."""
    ship_to_executors(SparkSession.getActiveSession())
    return pandas_udf(_grade_letter, StringType())(score)


def passed_in_arrow(df: DataFrame, score: str = "score", key: str = "score_id") -> DataFrame:
    """``(key, passed)`` with ``passed = score >= 60``, one Arrow batch per call."""
    import pyarrow.compute as pc

    ship_to_executors(df.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            passed = pc.greater_equal(b.column(score), 60)
            yield pa.RecordBatch.from_arrays([b.column(key), passed], names=[key, "passed"])

    return df.select(key, score).mapInArrow(mark, f"{key} bigint, passed boolean")


def partial_then_final_sum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key`` with a user-written partial and final step.

    The partial step folds each partition on its own (a combiner); only one
    row per key and partition is shuffled.  The final step merges those
    partial rows per key.  Both steps are associative, so neither the
    partitioning nor the merge order changes the result.  A key without any
    non-null value gets null.
    """
    ship_to_executors(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, part_total bigint, part_n bigint"

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[object, list[int]] = {}
        for f in frames:
            vals = f[value]
            g = pd.DataFrame({key: f[key], "v": vals.fillna(0).astype("int64"), "n": vals.notna().astype("int64")})
            sums = g.groupby(key, dropna=False, sort=False)[["v", "n"]].sum()
            for k, row in zip(sums.index, sums.itertuples(index=False)):
                cur = acc.setdefault(k, [0, 0])
                cur[0] += int(row.v)
                cur[1] += int(row.n)
        if acc:
            yield pd.DataFrame(
                {
                    key: list(acc.keys()),
                    "part_total": [v[0] for v in acc.values()],
                    "part_n": [v[1] for v in acc.values()],
                }
            )

    def final(parts: pd.DataFrame) -> pd.DataFrame:
        n = int(parts["part_n"].sum())
        total = int(parts["part_total"].sum()) if n else None
        return pd.DataFrame({key: [parts[key].iloc[0]], name: pd.array([total], dtype="Int64")})

    partials = df.select(key, value).mapInPandas(partial, schema)
    return partials.groupBy(key).applyInPandas(final, f"{key} {key_type}, {name} bigint")


@udtf(returnType="pos int, token string", useArrow=True)
class LineTokens:
    """Table function: one row per whitespace token of a line, with its position from 0."""

    def eval(self, line: str | None):
        if line is None:
            return
        import re

        for pos, match in enumerate(re.finditer(WORD_PATTERN, line)):
            yield pos, match.group(0)


def tokens_with_positions(df: DataFrame, line: str = "line") -> DataFrame:
    """Each row joined laterally with the tokens of its ``line`` column."""
    ship_to_executors(df.sparkSession)
    return df.lateralJoin(LineTokens(F.col(line).outer()))
