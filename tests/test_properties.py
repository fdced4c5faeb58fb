"""Property tests: tokenizers against plain-Python references, results independent of partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from termflow.functions import split_keep_empty, whitespace_tokens
from termflow.operators.keyed import aggregate_by_key, reduce_by_key

# Characters that exercise every tokenizer rule: separators, other Unicode
# spaces that are not separators, accents and an ideograph.
ALPHABET = [" ", " ", " ", "a", "b", "\t", "\n", "\r", "\f", " ", "　", "é", "中", ","]


def java_split(s: str, delim: str) -> list[str]:
    """String.split with a literal delimiter: trailing empty pieces removed."""
    if s == "":
        return [""]
    parts = s.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60))
def test_tokenizers_match_references(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    rows = df.select(
        "i", split_keep_empty("s").alias("sp"), split_keep_empty("s", ",").alias("cm"), whitespace_tokens("s").alias("ws")
    ).collect()
    for r in rows:
        s = lines[r.i]
        assert r.sp == java_split(s, " "), repr(s)
        assert r.cm == java_split(s, ","), repr(s)
        assert r.ws == re.findall(r"[^ \t\n\r\f]+", s), repr(s)


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", "z", ""]), st.sampled_from(["p", "q"]), st.none() | st.integers(-5, 50)), min_size=1, max_size=80),
    st.integers(1, 7),
)
def test_keyed_aggregates_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, b string, v int")
    reference = {tuple(r) for r in reduce_by_key(df.coalesce(1), "k", "v").collect()}
    assert {tuple(r) for r in reduce_by_key(df.repartition(parts), "k", "v").collect()} == reference
    seeded = {tuple(r) for r in aggregate_by_key(df.coalesce(1), "k", "b", "v", 11).collect()}
    assert {tuple(r) for r in aggregate_by_key(df.repartition(parts, "b"), "k", "b", "v", 11).collect()} == seeded
    expected = {}
    for k, b, v in rows:
        best = expected.setdefault(k, {}).get(b, 11)
        expected[k][b] = max(best, v if v is not None else 11)
    assert seeded == {(k, sum(m.values())) for k, m in expected.items()}


def test_seeded_aggregate_examples(spark):
    # Small pairs (key, value) with one bucket, then one bucket per row.
    pairs = [(1, 3), (1, 2), (1, 4), (2, 3)]
    one = spark.createDataFrame([(k, 0, v) for k, v in pairs], "k int, b int, v int")
    each = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(pairs)], "k int, b int, v int")
    assert sorted(map(tuple, aggregate_by_key(one, "k", "b", "v", 11).collect())) == [(1, 11), (2, 11)]
    assert sorted(map(tuple, aggregate_by_key(each, "k", "b", "v", 11).collect())) == [(1, 33), (2, 11)]
