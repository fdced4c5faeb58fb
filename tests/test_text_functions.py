"""Tokenizers, field access and strict parsing on hand-built rows, odd ones included."""

from __future__ import annotations

import pytest

from termflow.functions import (
    field,
    first_field,
    parse_int_strict,
    parse_int_table,
    split_keep_empty,
    table_text,
    utf8_text,
    whitespace_tokens,
)

# Lines with doubled, leading and trailing spaces, newlines and empties.
SPLIT_CASES = [
    ("a  a", ["a", "", "a"], ["a", "a"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], []),
    ("  ", [], []),
    ("a\na", ["a\na"], ["a", "a"]),
    ("a \n", ["a", "\n"], ["a"]),
    ("x\ty z\r", ["x\ty", "z\r"], ["x", "y", "z"]),
    ("café bar 　b", ["café bar", "　b"], ["café bar", "　b"]),
    ("a\fb  c  ", ["a\fb", "", "c"], ["a", "b", "c"]),
]


def test_split_and_whitespace_tokens(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SPLIT_CASES], "s string")
    got = df.select("s", split_keep_empty("s").alias("p"), whitespace_tokens("s").alias("w")).collect()
    by_line = {r.s: (r.p, r.w) for r in got}
    for line, pieces, words in SPLIT_CASES:
        assert by_line[line] == (pieces, words), line


def test_split_other_delimiters(spark):
    df = spark.createDataFrame([("1,2,,a,",), (",,,",), ("",), ("a.b..c",)], "s string")
    got = {r.s: (r.c, r.d) for r in df.select("s", split_keep_empty("s", ",").alias("c"), split_keep_empty("s", ".").alias("d")).collect()}
    assert got["1,2,,a,"][0] == ["1", "2", "", "a"]
    assert got[",,,"][0] == []
    assert got[""][0] == [""]
    assert got["a.b..c"][1] == ["a", "b", "", "c"]


def test_null_line_gives_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    row = df.select(split_keep_empty("s").alias("p"), whitespace_tokens("s").alias("w")).first()
    assert row.p is None and row.w is None


def test_fields(spark):
    df = spark.createDataFrame([("ra 5",), ("ra",), (" ra 5",), ("ra\t5",), ("u  t",), ("",)], "s string")
    got = {r.s: (r.f0, r.f1, r.first) for r in df.select("s", field("s", 0).alias("f0"), field("s", 1).alias("f1"), first_field("s").alias("first")).collect()}
    assert got["ra 5"] == ("ra", "5", "ra")
    assert got["ra"] == ("ra", None, "ra")
    assert got[" ra 5"] == ("", "ra", "")
    assert got["ra\t5"] == ("ra\t5", None, "ra\t5")
    assert got["u  t"] == ("u", "", "u")
    assert got[""] == ("", None, "")


@pytest.mark.parametrize(
    "text, strict, table",
    [
        ("12", 12, 12),
        ("-7", -7, -7),
        ("+7", 7, None),
        ("007", 7, 7),
        (" 8", None, None),
        ("8 ", None, None),
        ("9.5", None, 9),
        ("-9.5", None, -9),
        ("9.", None, None),
        ("2147483647", 2147483647, 2147483647),
        ("2147483648", None, None),
        ("-2147483648", -2147483648, -2147483648),
        ("3000000000.5", None, None),
        ("", None, None),
        ("\\N", None, None),
        ("x1", None, None),
        ("5\r", None, None),
        ("١", None, None),
    ],
)
def test_integer_parsing(spark, text, strict, table):
    row = spark.createDataFrame([(text,)], "s string").select(
        parse_int_strict("s").alias("a"), parse_int_table("s").alias("b")
    ).first()
    assert (row.a, row.b) == (strict, table)


def test_table_text_marks_null(spark):
    df = spark.createDataFrame([("\\N",), ("",), ("x",)], "s string")
    assert [r.t for r in df.select(table_text("s").alias("t")).collect()] == [None, "", "x"]


def test_utf8_decoding(spark):
    # Made-up payloads: valid text, GBK bytes, a stray high byte, a surrogate, empty.
    payloads = [
        "café 中".encode(),
        "中文".encode("gbk"),
        b"ab\xff",
        b"\xed\xa0\x80",
        b"",
    ]
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == ["café 中", None, None, None, ""]
