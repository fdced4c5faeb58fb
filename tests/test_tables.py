"""Merged member table, record tables and the word index, on hand-written lines."""

from __future__ import annotations

from dataclasses import dataclass

import pytest

from termflow.functions.records import as_records, record_schema
from termflow.plans import key_values, members, word_index

LINES = "file_name string, line_no bigint, line string"


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), LINES)


def current(spark):
    return {r.id: r.name for r in spark.table(members.CURRENT_MEMBERS_TABLE).collect()}


def test_loads_update_and_insert_members(spark, scratch):
    first = lines(
        spark, ("a", 1, "1,ann"), ("a", 2, "2,bob"), ("a", 10, "1,Ann"), ("a", 9, "1,no"), ("a", 3, "-3.7,"), ("a", 4, " 4,x"),
        ("a", 5, "5"), ("a", 6, "2147483648,x"), ("a", 7, ""),
    )
    second = lines(spark, ("b", 1, "2,\\N"), ("b", 2, "6,eve,more"), ("b", 3, "1,Ann"))
    members.create_current_members(spark)
    assert members.merge_members(first, reject_folder=f"{scratch}/rejects") == 4
    assert current(spark) == {1: "Ann", 2: "bob", -3: "", 5: None}
    rejected = {(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejected == {("a", 4, " 4,x"), ("a", 6, "2147483648,x"), ("a", 7, "")}
    members.merge_members(second)
    after = {1: "Ann", 2: None, -3: "", 5: None, 6: "eve"}
    assert current(spark) == after
    for again in (first, second, first.unionByName(second), first.where("false")):
        assert members.merge_members(again) == 0 and current(spark) == after


def test_a_failed_merge_leaves_the_table(spark):
    members.create_current_members(spark)
    members.merge_members(lines(spark, ("a", 1, "1,ann")))
    broken = lines(spark, ("b", 1, "1,bob")).selectExpr("file_name", "line_no", "if(line_no > 0, raise_error('made up'), line) AS line")
    with pytest.raises(Exception, match="made up"):
        members.merge_members(broken)
    assert current(spark) == {1: "ann"}


def test_schema_comes_from_the_record_type(spark, scratch):
    assert record_schema(key_values.Person).simpleString() == "struct<age:int,name:string>"
    rows = [("p", 1, "Ann ,+7,x"), ("p", 2, ",-1"), ("p", 3, "bob"), ("p", 4, "bob, 5"), ("p", 5, "bob,5.0"), ("p", 6, "Ann ,+7")]
    lines(spark, *rows).write.parquet(f"{scratch}/person_lines.parquet")
    table = key_values.people_table(spark, scratch, f"{scratch}/rejects")
    assert [(f.name, f.nullable) for f in table.schema] == [("age", False), ("name", True)]
    assert sorted(tuple(r) for r in table.collect()) == [(-1, ""), (7, "Ann "), (7, "Ann ")]
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [3, 4, 5]
    with pytest.raises(Exception, match="Person.age is null"):
        as_records(spark.createDataFrame([(None, "x")], "age int, name string"), key_values.Person).collect()

    @dataclass
    class Odd:
        x: list[int]

    with pytest.raises(TypeError, match="Odd.x"):
        record_schema(Odd)


def test_a_lookup_opens_one_part_of_the_index(spark, capsys):
    rows = [("f1", 1, "a b  a\tb c"), ("f1", 12, "a"), ("f1", 3, "a,"), ("f2", 1, ""), ("f2", 2, "b"), ("f3", 1, "a b  a")]
    word_index.write_word_index(lines(spark, *rows), "few_words", parts=8)
    found = word_index.find_word(spark, "a", "few_words")
    assert {tuple([r.file_name, r.cnt, *r.line_nos]) for r in found.collect()} == {("f1", 3, 1, 12), ("f3", 2, 1)}
    assert word_index.find_word(spark, "nowhere", "few_words").count() == 0
    capsys.readouterr()
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(word,a)" in plan
