"""Every batch job against its reference SQL, on the smallest tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from termflow.plans import key_values, members, school, search, text_files

from .conftest import data_root, duck_for

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_for(path)


def test_ordered_results_keep_their_order(spark, folder):
    path, con = folder
    pairs = [
        (school.students_by_name, school.STUDENTS_BY_NAME_SQL),
        (search.lines_per_user, search.LINES_PER_USER_SQL),
        (key_values.doubled_value_totals, key_values.DOUBLED_VALUE_TOTALS_SQL),
        (school.first_exams, school.FIRST_EXAMS_SQL),
    ]
    for job, sql in pairs:
        got = [tuple(r) for r in job(spark, path).collect()]
        expected = [tuple(r) for r in con.sql(sql).fetchall()]
        assert got == expected, job.__name__


def test_catalog_sample_is_three_table_rows(spark, folder):
    path, con = folder
    rows = [tuple(r) for r in members.member_table_sample(spark, path).collect()]
    table = [tuple(r) for r in con.sql(members.MEMBER_TABLE_SQL).fetchall()]
    assert len(rows) == min(3, len(table))
    for r in rows:
        assert r in table


def test_value_total_needs_its_argument(spark):
    with pytest.raises(ValueError, match="usage"):
        key_values.value_total(spark, None)


def test_word_count_folder_writes_sorted_tab_lines(spark, scratch):
    # A made-up folder of two text files with tabs, CRLF endings and blank lines.
    src = os.path.join(scratch, "in")
    os.makedirs(os.path.join(src, "sub"))
    with open(os.path.join(src, "a.txt"), "w", newline="") as f:
        f.write("b a\ta  c\r\n\n  \nb\fd, d\n")
    with open(os.path.join(src, "sub", "b.txt"), "w", newline="") as f:
        f.write("a b é\n")
    out = os.path.join(scratch, "out")
    got = {(r.word, r.cnt) for r in text_files.word_count_folder(spark, src, out).collect()}
    assert got == {("a", 2), ("b", 2), ("c", 1), ("d,", 1), ("d", 1), ("a b", 1), ("é", 1)}
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                words = [line.split("\t")[0] for line in f.read().split("\n") if line]
            assert words == sorted(words, key=lambda w: w.encode())
    with pytest.raises(Exception):
        text_files.word_count_folder(spark, src, out)
