"""Physical plans: native jobs stay in the JVM, scans are pruned, long windows never copy rows."""

from __future__ import annotations

import pytest
from termflow.plans import key_values, school, search, text_files

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        search.term_reach,
        search.lines_per_user,
        school.class_score_report,
        school.class_top_students,
        school.exams_of_busiest_classes,
        text_files.top_words,
        text_files.line_tokens,
        key_values.parsed_pairs,
        key_values.doubled_value_lists,
    ],
    ids=lambda j: j.__name__,
)
def test_native_jobs_have_no_python_operators(spark, sf_small, capsys, job):
    plan = plan_of(job(spark, sf_small), capsys)
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_scans_read_only_needed_columns(spark, sf_small, capsys):
    plan = plan_of(search.term_reach(spark, sf_small), capsys)
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    plan = plan_of(school.students_with_exams(spark, sf_small), capsys)
    assert "ReadSchema: struct<score_id:bigint,student_id:bigint,score:int>" in plan
    assert "PushedFilters: [IsNotNull(student_id)]" in plan
    assert "ReadSchema: struct<student_id:bigint,name:string>" in plan


def test_filters_reach_the_scan(spark, sf_small, capsys):
    plan = plan_of(school.class_score_report(spark, sf_small), capsys)
    assert "GreaterThanOrEqual(score,0)" in plan and "LessThanOrEqual(score,100)" in plan
    plan = plan_of(school.students_of_class_sql(spark, sf_small), capsys)
    assert "EqualTo(class_name,class-07)" in plan


def test_top_k_key_set_is_broadcast_after_a_limit(spark, sf_small, capsys):
    plan = plan_of(school.exams_of_busiest_classes(spark, sf_small), capsys)
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan

