"""Jobs over the enrolment and exam tables (``students``, ``exam_scores``).

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over views named after
the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import bracket_list, text_or_null_word
from termflow.operators.joins import inner_join, semi_join_keys
from termflow.operators.keyed import (
    aggregate_by_key,
    count_by_key,
    group_by_key,
    predicate_counts,
    reduce_by_key,
)
from termflow.operators.ordering import top_k, top_k_per_group
from termflow.operators.udf import grade_letter, partial_then_final_sum, passed_in_arrow
from termflow.session import fresh_path
from termflow.sinks.files import (
    copy_dataset,
    partition_files,
    shared_total,
    write_text_lines,
    rows_for_caller,
)
from termflow.sources.tables import read_table

def _valid_score():
    """A score counts when it is present and from 0 to 100 (-1 marks an absent student)."""
    return F.col("score").between(0, 100)


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


# --- sources and results handed to the caller -------------------------------------------

def class_names_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute a caller-held list: the distinct class names of the students.

    The list is small by nature (one entry per class); it is gathered on the
    driver, as a caller would hold it, and distributed again.
    """
    names = [r[0] for r in rows_for_caller(_students(spark, data_dir).select("class_name").distinct())]
    return spark.createDataFrame([(n,) for n in names], "class_name string")


CLASS_NAMES_SQL = "SELECT DISTINCT class_name FROM students"


def exams_per_subject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand every row of a small aggregate to the caller: exam rows per subject."""
    counts = count_by_key(_exams(spark, data_dir), "subject")
    rows = list(rows_for_caller(counts))
    return spark.createDataFrame(rows, "subject string, n bigint")


EXAMS_PER_SUBJECT_SQL = "SELECT subject, count(*)::BIGINT AS n FROM exam_scores GROUP BY subject"


def students_per_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row holding a map from each class to its number of students."""
    counts = count_by_key(_students(spark, data_dir), "class_name")
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("class_name", "n"))).alias("m"))


STUDENTS_PER_CLASS_MAP_SQL = """
SELECT map(list(class_name), list(n)) AS m FROM (SELECT class_name, count(*)::BIGINT AS n FROM students GROUP BY class_name)
"""


def score_total_by_side_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam row adds its score to a total shared by all workers."""
    total, rows = shared_total(_exams(spark, data_dir), "score")
    return spark.createDataFrame([(total, rows)], "total bigint, rows bigint")


SCORE_TOTAL_SQL = "SELECT sum(score)::BIGINT AS total, count(*)::BIGINT AS rows FROM exam_scores"


def students_by_partition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition of students writes its rows to one file of its own; read the folder back."""
    folder = fresh_path(spark, "students-by-partition")
    partition_files(_students(spark, data_dir), folder)
    return spark.read.parquet(folder).select("student_id", "name", "class_name", "enrolled_ts")


STUDENTS_SQL = "SELECT student_id, name, class_name, enrolled_ts FROM students"


def students_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` students by id, printed as a text table."""
    first = _students(spark, data_dir).orderBy("student_id").limit(n).select(
        "student_id", "name", "class_name", "enrolled_ts"
    )
    first.show(n, truncate=False)
    return first


STUDENTS_PREVIEW_SQL = (
    "SELECT student_id, name, class_name, enrolled_ts FROM students ORDER BY student_id LIMIT 20"
)


def student_ids_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every student id as a text line into a new folder and read it back."""
    folder = fresh_path(spark, "student-ids")
    write_text_lines(_students(spark, data_dir).select(F.col("student_id").cast("string")), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


STUDENT_IDS_TEXT_SQL = "SELECT student_id::VARCHAR AS line FROM students"


def copy_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the exam table to a new location in parallel and check the row counts agree."""
    target = fresh_path(spark, "exam-scores-copy")
    return copy_dataset(spark, _exams(spark, data_dir), target)


EXAM_SCORES_SQL = "SELECT score_id, student_id, class_name, subject, score, taken_ts FROM exam_scores"


# --- keyed aggregates --------------------------------------------------------------------

def valid_score_total_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of valid scores (0 to 100) per class; null for a class without one."""
    exams = _exams(spark, data_dir).select("class_name", F.when(_valid_score(), F.col("score")).alias("score"))
    return reduce_by_key(exams, "class_name", "score")


VALID_SCORE_TOTAL_PER_CLASS_SQL = """
SELECT class_name, sum(CASE WHEN score BETWEEN 0 AND 100 THEN score END)::BIGINT AS total
FROM exam_scores GROUP BY class_name
"""


def exam_ids_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exam result ids of each student, duplicates kept, sorted; null ids form one group."""
    return group_by_key(_exams(spark, data_dir), "student_id", "score_id", "score_ids")


EXAM_IDS_PER_STUDENT_SQL = """
SELECT student_id, list_sort(list(score_id)) AS score_ids FROM exam_scores GROUP BY student_id
"""


def seeded_best_score_sum(spark: SparkSession, data_dir: str, zero: int = 11) -> DataFrame:
    """Per class: the sum over subjects of the larger of ``zero`` and the best score."""
    return aggregate_by_key(_exams(spark, data_dir), "class_name", "subject", "score", zero)


SEEDED_BEST_SCORE_SUM_SQL = """
SELECT class_name, sum(m)::BIGINT AS agg FROM (
  SELECT class_name, subject, greatest(11, coalesce(max(score), 11)) AS m
  FROM exam_scores GROUP BY class_name, subject) GROUP BY class_name
"""


def exam_id_digit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In one scan: exam ids whose decimal text contains '3', and those containing '11'."""
    text = F.col("score_id").cast("string")
    return predicate_counts(
        _exams(spark, data_dir), {"with_3": text.contains("3"), "with_11": text.contains("11")}
    )


EXAM_ID_DIGIT_COUNTS_SQL = """
SELECT count_if(contains(score_id::VARCHAR, '3'))::BIGINT AS with_3,
       count_if(contains(score_id::VARCHAR, '11'))::BIGINT AS with_11 FROM exam_scores
"""


def valid_score_total_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of valid scores per subject with a user-written partial and final reducer."""
    exams = _exams(spark, data_dir).select("subject", F.when(_valid_score(), F.col("score")).alias("score"))
    return partial_then_final_sum(exams, "subject", "score", "total")


VALID_SCORE_TOTAL_PER_SUBJECT_SQL = """
SELECT subject, sum(CASE WHEN score BETWEEN 0 AND 100 THEN score END)::BIGINT AS total
FROM exam_scores GROUP BY subject
"""


# --- ordering and limits -----------------------------------------------------------------

def students_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student ordered by name (UTF-8 bytes, nulls first), then id."""
    return _students(spark, data_dir).select("student_id", "name").orderBy(
        F.col("name").asc_nulls_first(), F.col("student_id").asc()
    )


STUDENTS_BY_NAME_SQL = "SELECT student_id, name FROM students ORDER BY name ASC NULLS FIRST, student_id"


def first_exams(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` exam rows with the smallest result ids."""
    return _exams(spark, data_dir).orderBy("score_id").limit(n).select("score_id", "student_id", "score")


FIRST_EXAMS_SQL = "SELECT score_id, student_id, score FROM exam_scores ORDER BY score_id LIMIT 3"


def students_of_class_sql(spark: SparkSession, data_dir: str, class_name: str = "class-07") -> DataFrame:
    """Register students as a temporary view and select one class with SQL."""
    _students(spark, data_dir).createOrReplaceTempView("enrolled_students")
    return spark.sql(
        "SELECT student_id, name FROM enrolled_students WHERE class_name = :class_name",
        args={"class_name": class_name},
    )


STUDENTS_OF_CLASS_SQL = "SELECT student_id, name FROM students WHERE class_name = 'class-07'"


# --- row-wise maps and filters -----------------------------------------------------------

def doubled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam score doubled."""
    return _exams(spark, data_dir).select("score_id", (F.col("score") * 2).alias("doubled"))


DOUBLED_SCORES_SQL = "SELECT score_id, score * 2 AS doubled FROM exam_scores"


def passed_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each exam passed (score >= 60), converting a whole partition per call."""
    return passed_in_arrow(_exams(spark, data_dir).select("score_id", "score"))


PASSED_SQL = "SELECT score_id, score >= 60 AS passed FROM exam_scores"


def even_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose id is even."""
    return _students(spark, data_dir).where(F.col("student_id") % 2 == 0).select("student_id", "class_name")


EVEN_STUDENTS_SQL = "SELECT student_id, class_name FROM students WHERE student_id % 2 = 0"


def class_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class number after the last '-' of each class name, as an integer."""
    name = F.col("class_name")
    suffix = F.substring_index(name, "-", -1)
    number = F.when(name.contains("-") & suffix.rlike(r"\A[0-9]+\z"), suffix.try_cast("int"))
    return _students(spark, data_dir).select("student_id", number.alias("class_no"))


CLASS_NUMBERS_SQL = """
SELECT student_id,
  CASE WHEN contains(class_name, '-') AND regexp_full_match(split_part(class_name, '-', -1), '[0-9]+')
       THEN TRY_CAST(split_part(class_name, '-', -1) AS INTEGER) END AS class_no
FROM students
"""


def score_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double, add one, remainder by two (sign of the score) and the larger of score and 11."""
    s = F.col("score")
    return _exams(spark, data_dir).select(
        "score_id",
        (s * 2).alias("doubled"),
        (s + 1).alias("plus_one"),
        (s % 2).alias("parity"),
        F.when(s.isNotNull(), F.greatest(s, F.lit(11))).alias("at_least_11"),
    )


SCORE_ARITHMETIC_SQL = """
SELECT score_id, score * 2 AS doubled, score + 1 AS plus_one, score % 2 AS parity,
       CASE WHEN score IS NOT NULL THEN greatest(score, 11) END AS at_least_11 FROM exam_scores
"""


def student_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'name id' labels, a missing name printed as null."""
    return _students(spark, data_dir).select(
        "student_id",
        F.concat(text_or_null_word("name"), F.lit(" "), F.col("student_id").cast("string")).alias("label"),
    )


STUDENT_LABELS_SQL = "SELECT student_id, coalesce(name, 'null') || ' ' || student_id::VARCHAR AS label FROM students"


def class_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, its non-null student names sorted and rendered as '[a, b, c]'."""
    return _students(spark, data_dir).groupBy("class_name").agg(
        bracket_list(F.sort_array(F.collect_list("name"))).alias("names")
    )


CLASS_NAME_LISTS_SQL = """
SELECT class_name,
  '[' || coalesce(array_to_string(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), ', '), '') || ']' AS names
FROM students GROUP BY class_name
"""


def scores_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero for a missing score, and whether any column of the row is missing."""
    exams = _exams(spark, data_dir)
    any_null = F.lit(False)
    for c in exams.columns:
        any_null = any_null | F.col(c).isNull()
    return exams.select(
        "score_id", F.coalesce(F.col("score"), F.lit(0)).alias("score_or_zero"), any_null.alias("any_null")
    )


SCORES_WITH_DEFAULT_SQL = """
SELECT score_id, coalesce(score, 0) AS score_or_zero,
  (score_id IS NULL OR student_id IS NULL OR class_name IS NULL OR subject IS NULL
   OR score IS NULL OR taken_ts IS NULL) AS any_null FROM exam_scores
"""


def letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A letter grade per exam from a user-written vectorized function."""
    return _exams(spark, data_dir).select("score_id", grade_letter(F.col("score")).alias("grade"))


LETTER_GRADES_SQL = """
SELECT score_id, CASE WHEN score BETWEEN 90 AND 100 THEN 'A' WHEN score BETWEEN 80 AND 89 THEN 'B'
  WHEN score BETWEEN 70 AND 79 THEN 'C' WHEN score BETWEEN 60 AND 69 THEN 'D'
  WHEN score BETWEEN 0 AND 59 THEN 'F' END AS grade FROM exam_scores
"""


# --- joins, unions and reports -----------------------------------------------------------

def students_with_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student paired with each of their exam rows."""
    students = _students(spark, data_dir).select("student_id", "name")
    exams = _exams(spark, data_dir).select("student_id", "score_id", "score")
    return inner_join(students, exams, "student_id").select("student_id", "name", "score_id", "score")


STUDENTS_WITH_EXAMS_SQL = """
SELECT s.student_id, s.name, e.score_id, e.score FROM students s JOIN exam_scores e ON s.student_id = e.student_id
"""


def nested_exam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam result nested with its student as two records."""
    joined = students_with_exams(spark, data_dir)
    return joined.select(
        F.struct("student_id", "name").alias("student"), F.struct("score_id", "score").alias("exam")
    )


NESTED_EXAM_RECORDS_SQL = """
SELECT {'student_id': s.student_id, 'name': s.name} AS student, {'score_id': e.score_id, 'score': e.score} AS exam
FROM students s JOIN exam_scores e ON s.student_id = e.student_id
"""


def exams_of_busiest_classes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Exam rows of the ``k`` classes with the most exam rows (ties by class name)."""
    exams = _exams(spark, data_dir)
    busiest = top_k(count_by_key(exams, "class_name"), [F.desc("n"), F.asc("class_name")], k)
    # At most k keys.
    return semi_join_keys(exams, F.broadcast(busiest.select("class_name")), "class_name").select(*exams.columns)


EXAMS_OF_BUSIEST_CLASSES_SQL = """
SELECT e.* FROM exam_scores e WHERE class_name IN (
  SELECT class_name FROM exam_scores GROUP BY class_name ORDER BY count(*) DESC, class_name LIMIT 3)
"""


def class_names_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names of all students followed by those of all exam rows, duplicates kept."""
    return _students(spark, data_dir).select("class_name").unionByName(
        _exams(spark, data_dir).select("class_name")
    )


CLASS_NAMES_ALL_SQL = "SELECT class_name FROM students UNION ALL SELECT class_name FROM exam_scores"


def class_names_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct class names across students and exam rows."""
    return class_names_all(spark, data_dir).distinct()


CLASS_NAMES_DISTINCT_SQL = "SELECT class_name FROM students UNION SELECT class_name FROM exam_scores"


def _counted_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per exam (copies share score_id), valid score, student known.
    exams = (
        _exams(spark, data_dir)
        .where(_valid_score())
        .select("score_id", "student_id", "score")
        .dropDuplicates(["score_id"])
    )
    students = _students(spark, data_dir).select("student_id", "class_name", "name")
    return exams.join(students, "student_id")


def class_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: students examined, exams, mean and best valid score."""
    return _counted_exams(spark, data_dir).groupBy("class_name").agg(
        F.count_distinct("student_id").alias("n_students"),
        F.count(F.lit(1)).alias("n_exams"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
    )


_COUNTED_EXAMS_SQL = """
SELECT DISTINCT e.score_id, e.student_id, e.score, s.class_name, s.name
FROM exam_scores e JOIN students s ON e.student_id = s.student_id
WHERE e.score BETWEEN 0 AND 100
"""

CLASS_SCORE_REPORT_SQL = f"""
SELECT class_name, count(DISTINCT student_id)::BIGINT AS n_students, count(DISTINCT score_id)::BIGINT AS n_exams,
       avg(score)::DOUBLE AS avg_score, max(score) AS max_score
FROM ({_COUNTED_EXAMS_SQL}) GROUP BY class_name
"""


def class_top_students(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` students with the best average valid score in each class."""
    averages = _counted_exams(spark, data_dir).groupBy("class_name", "student_id", "name").agg(
        F.avg("score").alias("avg_score")
    )
    ranked = top_k_per_group(
        averages, ["class_name"], [F.desc("avg_score"), F.asc("student_id")], k
    )
    return ranked.select("class_name", "rnk", "student_id", "name", "avg_score")


CLASS_TOP_STUDENTS_SQL = f"""
SELECT class_name, rnk::INTEGER AS rnk, student_id, name, avg_score FROM (
  SELECT class_name, student_id, name, avg_score,
         row_number() OVER (PARTITION BY class_name ORDER BY avg_score DESC, student_id) AS rnk
  FROM (SELECT class_name, student_id, name, avg(score)::DOUBLE AS avg_score
        FROM ({_COUNTED_EXAMS_SQL}) GROUP BY class_name, student_id, name))
WHERE rnk <= 3
"""

