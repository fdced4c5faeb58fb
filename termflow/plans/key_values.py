"""Jobs over ``<key> <int>`` text lines (``kv_lines``) and ``name,age`` lines (``person_lines``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import field, first_field, parse_int_strict, split_keep_empty
from termflow.functions.records import as_records
from termflow.session import fresh_path
from termflow.sources.tables import read_table

# DuckDB forms of the split at single spaces and of the strict integer parse.
_PIECES_SQL = """(CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END)"""


def _strict_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


_PAIRS_SQL = f"""
SELECT p[1] AS key, {_strict_int_sql('p[2]')} AS value FROM (SELECT {_PIECES_SQL} AS p FROM kv_lines)
"""


def parse_kv(lines: DataFrame) -> DataFrame:
    """Add ``key`` (piece 0) and ``value`` (piece 1 as a strict int, else null)."""
    return lines.withColumn("key", field("line", 0)).withColumn("value", parse_int_strict(field("line", 1)))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_kv(read_table(spark, data_dir, "kv_lines")).where(F.col("value").isNotNull()).select("key", "value")


def parsed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key/value line as ``(file_name, line_no, key, value)``; value null if it does not parse."""
    return parse_kv(read_table(spark, data_dir, "kv_lines")).select("file_name", "line_no", "key", "value")


PARSED_PAIRS_SQL = f"""
SELECT file_name, line_no, p[1] AS key, {_strict_int_sql('p[2]')} AS value
FROM (SELECT file_name, line_no, {_PIECES_SQL} AS p FROM kv_lines)
"""


def value_total(spark: SparkSession, input_path: str | None, reject_folder: str | None = None) -> DataFrame:
    """Total of the values of a key/value line table, with good and bad line counts.

    ``input_path`` is the one argument (a line table); without it the job
    stops with a usage message.  Bad lines go with file name and line number
    to ``reject_folder`` (a fresh folder under the work root by default).
    """
    if not input_path:
        raise ValueError("usage: value_total <input path>")
    lines = parse_kv(spark.read.parquet(input_path))
    good: Column = F.col("value").isNotNull()
    folder = reject_folder or fresh_path(spark, "kv-rejects")
    lines.where(~good).select("file_name", "line_no", "line").write.mode("errorifexists").parquet(folder)
    return lines.agg(
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.count_if(good).alias("good_lines"),
        F.count_if(~good).alias("bad_lines"),
    )


def kv_value_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`value_total` over the ``kv_lines`` table of a data folder."""
    return value_total(spark, f"{data_dir.rstrip('/')}/kv_lines.parquet")


VALUE_TOTAL_SQL = f"""
SELECT sum(value)::BIGINT AS total, count(value)::BIGINT AS good_lines,
       (count(*) - count(value))::BIGINT AS bad_lines FROM ({_PAIRS_SQL})
"""


def lines_with_first_field(spark: SparkSession, data_dir: str, key: str = "ra") -> DataFrame:
    """Key/value lines whose text before the first space equals ``key`` exactly."""
    lines = read_table(spark, data_dir, "kv_lines")
    return lines.where(first_field("line") == F.lit(key)).select("file_name", "line_no", "line")


LINES_WITH_FIRST_FIELD_SQL = """
SELECT file_name, line_no, line FROM kv_lines WHERE split_part(line, ' ', 1) = 'ra'
"""


def doubled_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs unioned with themselves, all values per key sorted (each appears twice).

    Values are counted per key and value before they are gathered, so a hot
    key ships one row per distinct value, not one per line; the sorted list
    is rebuilt from the counts.
    """
    pairs = _pairs(spark, data_dir)
    both = pairs.unionByName(pairs)
    per_value = both.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("key").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("value", "n"))),
                lambda x: F.array_repeat(x["value"], x["n"].cast("int")),
            )
        ).alias("vals")
    )


DOUBLED_VALUE_LISTS_SQL = f"""
SELECT key, list_sort(list(value)) AS vals FROM (
  SELECT key, value FROM ({_PAIRS_SQL}) WHERE value IS NOT NULL
  UNION ALL SELECT key, value FROM ({_PAIRS_SQL}) WHERE value IS NOT NULL) GROUP BY key
"""


def doubled_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs unioned with themselves, summed per key, ordered by key."""
    pairs = _pairs(spark, data_dir)
    both = pairs.unionByName(pairs)
    return both.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total")).orderBy("key")


DOUBLED_VALUE_TOTALS_SQL = f"""
SELECT key, (2 * sum(value))::BIGINT AS total FROM ({_PAIRS_SQL}) WHERE value IS NOT NULL GROUP BY key ORDER BY key
"""


# --- name,age records ----------------------------------------------------------------------

def parse_person(lines: DataFrame) -> DataFrame:
    """Add ``name`` (field 0) and ``age`` (field 1 as a strict int) from comma-cut lines."""
    fields = F.split("line", ",", -1)
    return lines.withColumn("name", F.get(fields, 0)).withColumn("age", parse_int_strict(F.get(fields, 1)))


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``name,age`` line as a typed record; null where a field is missing or bad."""
    return parse_person(read_table(spark, data_dir, "person_lines")).select("file_name", "line_no", "name", "age")


PERSON_RECORDS_SQL = f"""
SELECT file_name, line_no, f[1] AS name, {_strict_int_sql('f[2]')} AS age
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM person_lines)
"""


def people_older_than_one(spark: SparkSession, data_dir: str, reject_folder: str | None = None) -> DataFrame:
    """Typed people registered as a SQL view, selecting those older than one.

    Lines without a parseable age are rejected (written with file name and
    line number to ``reject_folder``) and are not part of the view.
    """
    lines = parse_person(read_table(spark, data_dir, "person_lines"))
    pieces = split_keep_empty("line", ",")
    accepted = F.col("age").isNotNull() & (F.size(pieces) >= 2)
    folder = reject_folder or fresh_path(spark, "person-rejects")
    lines.where(~accepted).select("file_name", "line_no", "line").write.mode("errorifexists").parquet(folder)
    lines.where(accepted).select("age", "name").createOrReplaceTempView("people")
    return spark.sql("SELECT age, name FROM people WHERE age > 1")


PEOPLE_OLDER_THAN_ONE_SQL = f"""
SELECT age, name FROM ({PERSON_RECORDS_SQL}) WHERE age > 1
"""


@dataclass
class Person:
    """A person as written on a ``name,age`` line."""

    name: str | None
    age: int


def people_table(spark: SparkSession, data_dir: str, reject_folder: str | None = None, view: str = "person_records") -> DataFrame:
    """A table of :class:`Person` records, registered as ``view`` and printed with its schema.

    Lines without a parseable age go with file name and line number to ``reject_folder``.
    """
    lines = parse_person(read_table(spark, data_dir, "person_lines"))
    folder = reject_folder or fresh_path(spark, "person-rejects")
    lines.where("age IS NULL").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(folder)
    people = as_records(lines.where("age IS NOT NULL"), Person)
    people.createOrReplaceTempView(view)
    people.printSchema()
    people.show()
    return people


PEOPLE_TABLE_SQL = f"SELECT age, name FROM ({PERSON_RECORDS_SQL}) WHERE age IS NOT NULL"
