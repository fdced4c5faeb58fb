"""Comma-delimited member tables: schema-on-read scans and a catalog table.

Delimited-table rules (no quoting, ``\\N`` is null, bad integers are null,
extra fields ignored) are applied by :func:`parse_member_line` when files are
loaded, because Spark's CSV reader differs on blank lines and fractional
integers.  The catalog table holds the typed rows and is shared by all
sessions of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import parse_int_table, table_text
from termflow.session import fresh_path
from termflow.sources.tables import read_table

MEMBER_TABLE = "member_table"
CURRENT_MEMBERS_TABLE = "current_members"
CURRENT_MEMBERS_SCHEMA = "id INT, name STRING, file_name STRING, line_no BIGINT"


def parse_member_line(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id int`` and ``name string`` parsed from comma-delimited ``line``."""
    fields = F.split(F.col(line), ",", -1)
    return lines.withColumn("id", parse_int_table(F.get(fields, 0))).withColumn(
        "name", table_text(F.get(fields, 1))
    )


def member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member line as ``(file_name, line_no, id, name)``, read without a catalog."""
    return parse_member_line(read_table(spark, data_dir, "member_lines")).select(
        "file_name", "line_no", "id", "name"
    )


_MEMBER_FIELDS_SQL = """
CASE WHEN regexp_full_match(f[1], '-?[0-9]+(\\.[0-9]+)?')
     THEN TRY_CAST(regexp_extract(f[1], '^(-?[0-9]+)', 1) AS INTEGER) END AS id,
CASE WHEN f[2] <> '\\N' THEN f[2] END AS name
"""

MEMBER_ROWS_SQL = f"""
SELECT file_name, line_no, {_MEMBER_FIELDS_SQL}
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM member_lines)
"""

MEMBER_TABLE_SQL = f"SELECT {_MEMBER_FIELDS_SQL} FROM (SELECT string_split(line, ',') AS f FROM member_lines)"


def create_member_table(spark: SparkSession, location: str) -> None:
    """Drop and recreate the catalog table ``(id int, name string)``, comma-delimited text at ``location``.

    ``\\N`` stands for null; empty names are written as two quotes, so every row reads back as it was written.
    """
    spark.sql(f"DROP TABLE IF EXISTS {MEMBER_TABLE}")
    spark.sql(
        f"CREATE TABLE {MEMBER_TABLE} (id INT, name STRING) USING csv OPTIONS ("
        "sep ',', nullValue '\\\\N', lineSep '\\n', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION '{location}'"
    )


def load_members(lines: DataFrame) -> None:
    """Append the parsed lines of any number of member files to the table."""
    parse_member_line(lines).select("id", "name").write.insertInto(MEMBER_TABLE)


def load_member_table(spark: SparkSession, data_dir: str) -> int:
    """Recreate the member table and load all member files into it at once; returns the row count."""
    create_member_table(spark, fresh_path(spark, "member-table"))
    load_members(read_table(spark, data_dir, "member_lines"))
    return spark.table(MEMBER_TABLE).count()


def member_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate and load the member table, list and describe it, count and return its rows."""
    rows = load_member_table(spark, data_dir)
    spark.sql(f"SHOW TABLES LIKE '{MEMBER_TABLE}'").select("tableName").show(truncate=False)
    spark.sql(f"DESCRIBE TABLE {MEMBER_TABLE}").select("col_name", "data_type").show(truncate=False)
    print(f"{MEMBER_TABLE}: {rows} rows")
    return spark.table(MEMBER_TABLE).select("id", "name")


def member_table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows of the loaded member table, resolved by name through the catalog, in no order."""
    load_member_table(spark, data_dir)
    return spark.sql(f"SELECT * FROM {MEMBER_TABLE} LIMIT 3")


# --- one current row per member ------------------------------------------------------------

def create_current_members(spark: SparkSession, table: str = CURRENT_MEMBERS_TABLE) -> None:
    """Register an empty table of current members, in place of an earlier one of this name.

    Besides id and name it keeps the line that a name came from.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    folder = fresh_path(spark, "current-members")
    spark.createDataFrame([], CURRENT_MEMBERS_SCHEMA).write.parquet(folder)
    spark.sql(f"CREATE TABLE {table} ({CURRENT_MEMBERS_SCHEMA}) USING parquet LOCATION '{folder}'")


def merge_members(lines: DataFrame, table: str = CURRENT_MEMBERS_TABLE, reject_folder: str | None = None) -> int:
    """Merge a load of member lines into the table: update known ids, insert new ones; returns how many changed.

    The name on the last line of an id counts, files taken in order of their
    name; merging files again, or in another order, ends in the same table.
    Lines without an id go to ``reject_folder`` with file name and line number.
    The new state is written beside the old one and the table is then pointed
    to it in one step, so a merge that fails leaves the table as it was.
    Members without a change are copied without a shuffle while the changed
    ones are few enough to be broadcast.
    """
    spark = lines.sparkSession
    parsed = parse_member_line(lines)
    rejects = reject_folder or fresh_path(spark, "member-rejects")
    parsed.where("id IS NULL").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(rejects)
    latest = parsed.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct("file_name", "line_no", "name")).alias("new"))
    current = spark.table(table)
    known = current.select("id", F.struct("file_name", "line_no").alias("old"))
    newer = latest.join(known, "id", "left").where(
        F.col("old").isNull() | (F.struct("new.file_name", "new.line_no") > F.col("old"))
    )
    changes_folder = fresh_path(spark, "member-changes")
    newer.select("id", "new.name", "new.file_name", "new.line_no").write.parquet(changes_folder)
    changes = spark.read.schema(CURRENT_MEMBERS_SCHEMA).parquet(changes_folder)
    n_changes = changes.count()
    if n_changes:
        merged = fresh_path(spark, "current-members")
        current.join(changes, "id", "left_anti").unionByName(changes).write.parquet(merged)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{merged}'")
        spark.catalog.refreshTable(table)
    return n_changes


def merged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member id with its current name, from all member files merged into a new table."""
    create_current_members(spark)
    merge_members(read_table(spark, data_dir, "member_lines"))
    return spark.table(CURRENT_MEMBERS_TABLE).select("id", "name")


MERGED_MEMBERS_SQL = f"""
SELECT id, arg_max(row(name), row(file_name, line_no))[1] AS name FROM ({MEMBER_ROWS_SQL}) WHERE id IS NOT NULL GROUP BY id
"""
