"""Batch jobs over captured search lines (``search_log``: ``seq, sent_ts, line``).

A line is ``<user> <term>`` as typed.  Copies of a capture share ``seq`` and
count once wherever a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import field, first_field, split_keep_empty
from termflow.sources.tables import read_table

# DuckDB form of the split at single spaces (trailing empty pieces dropped).
PIECES_SQL = """(CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END)"""

DISTINCT_SEARCH_LINES_SQL = "SELECT DISTINCT seq, sent_ts, line FROM search_log"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def distinct_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per capture sequence number.

    Rows sharing ``seq`` are identical copies, so a hash-based distinct over
    the whole row removes them (partially on the map side) without sorting.
    """
    return _log(spark, data_dir).select("seq", "line").distinct()


def lines_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured lines per user (text before the first space), most active first."""
    users = distinct_captures(spark, data_dir).select(first_field("line").alias("user"))
    counts = users.groupBy("user").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc("user"))


LINES_PER_USER_SQL = f"""
SELECT split_part(line, ' ', 1) AS user, count(*)::BIGINT AS cnt FROM ({DISTINCT_SEARCH_LINES_SQL})
GROUP BY user ORDER BY cnt DESC, user
"""


def lines_containing(spark: SparkSession, data_dir: str, s: str = "ka") -> DataFrame:
    """Captured rows whose line contains ``s`` (case-sensitive), copies kept."""
    return _log(spark, data_dir).where(F.col("line").contains(s)).select("seq", "line")


LINES_CONTAINING_SQL = "SELECT seq, line FROM search_log WHERE contains(line, 'ka')"


def line_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each capture's line split at single spaces (leading and inner empty pieces kept)."""
    return distinct_captures(spark, data_dir).select("seq", split_keep_empty("line").alias("pieces"))


LINE_PIECES_SQL = f"SELECT seq, {PIECES_SQL} AS pieces FROM ({DISTINCT_SEARCH_LINES_SQL})"


def search_terms(spark: SparkSession, data_dir: str, i: int = 1) -> DataFrame:
    """Field ``i`` (the term for ``i = 1``) of each capture's line; null when absent."""
    return distinct_captures(spark, data_dir).select("seq", field("line", i).alias("term"))


SEARCH_TERMS_SQL = f"SELECT seq, {PIECES_SQL}[2] AS term FROM ({DISTINCT_SEARCH_LINES_SQL})"


def term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: distinct users who searched it and the number of searches.

    The distinct count is planned as an aggregate by (term, user) first, so a
    hot term is spread over many tasks before the final count per term.
    """
    pieces = split_keep_empty("line")
    rows = distinct_captures(spark, data_dir).select(
        F.get(pieces, 0).alias("user"), F.get(pieces, 1).alias("term")
    )
    valid = rows.where(
        F.col("term").isNotNull() & (F.col("user") != "") & (F.col("term") != "")
    )
    return valid.groupBy("term").agg(
        F.count_distinct("user").alias("n_users"), F.count(F.lit(1)).alias("n_searches")
    )


TERM_REACH_SQL = f"""
SELECT p[2] AS term, count(DISTINCT p[1])::BIGINT AS n_users, count(*)::BIGINT AS n_searches
FROM (SELECT {PIECES_SQL} AS p FROM ({DISTINCT_SEARCH_LINES_SQL}))
WHERE len(p) >= 2 AND p[1] <> '' AND p[2] <> '' GROUP BY p[2]
"""
