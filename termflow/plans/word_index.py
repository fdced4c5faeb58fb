"""An inverted index of text files: where each word occurs, stored so that one word is found quickly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import whitespace_tokens
from termflow.session import fresh_path
from termflow.sources.tables import read_table

WORD_INDEX_TABLE = "word_index"
INDEX_PARTS = 64
PARTS_PROPERTY = "termflow.parts"


def word_occurrences(lines: DataFrame) -> DataFrame:
    """``word, file_name, cnt, line_nos``: how often a word is in a file, and the lines that hold it, ascending.

    Occurrences are counted per line before they are gathered, so only the
    numbers of different lines of one file come together in a list.
    """
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"), "file_name", "line_no")
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("cnt"), F.array_sort(F.collect_list("line_no")).alias("line_nos")
    )


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def write_word_index(lines: DataFrame, table: str = WORD_INDEX_TABLE, parts: int = INDEX_PARTS) -> None:
    """Write the index of ``lines`` as a catalog table, in place of an earlier one of this name.

    The table is partitioned into ``parts`` by a hash of the word and sorted by
    word inside, so a lookup opens one part and skips the row groups that
    cannot hold its word.  Take more parts for a larger index.
    """
    spark = lines.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    placed = word_occurrences(lines).withColumn("part", _part(F.col("word"), parts))
    # Ranges of words within a part, so that a large part is written by many tasks.
    (
        placed.repartitionByRange("part", "word")
        .sortWithinPartitions("part", "word", "file_name")
        .write.partitionBy("part")
        .option("path", fresh_path(spark, "word-index"))
        .saveAsTable(table)
    )
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")


def find_word(spark: SparkSession, word: str, table: str = WORD_INDEX_TABLE) -> DataFrame:
    """The files and lines that hold ``word``, from the one part of the index that can know it."""
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{PARTS_PROPERTY}')").first()["value"])
    wanted = F.lit(word)
    return spark.table(table).where((F.col("part") == _part(wanted, parts)) & (F.col("word") == wanted)).drop("part")


def corpus_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all corpus files and return the whole index."""
    write_word_index(read_table(spark, data_dir, "corpus_lines").select("file_name", "line_no", "line"))
    return spark.table(WORD_INDEX_TABLE).drop("part")


CORPUS_WORD_INDEX_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, file_name, line_no FROM corpus_lines)
SELECT word, file_name, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos FROM w GROUP BY word, file_name
"""
