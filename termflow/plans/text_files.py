"""Jobs over text files stored as line tables (``file_name, line_no, line``).

Word counts, token lists, file listings and whole-file reads.  The folder
jobs (:func:`word_count_folder`, :func:`text_folder_lines`,
:func:`whole_text_files`) read real folders of text files; the others read the
line tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import split_keep_empty, whitespace_tokens
from termflow.operators.keyed import token_counts
from termflow.operators.ordering import top_k
from termflow.operators.udf import tokens_with_positions
from termflow.sinks.files import write_key_value_lines
from termflow.sources.tables import read_table

LINE_TABLES = ("corpus_lines", "kv_lines", "member_lines", "person_lines")

# DuckDB form of the whitespace tokenizer.
_WS_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"


def text_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file below ``folder``, split at line feeds only.

    A carriage return before a line feed stays part of its line, as the
    byte-exact jobs need.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(F.col("value").alias("line"))
    )


def whole_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text file below ``folder``: its path and its whole content."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("wholetext", "true")
        .text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    )


def word_count_folder(spark: SparkSession, input_folder: str | None, output_folder: str | None) -> DataFrame:
    """Whitespace word count of a folder of text files, written as 'word<TAB>count' lines.

    Takes the input and the output folder; fails if the output folder
    exists.  Each output file holds whole words sorted by word.  Returns the
    output read back as ``(word, cnt)``.
    """
    if not input_folder or not output_folder:
        raise ValueError("usage: word_count_folder <input folder> <output folder>")
    counts = token_counts(text_folder_lines(spark, input_folder), whitespace_tokens("line"), "word")
    write_key_value_lines(counts, "word", "cnt", output_folder)
    back = spark.read.option("lineSep", "\n").text(output_folder)
    return back.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("cnt"),
    )


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file of the line tables with its number of lines and bytes.

    A file's bytes are its lines in UTF-8, each followed by a line feed.
    """
    lines = None
    for name in LINE_TABLES:
        part = read_table(spark, data_dir, name).select("file_name", "line")
        lines = part if lines is None else lines.unionByName(part)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
    )


FILE_LISTING_SQL = """
SELECT file_name, count(*)::BIGINT AS n_lines, sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes FROM (
  SELECT file_name, line FROM corpus_lines UNION ALL SELECT file_name, line FROM kv_lines
  UNION ALL SELECT file_name, line FROM member_lines UNION ALL SELECT file_name, line FROM person_lines)
GROUP BY file_name
"""


def file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus file with its whole content, each line followed by a line feed.

    A file is one row by definition, so its lines are gathered in one task.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.concat(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n"), F.lit("\n")).alias("content")
    )


FILE_CONTENTS_SQL = """
SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM corpus_lines GROUP BY file_name
"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus line with its whitespace tokens in order."""
    return read_table(spark, data_dir, "corpus_lines").select(
        "file_name", "line_no", whitespace_tokens("line").alias("tokens")
    )


LINE_TOKENS_SQL = f"SELECT file_name, line_no, {_WS_TOKENS_SQL} AS tokens FROM corpus_lines"


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whitespace tokens of the corpus (ties by token)."""
    counts = token_counts(read_table(spark, data_dir, "corpus_lines"), whitespace_tokens("line"))
    return top_k(counts, [F.desc("cnt"), F.asc("token")], k).select("rnk", "token", "cnt")


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, token)::INTEGER AS rnk, token, cnt FROM (
  SELECT word AS token, count(*)::BIGINT AS cnt FROM (SELECT unnest({_WS_TOKENS_SQL}) AS word FROM corpus_lines)
  GROUP BY word) ORDER BY cnt DESC, token LIMIT 10
"""


def positioned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every corpus line with its position, from a user table function."""
    lines = read_table(spark, data_dir, "corpus_lines").select("file_name", "line_no", "line")
    return tokens_with_positions(lines, "line").select("file_name", "line_no", "pos", "token")


POSITIONED_TOKENS_SQL = f"""
SELECT file_name, line_no, (pos - 1)::INTEGER AS pos, token FROM (
  SELECT file_name, line_no, unnest({_WS_TOKENS_SQL}) AS token,
         unnest(generate_series(1, len({_WS_TOKENS_SQL}))) AS pos FROM corpus_lines)
"""


def delimited_token_counts(spark: SparkSession, data_dir: str, delimiter: str = ",") -> DataFrame:
    """Frequencies of the fields of the member lines split at ``delimiter``.

    Empty fields before or between delimiters count; trailing ones do not.
    """
    lines = read_table(spark, data_dir, "member_lines")
    return token_counts(lines, split_keep_empty("line", delimiter))


DELIMITED_TOKEN_COUNTS_SQL = """
SELECT token, count(*)::BIGINT AS cnt FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS token
  FROM member_lines) GROUP BY token
"""
