"""Exact duplicate texts, found by progressive refinement.

Rows are first grouped by byte length, then rows of shared lengths by a hash
of their first characters, and only rows whose length and opening both occur
again are hashed in full.  Every grouping works on counts that are combined
before the shuffle, so thousands of copies of one text cost one row per task.

Defined results for odd input: a null text equals the empty text; rows with a
null id take part like others, and the null id only stays when the whole group
has no other; of rows repeating both id and text exactly one stays; an empty
table gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.sources.tables import read_table

OPENING_CHARS = 256

# The same groups by one full comparison of all texts.
TEXT_GROUPS_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""


def _full_hash(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _opened(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        text.alias("body"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.substring(text, 1, OPENING_CHARS)).alias("opening"),
    )


def _shared_openings(rows: DataFrame) -> DataFrame:
    """The (length, opening) pairs that more than one row has."""
    lengths = rows.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    return (
        rows.select("n_bytes", "opening")
        .join(lengths, "n_bytes", "left_semi")
        .groupBy("n_bytes", "opening")
        .count()
        .where("count > 1")
        .select("n_bytes", "opening")
    )


def _members(suspects: DataFrame) -> DataFrame:
    """Suspects hashed in full: one row per (text, id) with its number of copies."""
    return suspects.select("id", _full_hash(F.col("body")).alias("text_sha256")).groupBy("text_sha256", "id").agg(
        F.count("*").alias("copies")
    )


def _groups(members: DataFrame) -> DataFrame:
    return members.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.sum("copies").alias("group_size")
    )


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among equal texts.  Full hashes of rows
    without a copy are only computed when ``text_sha256`` is read.
    """
    rows = _opened(docs, id_col, text_col)
    shared = _shared_openings(rows)
    members = _members(rows.join(shared, ["n_bytes", "opening"], "left_semi"))
    grouped = (
        members.join(_groups(members), "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            "id",
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )
    alone = (
        rows.select("id", "n_bytes", "opening", _full_hash(F.col("body")).alias("text_sha256"))
        .join(shared, ["n_bytes", "opening"], "left_anti")
        .select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    )
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows and columns, with one row left of each group of equal texts."""
    rows = _opened(docs, id_col, text_col)
    copied = _groups(_members(rows.join(_shared_openings(rows), ["n_bytes", "opening"], "left_semi")))
    copied = copied.where("group_size > 1").select(
        F.col("text_sha256").alias("_text_hash"), F.col("keep_id").alias("_keep_id"), F.lit(True).alias("_copied")
    )
    marked = docs.withColumn("_text_hash", _full_hash(F.coalesce(F.col(text_col), F.lit(""))))
    left = marked.join(copied, "_text_hash", "left").where(
        F.col("_copied").isNull() | F.col(id_col).eqNullSafe(F.col("_keep_id"))
    )
    # Rows repeating id and text meet here; everything else is already single.
    return left.dropDuplicates(["_text_hash"]).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts in ``documents``."""
    return text_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
