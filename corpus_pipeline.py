"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that its predecessor kept, is written as
Parquet below the session's work root and read again by the next.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm import decontamination, exact_dedup, language_id, near_join, packing
from termflow.llm.landing import landed
from termflow.sources.tables import read_table

# A text whose best language has less than half of the likelihood is told apart by nothing.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that fit no learned language clearly.

    Without any labelled text no language can be learned, and all texts with letters stay.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Columns of the caller step aside by another name, so that a prediction never replaces them.
    told = language_id.identify(docs.toDF(*[f"own_{c}" for c in docs.columns]), model, "own_text")
    kept = told.where((F.col("lang_pred") != language_id.UNKNOWN_LANGUAGE) & (F.col("score") >= LEAST_SCORE))
    return kept.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the largest id of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near duplicates: five-word shingles, 80 % in common."""
    copies = near_join.near_components(docs).where("component_id < id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
