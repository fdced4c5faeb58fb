"""Multi-word phrases whose words occur together far more often than apart.

Phrases are mined relationally, one length after another.  The occurrence
relation holds a row per place of a frequent phrase; joined with itself at the
next position it gives all places of phrases one word longer, which are
counted, and only places of frequent ones go on.  A phrase can only be frequent
if all its parts are, so nothing is lost and each relation is smaller than the
one before.  Relations are written once per length in text order.

Defined results for odd input: a null or empty text has no words; a null
language is ``und``; rows with null or repeated ids count like others, since
ids are not read; an empty table gives an empty result; other columns are
ignored.  Equal phrases of two languages are different phrases.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.landing import landed
from termflow.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
# Characters that end a piece of text; no phrase reaches across them.
PIECE_ENDS = r"[.,;:!?\n-\r]+"
# Stands between two pieces in the list of words and is no word itself.
BREAK = "\n"
# Frequent phrases up to this number are sent to every task; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000
_SCORE = """
(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))
 DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))
"""


def piece_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, with a line feed between pieces."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    marked = F.regexp_replace(lower, PIECE_ENDS, f" {BREAK} ")
    return F.array_remove(F.split(marked, r"[ \t]+"), "")


def _looked_up(phrases: DataFrame) -> DataFrame:
    """The stored phrases as the side of a join that occurrences are looked up in."""
    return F.broadcast(phrases) if phrases.count() <= BROADCAST_ROWS else phrases


def _numbered(groups: DataFrame, label: str) -> DataFrame:
    """Frequent groups, stored with a number each."""
    return landed(groups.withColumn("phrase_id", F.monotonically_increasing_id()), label)


def _word_pairs(words: DataFrame, frequent: DataFrame) -> DataFrame:
    """``place, pos, first, second``: neighbouring words that are both frequent."""
    after = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    zipped = F.arrays_zip(F.col("words").alias("x"), after.alias("y"))
    pairs = words.select("place", "lang", F.posexplode(zipped).alias("pos", "pair")).select(
        "place", "lang", "pos", F.col("pair.x").alias("x"), F.col("pair.y").alias("y")
    )
    first = frequent.select("lang", F.col("phrase").alias("x"), F.col("phrase_id").alias("first"))
    second = frequent.select("lang", F.col("phrase").alias("y"), F.col("phrase_id").alias("second"))
    return pairs.join(_looked_up(first), ["lang", "x"]).join(_looked_up(second), ["lang", "y"]).select("place", "pos", "first", "second")


def _next_pairs(occurrences: DataFrame) -> DataFrame:
    """The relation joined with itself at the next position: places of phrases one word longer."""
    order = Window.partitionBy("place").orderBy("pos")
    ahead = occurrences.select(
        "place", "pos", F.col("phrase_id").alias("first"),
        F.lead("phrase_id").over(order).alias("second"), F.lead("pos").over(order).alias("next"),
    )
    return ahead.where("next = pos + 1").drop("next")


def frequent_phrases(
    docs: DataFrame, least_count: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang"
) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases by length, from single words on, and the number of words per language.

    Tables hold ``lang, phrase, a, phrase_id`` with ``a`` the number of
    occurrences; from length two on also ``first`` and ``second``, the numbers
    of the phrases without the last and without the first word.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("place"),
        F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        piece_words(F.col(text_col)).alias("words"),
    )
    counts = landed(
        words.select("lang", F.explode("words").alias("phrase"))
        .where(F.col("phrase") != BREAK)
        .groupBy("lang", "phrase")
        .agg(F.count("*").alias("a")),
        "words",
    )
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [_numbered(counts.where(F.col("a") >= least_count), "phrases")]
    pairs = _word_pairs(words, levels[0])
    while len(levels) < longest:
        pairs = landed(pairs, "occurrences")
        counted = pairs.groupBy("first", "second").agg(F.count("*").alias("a")).where(F.col("a") >= least_count)
        shorter = levels[-1]
        heads = shorter.select("lang", F.col("phrase").alias("head"), F.col("phrase_id").alias("first"))
        tails = shorter.select(F.substring_index("phrase", " ", -1).alias("tail"), F.col("phrase_id").alias("second"))
        named = counted.join(heads, "first").join(tails, "second")
        level = _numbered(named.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a", "first", "second"), "phrases")
        levels.append(level)
        if level.isEmpty():
            break
        pairs = _next_pairs(pairs.join(_looked_up(level.select("first", "second", "phrase_id")), ["first", "second"]))
    return levels, totals


def collocations(
    docs: DataFrame,
    least_count: int = 100,
    longest: int = 5,
    covered_percent: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for every frequent phrase of two words or more.

    A phrase cut in two has a score of 1000 times its count over the count
    expected if the parts came independently; its worst cut counts.  Phrases of
    which a longer frequent phrase holds ``covered_percent`` of the occurrences
    are left out.
    """
    levels, totals = frequent_phrases(docs, least_count, longest, text_col, lang_col)
    kept = []
    for at, level in enumerate(levels[1:], 1):
        phrases = level.select("lang", "phrase", "a", "phrase_id")
        if at + 1 < len(levels):
            # A phrase inside a much longer one is also inside one that has one word more.
            longer = levels[at + 1]
            around = longer.select(F.col("first").alias("phrase_id"), F.col("a").alias("b")).unionByName(
                longer.select(F.col("second").alias("phrase_id"), F.col("a").alias("b"))
            )
            most = around.groupBy("phrase_id").agg(F.max("b").alias("b"))
            phrases = phrases.join(most, "phrase_id", "left").where(
                F.col("b").isNull() | (100 * F.col("b") < covered_percent * F.col("a"))
            )
        kept.append(phrases.select("lang", "phrase", "a"))
    if not kept:
        kept = [levels[0].select("lang", "phrase", "a").where("false")]
    known = reduce(DataFrame.unionByName, [x.select("lang", "phrase", "a") for x in levels])
    cuts = reduce(DataFrame.unionByName, kept).withColumn("parts", F.split("phrase", " "))
    cuts = cuts.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("parts") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("right"),
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr(_SCORE))
    )
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("w"))
    return worst.select("lang", "phrase", "w.a", "w.l", "w.r", "w.n", "w.score")


def document_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``documents``, ranked."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(read_table(spark, data_dir, "documents"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
