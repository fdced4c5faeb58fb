"""The tree of shared beginnings of conversations that start with turns of others.

A rebuilt conversation is the head of a base conversation followed by the own
turns that come after its own head, as when one opening is tried with many
continuations.  The tree has a node for every distinct beginning; its counts
show how much a model reads again that a cache of beginnings would save.

Rebuilt texts are never put together.  Every beginning has a fingerprint that
composes: the sum of ``x(i) * B**i`` over its turns modulo a prime, where
``x(i)`` is a hash of turn ``i``.  The fingerprint of a head followed by own turns is the
head's sum plus a difference of two own sums, shifted by the difference in
length.  Rows of equal fingerprints form a node and refer to the stored turn
they end with; a node is accepted if all its rows refer to equal turns and
continue the same node, which by induction makes the whole beginnings equal.
If one fails, all is computed again with other bases.

Defined results for odd input: null roles and texts are empty; turns are
ordered by number, null first, then by role and text, so repeated numbers have
one order; rows without a conversation id are skipped; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.landing import landed
from termflow.sources.tables import read_table

# Sums are kept modulo this prime, for two bases at once.
PRIME = (1 << 61) - 1
FIRST_BASES = (0x9E3779B97F4A7C1, 0x1F83D9ABFB41BD6)
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256(b"").hexdigest()
_KEY = ["depth", "print"]


def _modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(PRIME).cast("decimal(19,0)")).cast("bigint")


def _times(value: Column, factor: Column) -> Column:
    return _modulo(value.cast("decimal(19,0)") * factor.cast("decimal(19,0)"))


def _power(base: int):
    """``base ** n`` modulo the prime, for whole columns of exponents."""

    @F.pandas_udf("bigint")
    def power(exponents: pd.Series) -> pd.Series:
        known = {n: pow(base, n, PRIME) for n in exponents.unique().tolist()}
        return exponents.map(known).astype("int64")

    return power


def stored_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, digest, n_words``: each conversation's turns numbered from 1, without their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    return (
        turns.where("conv_id IS NOT NULL")
        .select(
            "conv_id", "turn", role.alias("role"),
            F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), "UTF-8"), 256).alias("digest"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
        )
        .withColumn("place", F.row_number().over(order))
        .select("conv_id", "place", "digest", "n_words")
    )


def _own_prints(stored: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Adds ``sums``, the fingerprint of the own turns up to each, and ``before``, that of the turns ahead of it."""
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # Each half of the digest gives the hash for one base.
    halves = [F.conv(F.substring("digest", at, 15), 16, 10).cast("bigint") for at in (1, 17)]
    terms = [_times(x, _power(b)(F.col("place"))) for x, b in zip(halves, bases, strict=True)]
    summed = stored.select("*", *[t.alias(f"t{i}") for i, t in enumerate(terms)])
    sums = [F.sum(F.col(f"t{i}").cast("decimal(38,0)")).over(so_far) for i in range(2)]
    summed = summed.select("*", *[s.alias(f"s{i}") for i, s in enumerate(sums)])
    return summed.select(
        "conv_id", "place", "digest", "n_words",
        F.array(*[_modulo(F.col(f"s{i}")) for i in range(2)]).alias("sums"),
        F.array(*[_modulo(F.col(f"s{i}") - F.col(f"t{i}")) for i in range(2)]).alias("before"),
    )


def rebuilt_prefixes(stored: DataFrame, recipes: DataFrame, bases: tuple[int, int] = FIRST_BASES) -> DataFrame:
    """Every beginning of every rebuilt conversation, from none of its turns to all.

    ``recipes`` has a row per conversation: ``conv_id, base_id, head``, the
    conversation whose first ``head`` turns stand in for its own.  Returns ``conv_id,
    depth, print, parent_print, digest, n_words, last``; ``digest`` is that of the
    turn it ends with and ``last`` tells a whole conversation.
    """
    own = landed(_own_prints(stored, bases), "turns")
    nothing = F.array(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    # No more turns than the longest head of a recipe are gathered for one base.
    longest = recipes.agg(F.max("head")).first()[0] or 0
    head_turn = F.struct("place", "sums", "before", "digest", "n_words")
    heads = own.where(F.col("place") <= longest).groupBy("conv_id").agg(F.array_sort(F.collect_list(head_turn)).alias("turns"))
    heads = heads.select(F.col("conv_id").alias("base_id"), "turns")
    plans = recipes.join(heads, "base_id", "left").select(
        "conv_id", "head", F.coalesce(F.slice("turns", F.lit(1), F.col("head")), F.array()).alias("opening")
    )
    skipped = own.join(recipes.select("conv_id", "head"), "conv_id").where("place = head").select(
        "conv_id", F.col("sums").alias("skipped")
    )
    plans = plans.join(skipped, "conv_id", "left").select(
        "*", F.size("opening").alias("taken"),
        F.coalesce(F.get("opening", F.size("opening") - 1)["sums"], nothing).alias("start"),
    )
    opening = plans.select("conv_id", F.explode("opening").alias("t")).select(
        "conv_id", F.col("t.place").alias("depth"), F.col("t.sums").alias("print"),
        F.col("t.before").alias("parent_print"), F.col("t.digest").alias("digest"), F.col("t.n_words").alias("n_words"),
    )
    tail = own.join(plans.drop("opening"), "conv_id").where("place > head")

    def joined(sums: str) -> Column:
        parts = []
        for i, base in enumerate(bases):
            # Own turns move from place ``head`` to place ``taken``: divide by the base that often.
            shift = _power(pow(base, -1, PRIME))(F.col("head") - F.col("taken"))
            own_part = _modulo(F.col(sums)[i].cast("decimal(20,0)") - F.coalesce(F.col("skipped"), nothing)[i])
            parts.append(_modulo(F.col("start")[i].cast("decimal(20,0)") + _times(own_part, shift)))
        return F.array(*parts)

    own_turns = tail.select(
        "conv_id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), joined("sums").alias("print"),
        joined("before").alias("parent_print"), "digest", "n_words",
    )
    root = recipes.select(
        "conv_id", F.lit(0).alias("depth"), nothing.alias("print"), F.lit(None).cast("array<bigint>").alias("parent_print"),
        F.lit("").alias("digest"), F.lit(0).cast("bigint").alias("n_words"),
    )
    longest_first = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    every = root.unionByName(opening).unionByName(own_turns)
    return every.withColumn("last", F.row_number().over(longest_first) == 1)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``depth, print, ends_sha256`` over the sorted ids of conversations that end at a node.

    A node's ids come in order from Spark's sort and go through the hash one
    batch after another, so a node where very many end needs no more memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key, sha):
            return pa.RecordBatch.from_pydict(
                {"depth": pa.array([key[0]], pa.int32()), "print": pa.array([list(key[1:])], pa.list_(pa.int64())), "ends_sha256": [sha.hexdigest()]}
            )

        now, sha = None, None
        for batch in batches:
            frame = batch.to_pandas()
            for key, ids in frame.groupby(["depth", "p0", "p1"], sort=False)["conv_id"]:
                text = ",".join(map(str, ids.tolist())).encode()
                if key == now:
                    sha.update(b"," + text)
                    continue
                if now is not None:
                    yield row(now, sha)
                now, sha = key, hashlib.sha256(text)
        if now is not None:
            yield row(now, sha)

    flat = ends.select("depth", F.col("print")[0].alias("p0"), F.col("print")[1].alias("p1"), "conv_id")
    ordered = flat.repartition("depth", "p0", "p1").sortWithinPartitions("depth", "p0", "p1", "conv_id")
    return ordered.mapInArrow(digest, "depth int, print array<bigint>, ends_sha256 string")


def _checked_nodes(stored: DataFrame, recipes: DataFrame, bases: Iterator[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Beginnings and nodes under the first bases that keep all different beginnings apart."""
    for pair in bases:
        prefixes = landed(rebuilt_prefixes(stored, recipes, pair), "beginnings")
        grouped = prefixes.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"),
            F.max("parent_print").alias("parent_print"),
            ((F.min("digest") == F.max("digest")) & F.min("parent_print").eqNullSafe(F.max("parent_print"))).alias("equal"),
        )
        nodes = landed(grouped, "nodes")
        if nodes.where("NOT equal").isEmpty():
            return prefixes, nodes
    raise ValueError("no bases left to tell all beginnings apart")


def prefix_tree(turns: DataFrame, recipes: DataFrame, bases: Iterator[tuple[int, int]] | None = None) -> DataFrame:
    """One row per node of the tree: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has the columns ``conv_id, turn, role, text``; see :func:`rebuilt_prefixes` for ``recipes``.
    ``conv_id`` is the smallest conversation through the node, ``saved_tokens`` the
    words that a cache of the node's subtree spares, ``ends_sha256`` a digest of
    the ids that end there.
    """
    recipes = recipes.where("conv_id IS NOT NULL").select("conv_id", "base_id", F.col("head").cast("int").alias("head"))
    endless = ((FIRST_BASES[0] + 2 * i, FIRST_BASES[1] + 2 * i) for i in count())
    prefixes, nodes = _checked_nodes(stored_turns(turns), recipes, bases or endless)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_print").alias("print")).agg(
        F.count("*").alias("n_children")
    )
    saved = (F.col("n_convs") - 1) * F.col("n_words")
    nodes = landed(
        nodes.join(children, _KEY, "left").select(
            *_KEY, "conv_id", "parent_print", "n_convs", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"), saved.alias("saved")
        ),
        "nodes",
    )
    # Each node counts once, for the smallest conversation through it; a subtree is then the sum of what its
    # conversations count from there on.
    first = nodes.select("conv_id", "depth", "saved", (F.col("n_children") == 0).cast("bigint").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    shares = prefixes.select("conv_id", *_KEY).join(first, ["conv_id", "depth"], "left").select(
        *_KEY, F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf")
    )
    subtrees = shares.groupBy(*_KEY).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent_print"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("saved")
        .join(subtrees, _KEY)
        .join(_ends_digests(prefixes.where("last")), _KEY, "left")
        .join(parents, ["depth", "parent_print"], "left")
        .select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
        )
    )


def twenty_per_opening(turns: DataFrame) -> DataFrame:
    """Recipes in which up to twenty neighbouring ids share the opening of the first, none to three turns long."""
    ids = turns.where("conv_id IS NOT NULL").select("conv_id").distinct()
    head = F.crc32(F.encode(F.col("conv_id").cast("string"), "UTF-8")) % 4
    return ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 20).alias("base_id"), head.cast("int").alias("head"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings of all ``conversations``, each rebuilt on the opening of its group of twenty."""
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    return prefix_tree(turns, twenty_per_opening(turns))
