"""Near-duplicate documents: an exact Jaccard join of word shingles through a token-group matrix.

1. Documents with equal shingle sets become one set.
2. Each set offers the tokens of which any partner must share some: two sets
   with at least c tokens in common have ``SHARED`` of them among their first
   n - c + ``SHARED`` in any fixed order.  Frequent tokens, known from a sample,
   come last in that order, so hardly any unrelated sets meet; the sample
   shapes the order only, never the result.
3. The matrix holds the sets that offer each token.  Where a token has few
   holders, all pairs of them are counted, and pairs whose offers have too
   little in common for a link end there.
4. The holders of other tokens form groups around a central set.  Each member
   is compared with the centre, which links most of them.  For the rest, what
   counts is how members differ from the centre: two sets are as far apart as
   their differences, so a set without a link to the centre can only link with
   members that share enough of its own difference.  The text that a large group
   has in common drops out, and its members never all meet.
5. All links together give the components.

Every comparison is exact, on the full sets.  Defined results for odd input: a
null text, or one without words, has an empty set and links with nothing;
repeated rows have equal sets and link; an empty table gives an empty result;
other columns are ignored.  Ids must not be null; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.components import components
from termflow.llm.landing import landed
from termflow.llm.shingles import shingle_sets
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

# Offered tokens that two linked sets have in common at least.
SHARED = 3
# Holders of a token that are paired directly; more of them form a group around a centre.
FEW_HOLDERS = 64
# One text in so many shows which tokens are frequent, of small tables more.
SAMPLED_SHARE = 8
LEAST_SAMPLE = 16_000
FREQUENT_IN_SAMPLE = 3
MOST_FREQUENT = 2_000_000
FREQUENT = np.uint64(1 << 62)
COMPLETE = (1 << 63) - 1
# Bits of one row of a filter, and of all its rows at most.
FILTER_ROW = 1 << 15
FILTER_BITS = 1 << 27


def _least_overlap(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def _frequent_tokens(docs: DataFrame, words: int) -> np.ndarray:
    """Tokens that several texts of a sample have; they only order tokens."""
    total = docs.count()
    if not total:
        return np.empty(0, np.uint64)
    share = min(1.0, max(1 / SAMPLED_SHARE, LEAST_SAMPLE / total))
    picked = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * share)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["token"])

    counted = picked.mapInArrow(tokens, "token bigint").groupBy("token").count()
    found = counted.where(F.col("count") >= FREQUENT_IN_SAMPLE)
    found = found.orderBy(F.desc("count"), "token").limit(MOST_FREQUENT).select("token").toPandas()["token"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _in_order(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Sorted tokens as positive numbers whose ascending order has the frequent ones last."""
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    late = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    return np.concatenate([tokens[~late] >> np.uint64(2), tokens[late] >> np.uint64(2) | FREQUENT])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum([len(t) for t in arrays])]), pa.int32()),
        pa.array(np.concatenate([np.empty(0, np.int64), *[t.view(np.int64) for t in arrays]])),
    )


def offered_tokens(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, n_shingles, set_key, last, tokens``: each set's size, identity and offered tokens.

    ``last`` is the place in the order up to which all tokens of the set are offered.
    """

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, last, tokens = [], [], [], []
            for _, found in shingle_sets(batch.column(1), words):
                n = len(found)
                take = min(n, n - _least_overlap(n, percent) + SHARED)
                tokens.append(_in_order(found, frequent)[:take].copy())
                last.append(int(tokens[-1][-1]) if take < n else COMPLETE)
                sizes.append(n)
                # Two independent sums over the set tell sets apart.
                keys.append(f"{n}:{int(found.sum()):x}:{int((found * (found >> np.uint64(7) | np.uint64(1))).sum()):x}")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(last, pa.int64()), _lists(tokens)],
                names=["id", "n_shingles", "set_key", "last", "tokens"],
            )

    return docs.mapInArrow(offer, "id bigint, n_shingles bigint, set_key string, last bigint, tokens array<bigint>")


def _likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, and a few others, found without moving any of them.

    The filter has 16 bits an id, up to a fixed size.
    """
    size = min(FILTER_BITS, FILTER_ROW * (1 + 16 * ids.count() // FILTER_ROW))
    spot = F.pmod(F.xxhash64("id"), F.lit(size))
    marked = (
        ids.select(spot.alias("spot"))
        .groupBy(F.floor(F.col("spot") / FILTER_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("spot") % FILTER_ROW).alias("bits"))
        .collect()
    )
    bits = np.zeros((size // FILTER_ROW, FILTER_ROW // 8), np.uint8)
    for row in marked:
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    bits, names = bits.ravel(), rows.columns

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("spot").to_numpy()
            yield batch.select(names).filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return rows.withColumn("spot", spot).mapInArrow(pick, rows.schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles``: the sorted set, 64 bits a shingle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(pack, "id bigint, shingles binary")


def _least_common(left: int, right: int, percent: int) -> int:
    """Tokens that linked sets of these sizes have in common at least."""
    return -(-(left + right) * percent // (100 + percent))


def _may_link(n: int, x: np.ndarray, m: int, y: np.ndarray, percent: int) -> bool:
    """Whether sets of ``n`` and ``m`` tokens can link, as far as their offered tokens tell.

    Up to the point where the first of two incomplete offers ends, every token
    is known that only one of the sets has.
    """
    end = min([offer[-1] for offer, size in ((x, n), (y, m)) if len(offer) < size], default=None)
    if end is not None:
        x, y = x[: np.searchsorted(x, end, "right")], y[: np.searchsorted(y, end, "right")]
    apart = len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
    return apart <= n + m - 2 * _least_common(n, m, percent)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, left, right``: pairs of ids with their full sets."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
    )


def _set_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
        yield np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Whole sets leave nothing open.
            keep = [_may_link(len(x), x, len(y), y, percent) for x, y in _set_pairs(batch)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(compare, "a bigint, b bigint")


def _shared_tokens(offered: DataFrame, percent: int) -> DataFrame:
    """``id, n_shingles, last, place, token, holders``: offered tokens that several sets have."""
    sets = offered.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")
    )
    rows = sets.select("id", F.col("n_shingles").cast("int"), F.posexplode("tokens").alias("place", "token"))
    held = rows.withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1")
    # A set with fewer shared tokens than any link takes has no partner.
    held = held.withColumn("shared", F.count("*").over(Window.partitionBy("id", "n_shingles")))
    held = held.where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100))).drop("shared")
    return held.join(offered.select("id", F.col("n_shingles").cast("int"), "last").distinct(), ["id", "n_shingles"])


def _direct_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that have enough rarely held tokens in common.

    All common tokens up to the end of the shorter offer are counted, unless a
    token with many holders is among them; such pairs are found in its group.
    """
    few = shared.where(F.col("holders") <= FEW_HOLDERS)
    left = few.select("token", F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("last").alias("last_a"))
    right = few.select("token", F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("last").alias("last_b"))
    first = F.when(F.col("last_a") <= F.col("last_b"), F.col("n")).otherwise(F.col("m"))
    # Tokens behind the offer that ends first.
    behind = F.greatest(F.lit(0), F.ceil(first * percent / 100) - SHARED)
    return (
        left.join(right, "token")
        .where((F.col("a") < F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
        .groupBy("a", "b", "n", "m", "last_a", "last_b")
        .agg(F.count("*").alias("common"))
        .where((F.col("common") + behind) * (100 + percent) >= (F.col("n") + F.col("m")) * percent)
        .select("a", "b")
    )


def _centred(shared: DataFrame) -> DataFrame:
    """``a, b``: holders of widely held tokens, each with the central set ``b`` of its groups.

    The centre has the fewest rarer tokens of its own.
    """
    many = shared.where(F.col("holders") > FEW_HOLDERS).select("id", "place", "token")
    many = many.join(many.groupBy("id").agg(F.min("place").alias("own")), "id")
    centres = many.groupBy("token").agg(F.min(F.struct("own", "id")).alias("centre"))
    return many.join(centres, "token").select(F.col("id").alias("a"), F.col("centre.id").alias("b")).where("a != b").distinct()


def _differences(centred: DataFrame, sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """``a, b, n, apart, linked, held, sought``: how each set ``a`` differs from its centre ``b``.

    Let y have no link to the centre c, and x link with y.  Then the differences
    of x and y have more than (apart(x) + k (|c| - |x|)) / 2 tokens in common, with
    k = (100 - percent) / (100 + percent), and at least apart(y) - |y| (100 - percent) / percent.
    So the first tokens of both, ``held`` of x and ``sought`` of y, meet.  Tokens
    that the centre lacks come first, as members seldom share them.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, apart, linked, held, sought = [], [], [], [], []
            for x, c in _set_pairs(batch):
                added, lost = np.setdiff1d(x, c, assume_unique=True), np.setdiff1d(c, x, assume_unique=True)
                tokens = np.concatenate([_in_order(added, frequent), lost >> np.uint64(2)])
                d, size = len(tokens), len(x)
                n.append(size)
                apart.append(d)
                linked.append(_may_link(size, x, len(c), c, percent))
                held.append(tokens[: d - (d * (100 + percent) + (100 - percent) * (len(c) - size)) // (2 * (100 + percent))])
                least = max(1, d - size * (100 - percent) // percent)
                sought.append(tokens[: 0 if linked[-1] else d - least + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(n, pa.int64()), pa.array(apart, pa.int64()), pa.array(linked, pa.bool_()), _lists(held), _lists(sought)],
                names=["a", "b", "n", "apart", "linked", "held", "sought"],
            )

    return _with_sets(centred, sets).mapInArrow(
        differ, "a bigint, b bigint, n bigint, apart bigint, linked boolean, held array<bigint>, sought array<bigint>"
    )


def _pairs_around_centres(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of members whose differences from their centre may have enough in common."""
    x = differences.select("b", F.col("a").alias("x"), "n", "apart", F.posexplode("held").alias("i", "token"))
    y = differences.select(
        "b", F.col("a").alias("y"), F.col("n").alias("m"), F.col("apart").alias("off"), F.posexplode("sought").alias("j", "token")
    )
    # The first common token of a linked pair leaves room for all that it must have in common.
    room = 2 * F.least(F.col("apart") - F.col("i"), F.col("off") - F.col("j"))
    enough = (F.col("apart") + F.col("off") - room) * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)
    return (
        x.join(y, ["b", "token"])
        .where((F.col("x") != F.col("y")) & enough)
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )


def near_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id``.

    Two documents link when ``100 * common >= percent * union`` holds for
    their sets of ``words``-word shingles; a component's id is the smallest
    document id that links lead to.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    frequent = _frequent_tokens(docs, words)
    offered = landed(offered_tokens(docs, words, percent, frequent), "shingle-tokens")
    shared = landed(_shared_tokens(offered, percent), "shared-tokens")
    direct = landed(_direct_pairs(shared, percent), "near-pairs")
    centred = landed(_centred(shared), "centred-sets")

    ids = landed(direct.unionByName(centred).select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    sets = _full_sets(_likely_among(docs, ids), words)
    # Only repeated ids can repeat a set.
    repeated = not offered.groupBy("id").count().where("count > 1").isEmpty()
    sets = landed(sets.distinct() if repeated else sets, "shingle-sets")
    members = _likely_among(sets, centred.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    differences = landed(_differences(centred, members, frequent, percent), "differences")
    pairs = direct.unionByName(_pairs_around_centres(differences, percent)).distinct()
    joined = components(differences.where("linked").select("a", "b").unionByName(_linked(pairs, sets, percent)))

    own = offered.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("set_id"))
    found = own.join(joined, F.col("set_id") == F.col("id"), "left").select("set_key", F.coalesce("component", "set_id").alias("component_id"))
    return offered.select("id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: four-word shingles, at least 85 % in common."""
    return near_components(read_table(spark, data_dir, "documents"), 4, 85).withColumnRenamed("id", "doc_id")
