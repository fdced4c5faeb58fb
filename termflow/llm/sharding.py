"""Training shards of nearly equal size, cut by a minimax contiguous partition.

Equal texts share a cell (a hash of the text), so copies never part.  The cell
sizes, at most ``CELLS`` of them whatever the size of the corpus, are ordered
from the largest to the smallest; a binary search finds the smallest capacity
for which a greedy pass fits the ordered cells into the wanted number of
shards, and the order is cut there.  Rows then get a gapless slot in their
shard from counts per cell and a row number inside it; cells with many rows
are numbered in several pieces.

Defined results for odd input: a null text counts as no text and has size 1;
rows with null or repeated ids get slots of their own; an empty table gives an
empty result; one text larger than an even share gets a shard to itself and
whatever smaller texts still fit; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.landing import landed
from termflow.sources.tables import read_table

CELLS = 1 << 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity for which a greedy pass over ``sizes`` needs at most ``shards`` runs."""
    ends = list(accumulate(sizes))
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        start = runs = at = 0
        while at < len(ends) and runs <= shards:
            at = bisect_right(ends, start + middle)
            start = ends[at - 1]
            runs += 1
        low, high = (low, middle) if runs <= shards else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first begins, as positions in ``sizes``.

    No shard exceeds the smallest feasible capacity.  Within that bound each
    cut lies as near as it can to an even share of what is left, so the last
    shards are not left short.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    # The earliest cuts from which the rest still fits, found from the right.
    earliest, at = [], len(sizes)
    for _ in range(shards - 1):
        at = bisect_left(ends, ends[at] - capacity)
        earliest.append(at)
    cuts, start = [], 0
    for left, least in zip(range(shards, 1, -1), reversed(earliest), strict=True):
        target = ends[start] + (ends[-1] - ends[start]) / left
        near = bisect_left(ends, target)
        if near > start + 1 and near < len(ends) and target - ends[near - 1] < ends[near] - target:
            near -= 1
        latest = bisect_right(ends, ends[start] + capacity) - 1
        start = max(start, least, min(near, latest))
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
    )
    cells = landed(
        rows.groupBy("cell").agg(F.sum("size").alias("cell_size"), F.count("*").alias("cell_rows")), "shard-cells"
    )
    # Bounded by CELLS: the only rows that reach the caller or a single task.
    sizes = [r.cell_size for r in cells.select("cell_size").orderBy(F.desc("cell_size")).collect()]
    cuts = contiguous_cuts(sizes, shards)
    total = F.sum("cell_rows").over(Window.partitionBy())
    placed = cells.select(
        "cell",
        F.row_number().over(Window.orderBy(F.desc("cell_size"), "cell")).alias("place"),
        F.ceil(F.col("cell_rows") * CELLS / total).cast("int").alias("pieces"),
    ).select("cell", "pieces", sum([(F.col("place") > c).cast("int") for c in cuts], F.lit(0)).alias("shard"))
    in_pieces = rows.join(F.broadcast(placed), "cell").withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    )
    # At most two pieces per cell on average, so this table is bounded as well.
    before = Window.partitionBy("shard").orderBy("cell", "piece").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (
        in_pieces.groupBy("shard", "cell", "piece")
        .agg(F.count("*").alias("piece_rows"))
        .select("cell", "piece", F.coalesce(F.sum("piece_rows").over(before), F.lit(0)).alias("first_slot"))
    )
    number = F.row_number().over(Window.partitionBy("cell", "piece").orderBy("id", "text_crc32"))
    return (
        in_pieces.withColumn("number", number)
        .join(F.broadcast(first_slots), ["cell", "piece"])
        .select("id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes, each with a gapless order."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
