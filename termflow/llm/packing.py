"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised once into pieces no longer than a sequence.  The plan
is made from the number of pieces of each length, which is at most one count
per length however large the corpus is: lengths above a third of the capacity
are matched greedily, at most two to a sequence, and shorter ones fill the
tightest gaps that hold them.  The plan is a short list of runs ("pieces 300
to 900 of length 412 go to sequences 7000 and on, at offset 611"), and every
piece finds its place by its number among pieces of its length.

Defined results for odd input: a null or empty text is the closing token
alone; null and repeated ids are packed like others; an empty table gives an
empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.landing import landed
from termflow.llm.tokens import encoder, tokenizer_file
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
# Rows of one length numbered in one task: this share of all rows at most.
NUMBERING_SHARE = 1 / 4096


def document_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token runs of at most ``capacity``: ``id, piece, start, length, ids_crc32``.

    Only documents longer than a sequence are cut; the first piece takes the
    remainder, so all later ones are full.
    """
    ship_to_executors(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, offsets in encoder(tokenizer).encode(batch.column(1)):
                n = len(offsets) - 1
                full = np.insert(ids, offsets[1:], end_id).astype("<u4")
                ends = offsets[1:] + np.arange(1, n + 1)
                size = np.diff(offsets) + 1
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = size - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[row], capacity)
                base = (ends - size)[row] + start
                crc = [zlib.crc32(full[a:b]) for a, b in zip(base.tolist(), (base + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class _Gaps:
    """Runs of sequences by the room left in them."""

    def __init__(self) -> None:
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []

    def add(self, room: int, first: int, count: int) -> None:
        if room:
            if not self.runs[room]:
                insort(self.rooms, room)
            heapq.heappush(self.runs[room], (first, count))

    def take(self, room_at: int, most: int) -> tuple[int, int, int]:
        """Up to ``most`` sequences with the ``room_at``-th smallest room: ``(room, first, count)``."""
        room = self.rooms[room_at]
        first, count = heapq.heappop(self.runs[room])
        if count > most:
            heapq.heappush(self.runs[room], (first + most, count - most))
        if not self.runs[room]:
            self.rooms.pop(room_at)
        return room, first, min(count, most)


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """``(length, first number, count, first sequence, offset)`` for pieces of every length.

    Piece ``first number + i`` of that length goes to sequence ``first
    sequence + i`` at ``offset``.
    """
    left = {size: n for size, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps, sequences = _Gaps(), 0

    def place(size: int, count: int, sequence: int, offset: int) -> None:
        runs.append((size, used[size], count, sequence, offset))
        used[size] += count
        left[size] -= count

    # Each large length, from the longest, with the longest large partner that fits.
    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == size:
            count = left[size] // 2
            partner = size if count else large[at - 1] if at > 0 else None
        if partner is None:
            count = left[size]
        elif partner != size:
            count = min(left[size], left[partner])
        place(size, count, sequences, 0)
        if partner is not None:
            place(partner, count, sequences, size)
        gaps.add(capacity - size - (partner or 0), sequences, count)
        sequences += count
        large = [s for s in large if left[s]]
    # Then the shorter ones, longest first, each into the tightest gap.
    for size in sorted((s for s in left if left[s]), reverse=True):
        while left[size]:
            at = bisect_left(gaps.rooms, size)
            if at == len(gaps.rooms):
                fresh = -(-left[size] // (capacity // size))
                gaps.add(capacity, sequences, fresh)
                sequences += fresh
                continue
            room, first, count = gaps.take(at, left[size])
            place(size, count, first, capacity - room)
            gaps.add(room - size, first, count)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see ``document_pieces``)."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    total = sum(counts.values())
    runs = plan_runs(counts, capacity)
    # Both tables are bounded by the number of lengths, not by the corpus.
    parts = {size: 1 + int(n / max(1, total * NUMBERING_SHARE)) for size, n in counts.items()}
    split = F.broadcast(spark.createDataFrame(list(parts.items()), "length bigint, parts int"))
    plan = F.broadcast(
        spark.createDataFrame(runs, "length bigint, run_from bigint, run_rows bigint, run_sequence bigint, offset bigint")
    )
    dealt = pieces.join(split, "length").withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.col("parts")).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_number"))
    )
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    return (
        dealt.withColumn("in_part", number)
        .join(F.broadcast(first), ["length", "part"])
        .withColumn("number", F.col("first_number") + F.col("in_part") - 1)
        .join(plan, "length")
        .where("number >= run_from AND number < run_from + run_rows")
        .select(
            *pieces.columns, (F.col("run_sequence") + F.col("number") - F.col("run_from")).alias("sequence_id"), "offset"
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    pieces = document_pieces(docs, tokenizer or tokenizer_file(), capacity, id_col=id_col, text_col=text_col)
    return pack_pieces(landed(pieces, "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
