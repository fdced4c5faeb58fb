"""Removing strings that earlier documents already hold, by a sparse suffix array.

Every 50-byte window of a text is represented by its anchor: the 16 bytes in
it whose hash is least.  Equal windows have equal anchors, so it is enough to
look at the suffixes that start at anchors, about one in nineteen.

1. Suffixes are range-partitioned by their leading bytes, with splitters taken
   from a sample of documents, and sorted in their bucket.  An anchor whose whole
   surroundings an earlier document has is decided at once; one that meets
   only one text around it needs no comparison.
2. The rest, mostly the ends of repeated passages, bring their surroundings
   along.  Buckets sort all windows of an anchor by multikey quicksort, eight
   bytes at a time, and each window looks up the smallest document in its run.
   Anchors with very many different surroundings are spread over all buckets
   by their whole windows instead, so no bucket grows with one common line.
3. Covered bytes are merged per document and cut out.

Defined results for odd input: a null text is empty; strings are judged on the
input, not on what is left; a repeat within one document, or in rows with the
same id, stays; texts under 50 bytes stay whole; ids must not be null, rows
without one are left out; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.llm.landing import landed
from termflow.llm.shingles import mixed
from termflow.llm.tokens import text_slices
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
# Windows in a row that one anchor stands for, at most.
REACH = LENGTH - ANCHOR + 1
# Surroundings of one anchor that one bucket compares.
CROWD = 50_000
# Text taken at once; its arrays of numbers then stay in the processor's cache.
SLICE_BYTES = 1 << 20
# Documents whose suffixes choose the splitters, and suffixes taken from each slice of them.
SAMPLED_TEXTS = 2000
SAMPLED_LEADS = 2000
# Small buckets even out over the partitions they are dealt to.
BUCKETS_PER_PARTITION = 16
PIECES_AT_ONCE = 50_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def leading_words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    word = np.concatenate([raw, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] << np.uint64(8 * step) | word[step:]
    return word


def _least_in_reach(h: np.ndarray) -> np.ndarray:
    least, width = h, 1
    while width * 2 <= REACH:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return np.minimum(least[: len(h) - REACH + 1], least[REACH - width :]) if width < REACH else least


def anchors(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with a common anchor: row, first window, number of windows, leading bytes, surroundings."""
    if len(raw) < LENGTH:
        return {name: np.empty(0, np.int64) for name in ("row", "first", "windows", "lead", "next", "around")}
    word = leading_words(raw)
    h = mixed(word[:-8] * _ODD + mixed(word[8:]))[: len(raw) - ANCHOR + 1]
    least = _least_in_reach(h)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[row + 1])
    if not len(starts):
        return anchors(raw[:0], offsets)
    new = np.ones(len(starts), bool)
    new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (row[starts[1:]] != row[starts[:-1]])
    run = np.flatnonzero(new)
    # A run longer than an anchor's reach comes from repeated bytes; it is cut.
    place = np.arange(len(starts)) - np.repeat(run, np.diff(np.append(run, len(starts))))
    run = np.flatnonzero(place % REACH == 0)
    windows = np.diff(np.append(run, len(starts)))
    first = starts[run]
    at = first + windows - 1
    for _ in range(REACH):
        at += h[at] != least[first]
    # Polynomial hash of all bytes around, from running sums of 8-byte words.
    powers = np.cumprod(np.full(LENGTH + REACH, _ODD))
    around = np.zeros(len(first), np.uint64)
    for step in range(0, LENGTH + REACH, 8):
        inside = np.clip(windows + LENGTH - 1 - step, 0, 8).astype(np.uint64)
        piece = word[np.minimum(first + step, len(raw) - 1)]
        kept = np.where(inside > 0, piece >> (np.uint64(64) - np.maximum(inside, np.uint64(1)) * np.uint64(8)), 0)
        around = mixed(around + kept.astype(np.uint64) * powers[step])
    around += windows.astype(np.uint64)
    return {
        "row": row[first],
        "first": first - offsets[row[first]],
        "windows": windows,
        "lead": word[at].view(np.int64),
        "next": word[at + 8].view(np.int64),
        "around": around.view(np.int64),
    }


def _splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that part the suffixes of a small sample of documents evenly."""

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_slices(batch.column(1), SLICE_BYTES):
                found = anchors(raw, offsets)["lead"]
                yield pa.RecordBatch.from_arrays([pa.array(found[:: 1 + len(found) // SAMPLED_LEADS])], names=["lead"])

    share = min(1.0, SAMPLED_TEXTS / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * share)
    found = np.sort(picked.mapInArrow(leads, "lead bigint").toPandas()["lead"].to_numpy(np.int64))
    return np.unique(found[np.linspace(0, len(found) - 1, buckets + 1).astype(int)[1:-1]]) if len(found) else found


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """Every anchor with the bucket that its suffix belongs to."""
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(docs, buckets)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, raw, offsets in text_slices(batch.column(1), SLICE_BYTES):
                found = anchors(raw, offsets)
                ids = batch.column(0).take(pa.array(begin + found["row"]))
                # First window and number of windows share one number.
                at = found["first"] << 8 | found["windows"]
                bucket = np.searchsorted(splitters, found["lead"], "right").astype(np.int32)
                columns = [ids, pa.array(at), pa.array(bucket), *(pa.array(found[name]) for name in ("lead", "next", "around"))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "bucket", "lead", "next", "around"])

    return docs.mapInArrow(find, "id bigint, at bigint, bucket int, lead bigint, next bigint, around bigint")


def _decided(rows: DataFrame) -> DataFrame:
    """Anchors whose surroundings an earlier document has (``lead`` is null), and those to compare."""
    same_anchor = Window.partitionBy("bucket", "lead", "next")
    same_text = Window.partitionBy("bucket", "lead", "next", "around")
    judged = (
        rows.repartition("bucket")
        .withColumn("earliest", F.min("id").over(same_text))
        .withColumn("several", (F.min("around").over(same_anchor) != F.max("around").over(same_anchor)) & (F.min("id").over(same_anchor) != F.max("id").over(same_anchor)))
    )
    repeated = F.col("earliest") < F.col("id")
    return judged.where(repeated | F.col("several")).select(
        "id", "at", F.when(~repeated, F.col("lead")).alias("lead"), F.when(~repeated, F.col("next")).alias("next")
    )


def _surroundings(open_anchors: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, first, lead, next, around``: the bytes of all windows of each anchor."""
    wanted = open_anchors.groupBy("id").agg(F.collect_list(F.struct("at", "lead", "next")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts)]
            raw = np.frombuffer(data, np.uint8)
            row = np.repeat(np.arange(len(texts)), batch.column(2).value_lengths().to_numpy())
            at, lead, following = batch.column(2).flatten().flatten()
            for some in range(0, len(row), PIECES_AT_ONCE):
                part = slice(some, some + PIECES_AT_ONCE)
                place, owner = at.to_numpy()[part], row[part]
                first, size = place >> 8, (place & 255) + LENGTH - 1
                ends = np.cumsum(size)
                taken = raw[np.repeat(begins[owner] + first - (ends - size), size) + np.arange(ends[-1])]
                limits = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
                pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, limits, pa.py_buffer(taken)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(first), lead[part], following[part], pieces],
                    names=["id", "first", "lead", "next", "around"],
                )

    return docs.join(wanted, "id").select("id", "text", "anchors").mapInArrow(
        cut, "id bigint, first bigint, lead bigint, next bigint, around binary"
    )


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of 8-byte words: the order, and which sorted rows differ from the one before.

    Rows equal so far are the only ones whose next word is looked at.
    """
    order = np.argsort(words[:, 0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = words[order[1:], 0] != words[order[:-1], 0]
    for column in range(1, words.shape[1]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows, run = order[at], np.cumsum(new)[at]
        inner = np.lexsort((words[rows, column], run))
        order[at] = rows[inner]
        value = words[order[at], column]
        new[at[1:]] |= (value[1:] != value[:-1]) & (run[1:] == run[:-1])
    return order, new


def _earlier_windows(ids: np.ndarray, first: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(id, start)`` of the windows that a smaller id has as well."""
    limits = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[limits[0] : limits[-1]]
    sizes = np.diff(limits).astype(np.int64)
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    word = leading_words(raw)
    # Six whole words and one that ends with the window.
    words = np.stack([word[at + step] for step in (*range(0, LENGTH - 8, 8), LENGTH - 8)], 1)
    order, new = multikey_order(words)
    holder = ids[owner[order]]
    runs = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(holder, runs), np.diff(np.append(runs, len(order))))
    found = order[least < holder]
    return ids[owner[found]], first[owner[found]] + place[found]


def _compare_buckets(around: DataFrame) -> DataFrame:
    """Windows that earlier documents have, as ``id, at``; buckets hold whole anchors."""
    most = CROWD

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            ids, start = _earlier_windows(
                table["id"].to_numpy(), table["first"].to_numpy(), table["around"].combine_chunks()
            )
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start << 8 | 1)], names=["id", "at"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < most:
                continue
            table = pa.Table.from_batches(held)
            lead, following = table["lead"].to_numpy(), table["next"].to_numpy()
            ends = np.flatnonzero((lead[1:] != lead[:-1]) | (following[1:] != following[:-1]))
            if len(ends):
                yield result(table[: ends[-1] + 1])
                held = table[ends[-1] + 1 :].to_batches()
        if held and sum(b.num_rows for b in held):
            yield result(pa.Table.from_batches(held))

    return (
        around.repartitionByRange("lead", "next").sortWithinPartitions("lead", "next").mapInArrow(compare, "id bigint, at bigint")
    )


def _compare_crowds(around: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings, by their whole windows."""
    windows = around.select("id", "first", F.explode(F.sequence(F.lit(0), F.octet_length("around") - LENGTH)).alias("place"), "around").select(
        "id", (F.col("first") + F.col("place")).alias("start"), F.expr(f"substring(around, place + 1, {LENGTH})").alias("string")
    )
    least = windows.groupBy("string").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    found = windows.join(least, "string").where("least < id")
    return found.select("id", (F.shiftleft("start", 8) + 1).alias("at"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, spans`` for documents ``id, text`` with repeats; a span is its first window << 8 | windows."""
    decided = landed(_decided(_anchor_rows(docs)), "anchors")
    open_anchors = decided.where("lead IS NOT NULL")
    around = landed(_surroundings(open_anchors, docs), "surroundings")
    # At most one such anchor for every CROWD rows.
    crowded = F.broadcast(around.groupBy("lead", "next").count().where(F.col("count") > CROWD).select("lead", "next"))
    spans = (
        decided.where("lead IS NULL").select("id", "at")
        .unionByName(_compare_buckets(around.join(crowded, ["lead", "next"], "left_anti")))
        .unionByName(_compare_crowds(around.join(crowded, ["lead", "next"], "left_semi")))
    )
    return spans.groupBy("id").agg(F.collect_set("at").alias("spans"))


def covered_bytes(size: int, spans: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated window."""
    change = np.zeros(size + 1, np.int32)
    first = spans >> 8
    np.add.at(change, first, 1)
    np.add.at(change, first + (spans & 255) + LENGTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _with_spans(docs: DataFrame, finish: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """Apply ``finish(text, covered)`` to every document."""
    ship_to_executors(docs.sparkSession)
    docs = docs.withColumn("text", F.encode(F.coalesce("text", F.lit("")), "UTF-8"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                raw = text.as_py()
                found = spans.values.to_numpy() if spans.is_valid else np.empty(0, np.int64)
                rows.append(finish(raw, covered_bytes(len(raw), found)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.nulls(0)] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *names])

    spans = repeated_spans(docs)
    return docs.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(apply, f"id bigint, {schema}")


def _narrow(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text`` without the bytes of repeated windows; characters cut in half are dropped."""

    def rest(raw: bytes, covered: np.ndarray) -> tuple:
        return (np.frombuffer(raw, np.uint8)[~covered].tobytes().decode("utf-8", "ignore"),)

    return _with_spans(_narrow(docs, id_col, text_col), rest, "text string")


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sizes and a digest of what ``remove_repeats`` leaves, byte for byte."""

    def digest(raw: bytes, covered: np.ndarray) -> tuple:
        kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
        runs = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
        return len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()

    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return _with_spans(_narrow(docs, id_col, text_col), digest, columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of earlier documents are removed."""
    return repeat_digests(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
