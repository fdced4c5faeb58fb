"""Benchmark passages in a corpus, exact or edited, found by edit distance.

Texts are compared as lower-cased runs of letters and digits.  An item is cut
into short pieces that do not overlap; an edit spoils one piece at most, so a
passage within the allowed edits still holds a known number of them, in places
that insertions and deletions shift by no more than those edits.  Every place
of the corpus that holds so many pieces is looked at, none is sampled, and the
exact edit distance decides.  All passages that are similar enough are found.

Long items are cut into parts first: one part at least has no more than its
share of the edits.

Defined results for odd input: null and empty texts hold nothing; items with
fewer than ``LEAST_EDITED`` bytes of letters and digits are too short to tell
an edited copy from ordinary text and are found as exact runs of whole words;
items without letters and digits are in no text; repeated items and documents
are reported each; empty tables give an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm.tokens import text_slices
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

LEAST_EDITED = 24
# Items from twice this size on are cut into parts.
PART = 256
LONGEST_PIECE = 8
# Items searched in one pass over the corpus; larger benchmarks take several passes.
ITEMS_PER_PASS = 10_000
# Text and places looked at together, which bounds the memory of a task.
BLOCK = 1 << 17
MOST_HITS = 1 << 22
COMPARED = 4096
_SLOT_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def plain_text(texts: pa.Array) -> pa.Array:
    """Lower-cased letters and digits, one space for everything between."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " "), " ")


def _slots(raw: np.ndarray, size: int) -> np.ndarray:
    """A small hash of the ``size`` bytes from each position on."""
    n = max(len(raw) - size + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found <<= np.uint64(8)
        found |= raw[i : n + i]
    found *= _ODD
    found >>= np.uint64(64 - _SLOT_BITS)
    return found.astype(np.int32)


def _rarest_pieces(cost: np.ndarray, size: int, wanted: int) -> list[int]:
    """Starts of ``wanted`` pieces of ``size`` that do not overlap and cost least together."""
    ends = len(cost) + size
    best = np.full((ends, wanted + 1), np.inf)
    best[:, 0] = 0
    for end in range(size, ends):
        best[end, 1:] = np.minimum(best[end - 1, 1:], best[end - size, :-1] + cost[end - size])
    starts, end = [], ends - 1
    while wanted:
        if best[end, wanted] == best[end - 1, wanted]:
            end -= 1
        else:
            end, wanted = end - size, wanted - 1
            starts.append(end)
    return starts


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (bit-parallel, free ends in the text)."""
    n = len(item)
    last, full = 1 << (n - 1), (1 << n) - 1
    places: dict[int, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    up, down, score = full, 0, n
    best = score
    for letter in text:
        equal = places.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & last) - bool(left & last)
        best = min(best, score)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


class ItemTable:
    """The searched items, their parts and the places of the parts' pieces."""

    def __init__(self, items: list[bytes], percent: int):
        self.items = items
        self.spare = [len(x) * (100 - percent) // 100 for x in items]
        self.short: dict[int, dict[bytes, list[int]]] = {}
        parts, owner, start = [], [], []
        for number, item in enumerate(items):
            if len(item) < LEAST_EDITED:
                self.short.setdefault(len(item), {}).setdefault(item, []).append(number)
                continue
            cuts = np.linspace(0, len(item), max(1, len(item) // PART) + 1).astype(int).tolist()
            parts += [item[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            owner += [number] * (len(cuts) - 1)
            start += cuts[:-1]
        self.owner, self.start = np.array(owner, np.int64), np.array(start, np.int64)
        self.size = np.array([len(x) for x in parts], np.int64)
        self.edits = self.size * (100 - percent) // 100
        if parts:
            self._place_pieces(parts)
            self._mark_letters(parts)

    def _place_pieces(self, parts: list[bytes]) -> None:
        # The longest pieces of which one at least outlives the allowed edits in every part.
        self.piece = next(n for n in range(LONGEST_PIECE, 0, -1) if n == 1 or (self.size // n > self.edits).all())
        slots = [_slots(np.frombuffer(x, np.uint8), self.piece) for x in parts]
        usual = np.bincount(np.concatenate(slots), minlength=1 << _SLOT_BITS)
        # Common pieces are left out as far as the others still tell passages from other text.
        left = np.maximum(self.size // self.piece - self.edits, 1)
        self.least = np.minimum(left, np.maximum(3, left * 4 // 5))
        self.span = BLOCK + 4 * PART
        kind = np.uint32 if (len(parts) + 1) * self.span < 1 << 32 else np.int64
        slot, key = [], []
        for number, (found, edits, least) in enumerate(zip(slots, self.edits.tolist(), self.least.tolist(), strict=True)):
            starts = np.array(_rarest_pieces(usual[found], self.piece, edits + least))
            slot.append(found[starts])
            key.append(number * self.span + 2 * PART - starts)
        slot = np.concatenate(slot)
        self.keys = np.concatenate(key)[np.argsort(slot, kind="stable")].astype(kind)
        self.count = np.bincount(slot, minlength=1 << _SLOT_BITS).astype(np.int32)
        self.first = (np.cumsum(self.count) - self.count).astype(np.int32)

    def _mark_letters(self, parts: list[bytes]) -> None:
        """For every 64 bytes of a part and every letter, the places that hold it as bits."""
        self.words = -(-self.size // 64)
        self.word = np.cumsum(self.words) - self.words
        self.marks = np.zeros((int(self.words.sum()), 256), np.uint64)
        for first, part in zip(self.word.tolist(), parts, strict=True):
            at = np.arange(len(part))
            np.bitwise_or.at(self.marks, (first + at // 64, np.frombuffer(part, np.uint8)), np.uint64(1) << (at % 64).astype(np.uint64))

    def places(self, raw: np.ndarray) -> np.ndarray:
        """Rows ``(part, first, last)``: where a part may begin, by the pieces that the text holds."""
        found, at = [np.empty((3, 0), np.int64)], 0
        while at < len(raw):
            slots = _slots(raw[at : at + BLOCK], self.piece)
            held = np.flatnonzero(self.count[slots])
            n = self.count[slots[held]]
            ends = np.cumsum(n, dtype=np.int64)
            size = BLOCK
            if len(ends) and ends[-1] > MOST_HITS:
                # Blocks overlap by more than a passage takes.
                size = max(int(held[np.searchsorted(ends, MOST_HITS)]), 8 * PART)
                kept = np.searchsorted(held, size)
                held, n, ends = held[:kept], n[:kept], ends[:kept]
            if len(ends):
                entry = np.repeat(self.first[slots[held]] - (ends - n), n) + np.arange(ends[-1])
                keys = self.keys[entry] + np.repeat(held.astype(self.keys.dtype), n)
                keys.sort()
                found += self._crowded(keys, at)
            at += size if at + size >= len(raw) else size - 4 * PART
        return np.concatenate(found, 1).T

    def _crowded(self, keys: np.ndarray, at: int) -> Iterator[np.ndarray]:
        """Places where enough pieces of one part lie no further apart than its edits can shift them."""
        bounds = np.searchsorted(keys, (np.arange(len(self.size) + 1) * self.span).astype(keys.dtype)).tolist()
        for part, (least, edits) in enumerate(zip(self.least.tolist(), self.edits.tolist(), strict=True)):
            here = keys[bounds[part] : bounds[part + 1]]
            if len(here) < least:
                continue
            near = np.flatnonzero(here[least - 1 :] - here[: len(here) - least + 1] <= edits)
            if len(near):
                shift = at - part * self.span - 2 * PART
                low, high = here[near].astype(np.int64) + shift, here[near + least - 1].astype(np.int64) + shift
                # Places that overlap are one, as long as it stays short.
                new = np.append(True, (low[1:] > high[:-1]) | (np.diff(low // PART) > 0))
                last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
                # The part begins within its edits of each of its pieces' places.
                yield np.stack([np.full(len(last), part), high[new] - edits, low[last] + edits])

    def fewest_edits(self, raw: np.ndarray, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Edit distance of each part to the nearest piece of ``raw[low:high]``, many at a time."""
        fewest = np.empty(len(part), np.int64)
        order = np.lexsort([high - low, self.words[part]])
        borders = np.flatnonzero(np.diff(self.words[part[order]])) + 1
        for same in np.split(order, borders):
            for i in range(0, len(same), COMPARED):
                some = same[i : i + COMPARED]
                fewest[some] = self._compared(raw, part[some], low[some], high[some])
        return fewest

    def _compared(self, raw: np.ndarray, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        # As in edit_distance_within, with a carry from each 64 bytes of the part to the next.
        one, top = np.uint64(1), np.uint64(63)
        words = int(self.words[part[0]])
        last = ((self.size[part] - 1) % 64).astype(np.uint64)
        up = np.full((words, len(part)), ~np.uint64(0))
        down = np.zeros_like(up)
        score = self.size[part].copy()
        best = score.copy()
        # No part holds a zero byte, so what follows a text's end never comes nearer.
        at = low + np.arange((high - low).max())[:, None]
        letters = np.where(at < high, raw.take(at, mode="clip"), 0) + 256 * self.word[part]
        marks = self.marks.ravel()
        for letter in letters:
            more = less = np.zeros(len(part), np.uint64)
            for word in range(words):
                equal, rising, falling = marks.take(letter + 256 * word), up[word], down[word]
                either = equal | falling
                equal |= less
                diagonal = (((equal & rising) + rising) ^ rising) | equal
                right, left = falling | ~(diagonal | rising), rising & diagonal
                end = last if word == words - 1 else top
                next_more, next_less = right >> end & one, left >> end & one
                right, left = right << one | more, left << one | less
                up[word], down[word] = left | ~(either | right), right & either
                more, less = next_more, next_less
            score += more.astype(np.int64) - less.astype(np.int64)
            np.minimum(best, score, out=best)
        return best

    def copies(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(row, item)`` for short items that stand in a row as whole words."""
        border = np.append(raw == 0x20, True)
        border[offsets] = True
        starts = np.flatnonzero(border[:-1])
        starts += raw[starts] == 0x20
        row = np.searchsorted(offsets, starts, "right") - 1
        for size, items in self.short.items():
            fits = starts + size <= offsets[row + 1]
            fits[fits] = border[starts[fits] + size]
            if fits.any():
                runs = np.lib.stride_tricks.sliding_window_view(raw, size)[starts[fits]]
                runs = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(runs), [None, pa.py_buffer(runs.tobytes())])
                which = pc.index_in(runs, pa.array(list(items), pa.binary(size))).fill_null(-1).to_numpy()
                same = list(items.values())
                for at, number in np.unique(np.stack([row[fits], which], 1)[which >= 0], axis=0).tolist():
                    yield from ((at, item) for item in same[number])

    def passages(self, raw: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], int]:
        """Fewest edits for every ``(row, item)`` whose row holds the item."""
        best = dict.fromkeys(self.copies(raw, offsets), 0) if self.short and len(raw) else {}
        if not len(self.size) or not len(raw):
            return best
        part, low, high = self.places(raw).T
        near = self.fewest_edits(raw, part, low.clip(0), (high + self.size[part]).clip(max=len(raw))) <= self.edits[part]
        tried = set()
        for item, begin, end in zip(self.owner[part[near]].tolist(), (low - self.start[part])[near].tolist(), (high - self.start[part])[near].tolist(), strict=True):
            text, spare = self.items[item], self.spare[item]
            begin, end = max(begin - spare, 0), min(end + len(text) + spare, len(raw))
            if (item, begin, end) in tried:
                continue
            tried.add((item, begin, end))
            for row in range(int(np.searchsorted(offsets, begin, "right")) - 1, int(np.searchsorted(offsets, end, "left"))):
                here = raw[max(begin, offsets[row]) : min(end, offsets[row + 1])]
                if len(here) >= len(text) - spare:
                    distance = edit_distance_within(text, here.tobytes())
                    if distance <= spare:
                        best[row, item] = min(distance, best.get((row, item), distance))
        return best


def _search(docs: DataFrame, item_ids: list, items: list[bytes], kind: str, percent: int) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(ItemTable(items, percent))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = table.value
        for batch in batches:
            rows, found, edits = [], [], []
            for first, raw, offsets in text_slices(plain_text(batch.column(1).fill_null(""))):
                for (row, item), distance in held.passages(raw, offsets).items():
                    rows.append(first + row)
                    found.append(item)
                    edits.append(distance)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int32()), pa.array(edits, pa.int32())],
                names=["id", "place", "edits"],
            )

    spark = docs.sparkSession
    names = spark.createDataFrame(
        [(i, item, len(text)) for i, (item, text) in enumerate(zip(item_ids, items, strict=True))],
        f"place int, item_id {kind}, item_size int",
    )
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(search, f"id {id_type}, place int, edits int").join(F.broadcast(names), "place").drop("place")


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id, item_id, edits, similarity`` for every document that holds a benchmark item.

    ``similarity`` is one minus the edits per byte of the item and at least
    ``percent`` hundredths.  The benchmark is taken in passes of bounded size.
    """
    ship_to_executors(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    kind = items.schema["item"].dataType.simpleString()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toPandas()
        plain = [x.encode() for x in plain_text(pa.array(some["text"], pa.string())).to_pylist()]
        kept = [(i, x) for i, x in zip(some["item"].tolist(), plain, strict=True) if x]
        if kept:
            more = _search(docs, [i for i, _ in kept], [x for _, x in kept], kind, percent)
            found = more if found is None else found.unionByName(more)
    if found is None:
        found = docs.where("false").select("id", F.lit(None).cast("int").alias("edits"), F.lit(None).cast(kind).alias("item_id"), F.lit(1).alias("item_size"))
    return found.select("id", "item_id", "edits", (1 - F.col("edits") / F.col("item_size")).alias("similarity"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of ``documents`` and the ``benchmark`` items whose passages they hold."""
    return find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).withColumnRenamed("id", "doc_id")
