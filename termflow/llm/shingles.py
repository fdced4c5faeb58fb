"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from termflow.llm.tokens import text_slices

# Each byte of a slice takes about forty bytes of memory while it is hashed.
SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the number of words before each row.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    solid = ~((raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(raw))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    place[: starts[0]] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD))
    lower = raw + ((raw >= 0x41) & (raw <= 0x5A)).astype(np.uint8) * np.uint8(32)
    terms = (lower + np.uint64(1)) * powers[place] * solid
    return mixed(np.add.reduceat(terms, starts)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` for every row of a text column.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    for first, raw, offsets in text_slices(column, SLICE_BYTES):
        hashes, before = word_hashes(raw, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for at in range(words):
            rolled = rolled * _ODD + hashes[at : at + len(rolled)]
        rolled = mixed(rolled)
        for row in range(len(offsets) - 1):
            a, b = before[row], before[row + 1]
            if b - a >= words:
                yield first + row, np.unique(rolled[a : b - words + 1])
            elif b > a:
                # Seeded by the number of words, so it never equals a full shingle.
                h = np.uint64(b - a)
                for x in hashes[a:b]:
                    h = np.uint64((int(h) * int(_ODD) + int(x)) & 0xFFFFFFFFFFFFFFFF)
                yield first + row, mixed(np.array([h]))
            else:
                yield first + row, np.empty(0, np.uint64)
