"""Token ids of whole text columns, encoding each distinct word once.

A byte-level tokenizer never forms a token across the border between a word
and the white space after it, so texts are cut there, equal pieces are encoded
once, and the ids are put back in order with array operations.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20
# Each byte of a text takes about twelve bytes of memory while its ids are put in order.
ENCODED_BYTES = 1 << 20
# A remembered word takes about 200 bytes in every worker process.
KEPT_WORDS = 200_000
# The vocabulary's one special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's tokenizer splits text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A tokenizer's path; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of runs of rows of about ``most`` bytes; null is empty.

    A row longer than that is a run of its own and stays whole.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a row starts or where a space follows a visible character."""
    if not len(raw):
        return np.empty(0, np.int64)
    visible = (raw > 0x20) & (raw < 0x7F)
    # Two-byte letters of the Latin-1 block; other characters might be white space.
    visible[1:] |= raw[:-1] == 0xC3
    cut = np.zeros(len(raw), bool)
    cut[1:] = (raw[1:] == 0x20) & visible[:-1]
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(cut)


def distinct_words(raw: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The different pieces between ``starts``, and for each piece the number of its string."""
    ends = np.append(starts, len(raw)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


class TextEncoder:
    """Encodes text columns by the ranks of a byte-level vocabulary, remembering the ids of words.

    The name of the end-of-text token inside a text is that token, as in the
    vocabulary's own tokenizer.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        # Ids as packed 32-bit numbers, which take far less memory than lists.
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) + len(words) > KEPT_WORDS:
            self.known = {}
        known, encoding = self.known, self.encoding
        found = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                found_ids = encoding.encode(word, allowed_special="all") if END_OF_TEXT in word else encoding.encode_ordinary(word)
                ids = known[word] = array("I", found_ids).tobytes()
            found.append(ids)
        return found

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets of each row's ids)`` for runs of rows."""
        for first, raw, offsets in text_slices(column, ENCODED_BYTES):
            starts = word_starts(raw, offsets)
            if not len(starts):
                yield first, np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            words, number = distinct_words(raw, starts)
            each = self._ids(words)
            sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
            table = np.frombuffer(b"".join(each), np.uint32)
            begin = np.cumsum(sizes) - sizes
            n = sizes[number]
            ends = np.cumsum(n)
            ids = table[np.repeat(begin[number] - (ends - n), n) + np.arange(ends[-1])]
            yield first, ids, np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and worker process."""
    return TextEncoder(path)
