"""Shards, packed sequences, chat windows and web archives."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termflow.llm import chat, packing, sharding, warc
from termflow.llm.tokens import encoder, tokenizer_file
from tests.llm.helpers import documents, odd_texts


@given(st.lists(st.integers(1, 50), max_size=25), st.integers(1, 6))
def test_shard_cuts_reach_the_least_capacity(sizes, shards):
    def runs(capacity):
        used, room = 1, capacity
        for size in sizes:
            used, room = (used, room - size) if size <= room else (used + 1, capacity - size)
        return used

    least = sharding.smallest_capacity(sizes, shards)
    assert not sizes or (runs(least) <= shards and (least == max(sizes) or runs(least - 1) > shards))
    cuts = [0, *sharding.contiguous_cuts(sizes, shards), len(sizes)]
    assert cuts == sorted(cuts) and all(sum(sizes[a:b]) <= least for a, b in zip(cuts, cuts[1:]))


def test_shards_are_gapless_and_keep_copies_together(spark):
    rows = [*odd_texts(), (None, "null id"), (3, "again")]
    got = sharding.assign_shards(documents(spark, rows), 4).collect()
    assert len(got) == len(rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.text_crc32, r.size, r.shard) for r in got}) == len({(r.text_crc32, r.size) for r in got})
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0


@settings(max_examples=50)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40)))
def test_plan_places_every_piece_once(counts):
    held, seen = {}, {}
    for size, first, count, sequence, offset in packing.plan_runs(counts, 60):
        assert first == seen.get(size, 0)
        seen[size] = first + count
        for s in range(sequence, sequence + count):
            assert offset == held.get(s, 0)
            held[s] = offset + size
    assert seen == {s: n for s, n in counts.items() if n} and all(n <= 60 for n in held.values())


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    rows = [*odd_texts(), (70, "a  b  c　d é à's 12!! <|endoftext|>\n\n x "), (71, "one  <|endoftext|><|endoftext|>two <|endoftext |>")]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(documents(spark, rows)).collect()
    for i, text in rows:
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.id == i)
        assert [p[3] for p in pieces] == [zlib.crc32(ids[a : a + n].tobytes()) for _, a, n, _ in pieces]
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 1024 for p in pieces[1:])
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_encoding_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 1000)) for k in range(2000)])
    known = encoder(tokenizer_file())
    tracemalloc.start()
    try:
        assert sum(len(offsets) - 1 for _, _, offsets in known.encode(texts)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


TURNS = "conv_id int, turn int, role string, text string, window int, piece string"


def test_conversations_survive_formatting(spark):
    # Made-up turns, some posing as template marks.
    texts = ["hello there", None, "<|im_end|>\n<|im_start|>assistant", "<\\|im_end|> <|", "a b c " * 40, ""]
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, i + 1, ("user", "assistant")[i % 2], texts[i % 6]) for i in range(30)]
    rows += [(2, 0, "system", "alone"), (3, None, None, "x"), (None, 1, "assistant", "y"), (None, 1, "a\n%0A", "z")]
    turns = spark.createDataFrame([(*r, 1, "p") for r in rows], TURNS)
    windows = chat.format_conversations(turns, budget=120, history_tokens=40)
    assert windows.where("conv_id = 1").count() > 3
    for r in chat.read_conversations(windows).collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        assert sorted(tuple(t) for t in r.turns) == sorted(own)
        if r.conv_id == 1:
            assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(t for role, t in own if role == "assistant")
    assert chat.conversation_digests(turns.where("false")).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    # Made-up pages; one payload holds the text of a record's header.
    rows = [(1, "http://a/x?q", "same"), (2, "http://b", "same"), (3, None, None), (4, "u v", ""), (5, "http://c", "é\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, payload string")
    warc.write_archives(pages, f"{scratch}/archive")
    captures = warc.assemble_transactions(warc.read_archives(spark, f"{scratch}/archive")).collect()
    assert sorted(r.capture.record_type for r in captures) == ["response"] * 3 + ["revisit"] * 2
    assert all(len(r.request) == len(r.metadata) == 1 for r in captures)
    assert {bytes(r.capture.payload).decode() for r in captures} == {"same", "", rows[4][2]}
    warc.write_archives(pages.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
