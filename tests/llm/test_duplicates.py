"""Exact copies, near copies and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from termflow.llm import exact_dedup, near_join, repeats
from termflow.llm.components import components
from termflow.llm.shingles import shingle_sets
from tests.conftest import duck_for
from tests.llm.helpers import documents, odd_texts


def test_text_groups_match_sql(spark, sf_small):
    got = sorted(tuple(r) for r in exact_dedup.document_copies(spark, sf_small).collect())
    assert got == sorted(duck_for(sf_small).sql(exact_dedup.TEXT_GROUPS_SQL).fetchall())


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (None, "a"), (4, None), (5, ""), (None, "c")]
    docs = documents(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("2", "a"), ("3", "b"), ("5", ""), ("None", "c")]
    groups = exact_dedup.text_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 4
    assert exact_dedup.text_groups(docs.where("false")).count() == exact_dedup.drop_copies(docs.where("false")).count() == 0


def near_brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}
        sets[i] = grams or ({tuple(found)} if found else set())
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if c == high else c for i, c in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_components_match_brute_force(spark, words, percent):
    rows = odd_texts(seed=words)
    got = near_join.near_components(documents(spark, rows), words, percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == near_brute(rows, words, percent)


def test_offered_tokens_rule_out_no_link():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(2000):
        n = int(rng.integers(1, 80))
        base = rng.choice(10**6, n + 30, replace=False).astype(np.uint64)
        x, y = np.sort(base[:n]), np.sort(base[int(rng.integers(0, 12)) : n + int(rng.integers(0, 12))])
        common = len(np.intersect1d(x, y))
        linked = 100 * common >= 80 * (len(x) + len(y) - common)
        offers = [s[: len(s) - -(-len(s) * 80 // 100) + near_join.SHARED] for s in (x, y)]
        possible = len(y) == 0 or near_join._may_link(len(x), offers[0], len(y), offers[1], 80)
        assert possible or not linked
        ruled_out += not possible
    assert ruled_out > 100


def test_full_sets_tell_all_shingles_apart(spark):
    # So many words that some agree in half of their hash.
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(300_000)))], "id bigint, text string")
    [row] = near_join._full_sets(docs, 1).collect()
    assert len(np.unique(np.frombuffer(row.shingles, np.uint64))) == 300_000


def test_large_group_of_near_copies_is_not_compared_in_pairs(spark, monkeypatch):
    # Made-up texts: many near copies of one, others further from it, and some near those.
    rng = np.random.default_rng(8)
    fresh = iter(range(10**6))

    def edited(words, edits):
        words = list(words)
        for at in rng.choice(len(words), edits, replace=False):
            words[at] = f"new{next(fresh)}"
        return words

    base = [f"w{i}" for i in range(100)]
    members, outside = [edited(base, 1) for _ in range(150)], [edited(base, 2) for _ in range(50)]
    texts = [*outside, *members, *[edited(words, 1) for words in outside[:20]]]
    rows = [(int(i), " ".join(words)) for i, words in zip(rng.permutation(len(texts)), texts, strict=True)]
    compared, linked = [], near_join._linked

    def counted(pairs, *rest):
        compared.append(pairs.select("a", "b").distinct().count())
        return linked(pairs, *rest)

    monkeypatch.setattr(near_join, "_linked", counted)
    got = near_join.near_components(documents(spark, rows), 4, 85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == near_brute(rows, 4, 85)
    assert sum(compared) < 5 * len(rows)


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 1000)) for k in range(2000)])
    tracemalloc.start()
    try:
        assert sum(len(s) for _, s in shingle_sets(texts, 4)) == 2000 * 997
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_near_components_of_an_empty_table(spark):
    assert near_join.near_components(documents(spark, [])).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def repeats_brute(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at : at + 50], i)
    out = {}
    for i, raw in texts.items():
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first[raw[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = odd_texts(seed=9)
    got = repeats.repeat_digests(documents(spark, rows)).collect()
    assert {r.id: tuple(r)[1:] for r in got} == repeats_brute(rows)


def test_no_document_has_no_repeats(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
