"""Phrase mining and the tree of conversation beginnings, against plain versions of the same results."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from termflow.llm import collocations, prefix_trie
from tests.llm.helpers import documents, odd_texts

CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string, depth int, print string, base_id string"


def plain_collocations(rows, least, longest=5):
    """Counts every phrase of every text and scores it with whole numbers of any size."""
    total, found = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    found[lang, tuple(words[at : at + size])] += 1
    covered = set()
    for (lang, phrase), a in found.items():
        for size in range(2, len(phrase)):
            for at in range(len(phrase) - size + 1):
                part = (lang, phrase[at : at + size])
                if a >= least and a >= found[part]:
                    covered.add(part)
    result = set()
    for (lang, phrase), a in found.items():
        if len(phrase) < 2 or a < least or (lang, phrase) in covered:
            continue
        n = total[lang]
        cuts = []
        for k in range(1, len(phrase)):
            left, right = found[lang, phrase[:k]], found[lang, phrase[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.add((lang, " ".join(phrase), a, left, right, n, score))
    return result


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_phrases_equal_a_plain_count(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(collocations, "BROADCAST_ROWS", broadcast_rows)
    pick = random.Random(3)
    rows = [(i, t, pick.choice(["en", "de", None])) for i, t in odd_texts()]
    # Made-up texts with overlapping repeats, ends of pieces and a phrase that only occurs inside a longer one.
    rows += [(100 + i, "Na na NA na, new york city! new york city\tnew\vyork", "en") for i in range(4)]
    docs = documents(spark, rows)
    for least in (2, 4):
        got = collocations.collocations(docs, least_count=least)
        assert {tuple(r) for r in got.select("lang", "phrase", "a", "l", "r", "n", "score").collect()} == plain_collocations(rows, least)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_phrase_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(9 * 10**15, 9 * 10**15, 10**16, 3 * 10**16)], "a bigint, l bigint, r bigint, n bigint")
    assert row.selectExpr(collocations._SCORE).first()[0] == 1000 * 9 * 10**15 * 3 * 10**16 // (9 * 10**15 * 10**16)


def plain_tree(rows, group=20):
    """Rebuilds every conversation as a list of texts and walks through all beginnings."""
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in talks.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv in own:
        head = zlib.crc32(str(conv).encode()) % 4
        built = tuple(own.get(conv - conv % group, [])[:head] + own[conv][head:])
        for depth in range(len(built) + 1):
            members[built[:depth]].add(conv)
        ends[built].append(conv)
    result = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in below if x}
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        result.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below), saved,
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return result


def made_up_turns(seed=1, conversations=90):
    """Made-up chat turns over few texts, so that many beginnings are shared; some ids are missing."""
    pick = random.Random(seed)
    texts = ["hi", "how are you", "fine\tthanks  a lot", "", None, "ok\x0bthen"]
    rows = []
    for conv in range(conversations):
        if conv % 20 == 0 and pick.random() < 0.4:
            continue
        for turn in range(pick.randint(1, 6)):
            rows.append((conv, pick.choice([None, turn, turn, turn]), pick.choice(["user", "assistant", None]), pick.choice(texts)))
    return rows + [(None, 0, "user", "hi"), rows[0], rows[5]]


def test_tree_equals_rebuilt_conversations(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], CONVERSATIONS)
    tree = prefix_trie.prefix_tree(turns, prefix_trie.twenty_per_opening(turns))
    got = [tuple(r) for r in tree.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(rows)
    assert prefix_trie.prefix_tree(turns.where("false"), prefix_trie.twenty_per_opening(turns.where("false"))).count() == 0


def test_colliding_fingerprints_are_noticed(spark):
    # With base 1 the order of turns does not count, so "a b" and "b a" collide.
    turns = spark.createDataFrame([(c, i, "user", t) for c, x in enumerate(["ab", "ba", "abc"]) for i, t in enumerate(x)], "conv_id bigint, turn bigint, role string, text string")
    recipes = spark.createDataFrame([(c, c, 0) for c in range(3)], "conv_id bigint, base_id bigint, head int")
    tree = prefix_trie.prefix_tree(turns, recipes, iter([(1, 1), prefix_trie.FIRST_BASES]))
    assert {(r.conv_id, r.depth, r.n_convs) for r in tree.collect()} == {(0, 0, 3), (0, 1, 2), (0, 2, 2), (2, 3, 1), (1, 1, 1), (1, 2, 1)}
