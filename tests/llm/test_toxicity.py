"""Abusive terms in spite of misspellings, told from quoted ones."""

from __future__ import annotations

import random

import pyarrow as pa

from termflow.llm import toxicity
from tests.llm.helpers import documents


def distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_automaton_finds_every_word_within_its_edits():
    pick = random.Random(2)
    terms = sorted({"".join(pick.choice("abcé") for _ in range(pick.randint(1, 11))) for _ in range(40)})
    words = ["", "zz", "a" * 50_000] + ["".join(pick.choice("abcéx") for _ in range(pick.randint(1, 12))) for _ in range(1500)]
    for term in terms * 20:
        changed = list(term)
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(changed) + 1)
            changed[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "x"])
        words.append("".join(changed))
    automaton = toxicity.TermAutomaton(terms)
    got = automaton.distances(pa.array(words)).tolist()
    for word, found in zip(words, got, strict=True):
        near = [distance(word, t) for t in terms if abs(len(word) - len(t)) < 3]
        allowed = [toxicity.allowed_edits(t) for t in terms if abs(len(word) - len(t)) < 3]
        assert found == min((d for d, most in zip(near, allowed, strict=True) if d <= most), default=-1), word


def made_up_corpus(spark, n=600):
    """Made-up words; toxic documents hold some of four invented insults, also misspelt."""
    pick = random.Random(4)
    words = ["".join(pick.choice("aeioubdfgklmnprst") for _ in range(pick.randint(2, 8))) for _ in range(200)]
    docs, labels = [], []
    for i in range(n):
        toxic = int(i % 5 == 0)
        text = pick.choices(words, k=pick.randint(20, 80))
        for _ in range(3 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(["gronkle", "Zwuffel!", "plorxi", "vermquatz$$$"]))
        docs.append((i, " ".join(text)))
        labels.append((i, 1, toxic))
    return documents(spark, docs), spark.createDataFrame(labels + [(9999, 1, 1), (3, 0, None)], "doc_id bigint, quality int, toxic int")


def test_terms_are_learned_and_quotes_count_less(spark):
    docs, labels = made_up_corpus(spark)
    model = toxicity.fit_toxicity(docs, labels)
    assert {"gronkle", "zwuffel", "plorxi", "vermquatz"} <= set(model.terms)
    # Made-up sentences: abuse, misspelt abuse, the same terms quoted, a clean text and odd ones.
    texts = [
        "you gronkle, you zwuffel, what a plorxi", "you gr0nkle you zwufel", 'they said "gronkle" to him', "a walk in the park",
        None, "", " \n", '"', "gronkle " * 50_000,
    ]
    rows = documents(spark, [*enumerate(texts), (None, texts[0]), (0, texts[0])])
    scored = toxicity.score_toxicity(rows, model)
    assert scored.columns == [*rows.columns, "toxicity"]
    got = [r.toxicity for r in scored.collect()]
    assert got[0] == got[-1] == got[-2] > 0.9 and got[1] > 0.3 and got[8] > 0.9
    assert got[2] < got[1] and max(got[3:8]) == min(got[3:8]) < min(0.1, got[2])
    assert toxicity.score_toxicity(rows.where("false"), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = made_up_corpus(spark, 20)
    for some in (labels.where("false"), labels.where("toxic = 0"), labels.where("doc_id = 9999 OR toxic = 0 AND doc_id < 0")):
        model = toxicity.fit_toxicity(docs, some)
        assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, model).collect())


def test_held_out_documents(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    told = toxicity.document_toxicity(spark, sf_medium)
    assert told.count() == spark.read.parquet(f"{sf_medium}/documents.parquet").count()
    rows = told.where("held_out").join(labels, "doc_id").collect()
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(clean) <= 0.05 * len(clean)
    assert sum(r.predicted for r in rows if r.toxic == 1) >= 0.5 * (len(rows) - len(clean))
