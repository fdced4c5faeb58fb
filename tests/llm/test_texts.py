"""Language, pseudonyms and benchmark passages."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from termflow.llm import decontamination, language_id, pseudonyms
from tests.llm.helpers import documents, odd_texts


def test_held_out_documents_get_their_language(spark, sf_medium):
    told = language_id.document_languages(spark, sf_medium).where("held_out")
    labelled = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = told.join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_texts_without_letters_or_labels(spark):
    docs = documents(spark, [(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, None), (4, "12 !"), (None, "the mouse")])
    model = language_id.fit_languages(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert got == [(1, "fr"), (2, "en"), (3, "und"), (4, "und"), (None, "en")]
    nothing = language_id.fit_languages(docs.where("lang = 'xx'"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_unlabelled_texts_with_letters_stay(spark):
    docs = documents(spark, [(1, "the cat and the mouse"), (2, "12 !"), (3, None), (4, "été")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_language_stage_keeps_the_callers_columns(spark):
    docs = documents(spark, [(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, "12 !")])
    docs = docs.withColumn("score", F.lit("mine")).withColumn("lang_pred", F.lit(7))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id, r.score, r.lang_pred) for r in kept.collect()) == [(1, "mine", 7), (2, "mine", 7)]


def test_every_segmentation_counts():
    pieces = language_id.hashed([" ", "a", "b", "ab"])
    chances = language_id.np.full((6, 1), 0.1)
    chances[-1] = 0
    # " ab" is " "+"a"+"b" or " "+"ab".
    got = language_id.score_words([" ab"], pieces, chances)[0, 0]
    assert abs(got - language_id.np.log(0.1**3 + 0.1**2)) < 1e-12


def test_long_words_do_not_hold_up_pseudonyms(spark):
    # Made up: a word of a million letters before and inside an address, and addresses that touch.
    word = "q" * 1_000_000
    rows = [(1, f"12 {word} ann@mail.example.com@{word}"), (2, "2004-02-29x@y.example 2004-02-29@a.example.b@c.example.d")]
    began = time.monotonic()
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, rows), "key").orderBy("doc_id").collect()]
    assert time.monotonic() - began < 60
    assert got[0].startswith(f"12 {word} ") and got[0].endswith(f"@{word}") and "ann@" not in got[0]
    assert got[1] != rows[1][1] and len(got[1]) == len(rows[1][1])


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal values: a valid and an invalid card, phone, mail, address and dates.
    card, wrong = "4111 1111 1111 1111", "4111111111111112"
    values = [card, "+1 (017) 555-7713", "ann.55@mail4.example.com", "144.137.247.239", "2004-02-29", "123-45-6789"]
    rows = [(1, f"a {' b '.join(values)}!!"), (2, f"{wrong} 2005-02-30 999.1.1.1 x{card}"), (3, " ".join(values)), (4, None), (5, "")]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    first, third = ([x.value for x in got[i].pseudonyms] for i in (1, 3))
    assert first == third and len(set(first)) == len(values)
    assert got[1].text == f"a {' b '.join(first)}!!" and not any(v in got[1].text for v in values)
    for old, new in zip(values, first, strict=True):
        assert [c for c in old if not c.isalnum()] == [c for c in new if not c.isalnum()]
    assert [got[i].text for i in (2, 4, 5)] == [rows[1][1], None, ""]
    assert [x.value for r in pseudonyms.pseudonymise(docs, "other").where("doc_id = 1").collect() for x in r.pseudonyms] != first


def test_address_of_single_digits_is_replaced(spark):
    # A made-up text without two digits in a row.
    [row] = pseudonyms.pseudonymise(documents(spark, [(1, "ask 8.8.8.8 first")]), "key").collect()
    assert "8.8.8.8" not in row.text and [x.kind for x in row.pseudonyms] == ["address"]


def test_permutation_is_one_to_one(spark):
    other = spark.range(700).select(pseudonyms.permuted(F.col("id"), (7, 100), "key", "kind").alias("v"))
    assert sorted(r.v for r in other.collect()) == list(range(700))


def test_passages_are_found_with_edits(spark):
    pick = random.Random(2)
    items = [(i, " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(30))) for i in range(20)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "short one")], "item_id int, text string")

    def edited(text: str, rate: float) -> str:
        return "".join(pick.choice("klm") if pick.random() < rate else c for c in text)

    rows = odd_texts()
    planted = [(1000 + i, f"before {edited(t, 0.04).upper()}!! after") for i, t in items]
    got = decontamination.find_passages(documents(spark, rows + planted), benchmark).collect()
    found = {(r.id, r.item_id) for r in got}
    assert found <= {(1000 + i, i) for i, _ in items} and len(found) >= 18
    assert decontamination.find_passages(documents(spark, rows), benchmark.where("false")).count() == 0


def test_every_similar_passage_is_found(spark):
    # Made-up items and copies with exactly the stated share of characters changed, added or left out.
    pick = random.Random(4)
    syllables = ["the", "tion", "ing", "an", "er", "of", "re", "con", "ed", "to"]

    def prose(size: int) -> str:
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(size))[:size].strip()

    def edited(text: str, percent: int) -> str:
        letters = list(text)
        for i in pick.sample([i for i, c in enumerate(text) if c != " "], len(text) * percent // 100):
            letters[i] = pick.choice(["x", "z", "x" + text[i], ""])
        return "".join(letters)

    items = [(i, prose(size)) for i, size in enumerate([30, 48, 63, 80, 93, 150, 300, 1500] * 3)]
    rows, planted = [], set()
    for percent in (0, 10, 15, 20):
        for i, text in items:
            planted.add((len(rows), i))
            rows.append((len(rows), f"{prose(pick.randint(1, 400))} {edited(text, percent)} {prose(200)}"))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_passages(documents(spark, rows), benchmark).collect()
    assert planted <= {(r.id, r.item_id) for r in got}
    assert all(r.similarity >= 0.8 for r in got)


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "What is rust?"), (2, "what is rust"), (3, "Yes"), (4, "?!"), (5, "x" * 23)]
    rows = [(1, "Ask: what is RUST"), (2, "what is rusty, yesterday"), (3, "yes"), (4, "what is"), (5, "rust yes."), (6, None), (7, "x" * 24)]
    got = decontamination.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.id, r.item_id, r.edits) for r in got) == [(1, 1, 0), (1, 2, 0), (3, 3, 0), (5, 3, 0)]


def test_edit_distance_is_exact():
    pick = random.Random(1)
    for _ in range(200):
        a, b = (bytes(pick.choices(b"abc", k=pick.randint(1, 70))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edit_distance_within(a, b) == min(row)
