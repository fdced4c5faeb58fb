"""Toxicity of texts, from abusive terms found in spite of misspellings and weighed by their context.

A lexicon of abusive terms is learned from labelled documents: words that are
clearly more frequent in toxic than in clean ones.  Levenshtein automata of
all terms, intersected with the lexicon's trie, read each distinct word once
and tell how many edits it is from a term.  Words that only look like a term
but occur in clean documents are left out.  Every term found is scored with
those in a window of words around it; terms inside quotation marks count for
less, so quoting abuse is told from abuse.  A logistic model turns the
sum and the strongest window of a text into its score.

Defined results for odd input: a null, empty or blank text has no terms and
gets the score of a text without any; without labelled documents all scores
are 0; rows with null or repeated ids are scored like others, and labels
without a document are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from termflow.llm.landing import landed
from termflow.llm.language_id import held_out_quarter
from termflow.llm.tokens import text_slices
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

# Labelled documents of each kind that the model is fitted on, about.
SAMPLE_PER_LABEL = 20_000
# How much more frequent a term is in toxic documents than in clean ones, at least.
LEAST_LIFT = 8
# Words on each side of a term that belong to its context.
CONTEXT = 10
QUOTED_SHARE = 0.25
TOXIC_FROM = 0.3
_QUOTE = ' "'


def allowed_edits(term: str) -> int:
    """Edits after which a word still counts as a misspelt ``term``."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """The Levenshtein automata of all terms, run along the trie of the terms.

    A state is the set of trie nodes that the letters read so far may stand
    for, with the edits this takes.  States are made when a word first needs
    them, so the cost follows the words that come near a term.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [-1]
        self.reach: list[int] = [0]
        for term in terms:
            node, most = 0, allowed_edits(term)
            self.reach[0] = max(self.reach[0], most)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(-1)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], most)
            self.ends[node] = most
        self.letters = sorted({letter for term in terms for letter in term})
        self.codes = np.array([ord(letter) for letter in self.letters], np.uint32)
        # State 0 is hopeless and state 1 the start; the last column is for letters of no term.
        self.states: list[dict[int, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.next = np.zeros((0, len(self.letters) + 1), np.int32)
        self.edits = np.zeros(0, np.int8)
        self._number({})
        self._number(self._with_missing_letters({0: 0}))

    def _with_missing_letters(self, state: dict[int, int]) -> dict[int, int]:
        todo = list(state.items())
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.reach[child] and edits + 1 < state.get(child, 99):
                    state[child] = edits + 1
                    todo.append((child, edits + 1))
        return state

    def _number(self, state: dict[int, int]) -> int:
        key = frozenset(state.items())
        if key not in self.numbers:
            number = self.numbers[key] = len(self.states)
            self.states.append(state)
            if number >= len(self.next):
                more = max(1024, len(self.next))
                self.next = np.vstack([self.next, np.full((more, self.next.shape[1]), -1, np.int32)])
                self.edits = np.concatenate([self.edits, np.full(more, -1, np.int8)])
            self.edits[number] = min((e for n, e in state.items() if e <= self.ends[n]), default=-1)
        return self.numbers[key]

    def _step(self, state: int, letter: int) -> int:
        read = self.letters[letter] if letter < len(self.letters) else None
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            if edits < self.reach[node]:
                after[node] = min(edits + 1, after.get(node, 99))
            for name, child in self.children[node].items():
                cost = edits + (name != read)
                if cost <= self.reach[child]:
                    after[child] = min(cost, after.get(child, 99))
        return self._number(self._with_missing_letters(after))

    def distances(self, words: pa.Array) -> np.ndarray:
        """Edits from each word to its nearest term, -1 where that is too far."""
        text = "".join(words.to_pylist())
        flat = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.searchsorted(self.codes, flat)
        flat = np.where(np.append(self.codes, np.uint32(0))[at] == flat, at, len(self.codes))
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        state = np.ones(len(words), np.int32)
        left, place = np.flatnonzero(lengths > 0), 0
        while len(left):
            now, letter = state[left], flat[starts[left] + place]
            after = self.next[now, letter]
            new = after < 0
            if new.any():
                for s, c in np.unique(np.stack([now[new], letter[new]]), axis=1).T.tolist():
                    found = self._step(s, c)
                    self.next[s, c] = found
                after = self.next[now, letter]
            state[left] = after
            place += 1
            left = left[(after > 0) & (lengths[left] > place)]
        return self.edits[state]


def spaced_words(texts: pa.Array) -> pa.Array:
    """Texts as lower-case words, each after one space; quotation marks are words of their own.

    Digits and the marks ``* @ $`` stay inside a word, where they often stand for letters.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), '["“”„«»]', ' " ')
    texts = pc.replace_substring_regex(texts, r'[^\p{L}\p{N}*@$"]+', " ")
    texts = pc.replace_substring_regex(texts, r"[*@$]+( |$)", " ")
    return pc.binary_join_element_wise(" ", pc.utf8_trim(texts, " "), "")


def _slices(column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(distinct words, number of each word, row of each word)`` for runs of rows."""
    for _, raw, offsets in text_slices(spaced_words(column.fill_null(""))):
        starts = np.flatnonzero(raw == 0x20)
        ends = np.append(starts, len(raw)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw)]).dictionary_encode()
        yield coded.dictionary, coded.indices.to_numpy(), np.searchsorted(offsets, starts, "right") - 1, len(offsets) - 1


@dataclass
class ToxicityModel:
    """Terms, look-alikes that are no terms, and the weights of the logistic model."""

    terms: list[str]
    ordinary: list[str]
    weights: np.ndarray
    automaton: TermAutomaton | None = None

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "ordinary": self.ordinary, "weights": self.weights, "automaton": None}

    def word_edits(self, words: pa.Array) -> np.ndarray:
        """As :meth:`TermAutomaton.distances`, without ordinary words, for words after a space."""
        if self.automaton is None:
            self.automaton = TermAutomaton(self.terms)
        words = pc.utf8_slice_codeunits(words, 1)
        found = self.automaton.distances(words)
        near = np.flatnonzero(found > 0)
        if len(near) and self.ordinary:
            plain = pc.is_in(words.take(pa.array(near)), value_set=pa.array(self.ordinary)).to_numpy(zero_copy_only=False)
            found[near[plain]] = -1
        return found

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text the weight of all its terms and that of its strongest window."""
        found = []
        for words, number, row, n_rows in _slices(texts):
            edits = self.word_edits(words)[number]
            hits = np.flatnonzero(edits >= 0)
            strength = 1 / (1 + edits[hits].astype(float))
            strength[_quoted(hits, row, number, words)] *= QUOTED_SHARE
            # Rows are set apart by more than a window, so that none reaches into the next.
            place = hits + row[hits] * (2 * CONTEXT + 1)
            summed = np.concatenate([[0], np.cumsum(strength)])
            around = summed[np.searchsorted(place, place + CONTEXT, "right")] - summed[np.searchsorted(place, place - CONTEXT)]
            out = np.zeros((n_rows, 2))
            np.add.at(out[:, 0], row[hits], strength)
            np.maximum.at(out[:, 1], row[hits], around)
            found.append(out)
        return np.concatenate(found) if found else np.zeros((0, 2))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _likelihood(self.features(texts), self.weights)


def _quoted(hits: np.ndarray, row: np.ndarray, number: np.ndarray, words: pa.Array) -> np.ndarray:
    """Which terms stand between an opening and a closing quotation mark in their context."""
    mark = pc.index(words, _QUOTE).as_py()
    marks = np.flatnonzero(number == mark) if mark >= 0 else np.empty(0, np.int64)
    if not len(marks) or not len(hits):
        return np.zeros(len(hits), bool)
    after = np.searchsorted(marks, hits)
    before = np.maximum(after - 1, 0)
    closing = marks[np.minimum(after, len(marks) - 1)]
    same = (after > 0) & (after < len(marks)) & (row[marks[before]] == row[hits]) & (row[closing] == row[hits])
    first = np.searchsorted(row[marks], row[hits])
    return same & ((before - first) % 2 == 0) & (hits - marks[before] <= CONTEXT) & (closing - hits <= CONTEXT)


def _likelihood(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + np.log1p(features) @ weights[1:], -30, 30)))


def _fit_weights(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty that keeps separable data finite."""
    x = np.column_stack([np.ones(len(features)), np.log1p(features)])
    penalty = np.diag([1e-3, 0.1, 0.1])
    w = np.zeros(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - penalty @ w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return w


def _word_labels(sample: DataFrame) -> DataFrame:
    """``word, toxic, clean``: in how many sampled documents of each label a word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, done = batch.column(1).to_numpy(zero_copy_only=False), 0
            for words, number, row, n_rows in _slices(batch.column(0)):
                pairs = np.unique(row.astype(np.int64) * len(words) + number)
                toxic = label[done + pairs // len(words)] == 1
                both = [np.bincount(pairs[kind] % len(words), minlength=len(words)) for kind in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays([pc.utf8_slice_codeunits(words, 1), *map(pa.array, both)], names=["word", "toxic", "clean"])
                done += n_rows

    counted = sample.select("text", "toxic").mapInArrow(count, "word string, toxic bigint, clean bigint")
    return counted.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _abusive(words: DataFrame, n_toxic: int, n_clean: int, tried: int) -> DataFrame:
    """Words whose excess in toxic documents is beyond chance, given how many were tried."""
    share, both = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    surprise = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    )
    lift = F.col("toxic") / n_toxic > LEAST_LIFT * F.col("clean") / n_clean
    return words.where((F.col("toxic") > 0) & lift & (surprise > 2 * log(tried)))


def _in_many_contexts(sample: DataFrame, terms: list[str], least: float) -> list[str]:
    """Terms that stand between many different pairs of words, not only in copies of a few texts.

    Copies that differ in single words change one side of a term and keep the other, so each word after a
    term counts with its commonest partner before it, and only different partners count.
    """
    wanted = pa.array(terms, pa.string())

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, number, row, _ in _slices(batch.column(0)):
                is_term = pc.is_in(pc.utf8_slice_codeunits(words, 1), value_set=wanted).to_numpy(zero_copy_only=False)
                at = np.flatnonzero(is_term[number])
                # Past the borders of a text stands its first or last word.
                sides = [np.clip(at + step, np.searchsorted(row, row[at]), np.searchsorted(row, row[at], "right") - 1) for step in (0, -1, 1)]
                yield pa.RecordBatch.from_arrays([words.take(pa.array(number[x])) for x in sides], names=["term", "before", "after"])

    found = sample.where("toxic = 1").select("text").mapInArrow(contexts, "term string, before string, after string")
    sides = found.groupBy("term", "after", "before").count()
    partners = sides.groupBy("term", "after").agg(F.max(F.struct("count", "before"))["before"].alias("before"))
    counted = partners.groupBy("term").agg(F.count_distinct("before").alias("contexts")).where(F.col("contexts") > least)
    return sorted(r.term[1:] for r in counted.collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learn terms and weights from about ``sample`` documents of each label, picked by a hash of their id.

    ``labels`` has a row per labelled document, with the column ``toxic`` 0 or 1.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    labels = labels.where(f"toxic IN (0, 1) AND `{id_col}` IS NOT NULL").select(F.col(id_col).alias("id"), "toxic").distinct()
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel([], [], np.array([30.0 if sizes.get(1) else -30.0, 0.0, 0.0]))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, sample / sizes[1]).otherwise(sample / sizes[0])
    # About twice ``sample`` ids at most.
    picked = F.broadcast(labels.where(draw < share))
    texts = landed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select("text", "toxic"), "labelled")
    drawn = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not drawn.get(1) or not drawn.get(0):
        return ToxicityModel([], [], np.array([-30.0, 0.0, 0.0]))
    words = landed(_word_labels(texts), "word-labels")
    tried = max(2, words.count())
    frequent = sorted(r.word for r in _abusive(words, drawn[1], drawn[0], tried).select("word").collect())
    # As many contexts as documents would be needed to rule out chance.
    terms = _in_many_contexts(texts, frequent, log(tried) / log(1 + drawn[0] / drawn[1]))
    model = ToxicityModel(terms, [], np.zeros(3))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaced = pc.binary_join_element_wise("", batch.column(0), " ")
            yield batch.filter(pa.array(model.word_edits(spaced) > 0))

    # Only words of clean documents that come near a term.
    alike = words.where("clean > 0").select("word").mapInArrow(near, "word string")
    model.ordinary = sorted(r.word for r in alike.collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, window = model.features(batch.column(0)).T
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(total), pa.array(window)], names=["toxic", "total", "strongest"])

    rows = texts.mapInArrow(measure, "toxic int, total double, strongest double").groupBy("toxic", "total", "strongest").count().toPandas()
    toxic = rows["toxic"].to_numpy()
    # The sample holds more toxic documents than the labels do.
    weight = rows["count"].to_numpy() * np.where(toxic == 1, sizes[1] / drawn[1], sizes[0] / drawn[0])
    model.weights = _fit_weights(rows[["total", "strongest"]].to_numpy(), toxic, weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The input rows and columns with ``toxicity``, from 0 to 1; a column of this name is replaced."""
    ship_to_executors(docs.sparkSession)
    docs = docs.drop("toxicity")
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.scores(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out_quarter())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out_quarter(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
