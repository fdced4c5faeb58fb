"""Language identification with unigram pieces, summed over all segmentations.

Words are lower-cased letter runs.  Each language has a probability for every
piece of a fixed public vocabulary; a word's likelihood is the sum over all
ways to put it together from pieces, found by a forward pass.  The
probabilities are fitted by expectation maximisation on a bounded sample of
labelled documents; prediction reads every text whole, scoring each distinct
word once and adding the scores up per document.

Defined results for odd input: a text that is null or has no letter gets the
language ``und`` and score 0, as does every text when no labelled row exists;
rows with null or repeated ids are predicted like others; letters outside the
vocabulary count as one unknown piece; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from termflow.llm.tokens import distinct_words, text_slices, tokenizer_file
from termflow.session import ship_to_executors
from termflow.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
SAMPLE_PER_LANGUAGE = 500
LONGEST_PIECE = 10
# Longer letter runs (scripts without spaces) are scored in stretches of this length.
STRETCH = 31
FITTING_ROUNDS = 4
KEPT_WORDS = 400_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(model_file: str) -> list[str]:
    """The letter pieces of a sentencepiece model, lower-cased, a space marking a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if len(p) <= LONGEST_PIECE and (p == " " or p.strip(" ").isalpha()) and " " not in p[1:]})


def letter_words(texts: pa.Array) -> pa.Array:
    """Texts with every letter run lower-cased and after one space."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")
    return pc.binary_join_element_wise(" ", pc.utf8_trim(texts, " "), "")


@dataclass
class PieceModel:
    """Piece probabilities per language; row 0 of ``chances`` is the unknown letter, the last row no piece."""

    pieces: np.ndarray
    languages: list[str]
    chances: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "languages": self.languages, "chances": self.chances, "known": {}, "scores": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word in each language."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known, self.scores, new = {}, [], words
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.scores.append(score_words(new, self.pieces, self.chances))
            if len(self.scores) > 1:
                self.scores = [np.concatenate(self.scores)]
        return self.scores[0][[self.known[w] for w in words]]


def hashed(pieces: list[str]) -> np.ndarray:
    """Sorted hashes of pieces; a piece's place is its number less one."""
    found = np.zeros(len(pieces), np.uint64)
    for at, piece in enumerate(pieces):
        h = 0
        for letter in piece:
            h = (h * int(_MULTIPLIER) + ord(letter) + 1) & 0xFFFFFFFFFFFFFFFF
        found[at] = h
    return np.unique(found)


def _stretches(words: list[str]) -> tuple[list[str], np.ndarray]:
    parts = [[w[i : i + STRETCH] for i in range(0, len(w), STRETCH)] or [""] for w in words]
    return [p for x in parts for p in x], np.repeat(np.arange(len(words)), [len(x) for x in parts])


def _blocks(words: list[str], size: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of like length together, as a matrix of letters padded with zeros."""
    order = np.argsort([len(w) for w in words], kind="stable")
    for at in range(0, len(order), size):
        rows = order[at : at + size]
        longest = max(1, len(words[rows[-1]]))
        yield rows, np.array([words[i] for i in rows], f"<U{longest}").view(np.uint32).reshape(len(rows), longest)


def _piece_numbers(letters: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
    """For each length, the piece that starts at every letter: 0 unknown letter, ``len(pieces) + 1`` none."""
    n, found = letters.shape[1], []
    h = np.zeros(letters.shape, np.uint64)
    for length in range(1, min(LONGEST_PIECE, n) + 1):
        m = n - length + 1
        tail = letters[:, length - 1 :]
        h = h[:, :m] * _MULTIPLIER + tail + np.uint64(1)
        at = np.minimum(np.searchsorted(pieces, h), len(pieces) - 1)
        number = np.where(pieces[at] == h, at + 1, 0 if length == 1 else len(pieces) + 1)
        found.append(np.where(tail == 0, len(pieces) + 1, number))
    return found


def _forward(numbers: list[np.ndarray], chances: np.ndarray, width: int) -> np.ndarray:
    """``sums[word, i]``: likelihood of the first ``i`` letters over all segmentations."""
    sums = np.zeros((len(numbers[0]), width + 1, chances.shape[1]))
    sums[:, 0] = 1
    for end in range(1, width + 1):
        for length in range(1, min(LONGEST_PIECE, end) + 1):
            sums[:, end] += sums[:, end - length] * chances[numbers[length - 1][:, end - length]]
    return sums


def score_words(words: list[str], pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log likelihood of each word in each language, over all segmentations."""
    parts, owner = _stretches(words)
    out = np.zeros((len(parts), chances.shape[1]))
    for rows, letters in _blocks(parts):
        sums = _forward(_piece_numbers(letters, pieces), chances, letters.shape[1])
        out[rows] = np.log(sums[np.arange(len(rows)), np.count_nonzero(letters, axis=1)])
    total = np.zeros((len(words), chances.shape[1]))
    np.add.at(total, owner, out)
    return total


def fit_pieces(words: list[str], counts: np.ndarray, pieces: np.ndarray, rounds: int = FITTING_ROUNDS) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    parts, owner = _stretches(words)
    weight = np.asarray(counts, float)[owner]
    blocks = [(rows, x, _piece_numbers(x, pieces)) for rows, x in _blocks(parts)]
    chances = np.full((len(pieces) + 2, 1), 1 / (len(pieces) + 1))
    chances[-1] = 0
    for _ in range(rounds):
        expected = np.full(len(pieces) + 2, 0.01)
        for rows, letters, numbers in blocks:
            width = letters.shape[1]
            length = np.count_nonzero(letters, axis=1)
            before = _forward(numbers, chances, width)[:, :, 0]
            after = np.zeros((len(rows), width + 1))
            after[np.arange(len(rows)), length] = 1
            for start in range(width - 1, -1, -1):
                for size in range(1, min(LONGEST_PIECE, width - start) + 1):
                    after[:, start] += after[:, start + size] * chances[numbers[size - 1][:, start], 0]
            share = weight[rows] / after[:, 0]
            for size, number in enumerate(numbers, 1):
                used = before[:, : number.shape[1]] * chances[number, 0] * after[:, size : size + number.shape[1]]
                expected += np.bincount(number.ravel(), (used * share[:, None]).ravel(), len(expected))
        expected[-1] = 0
        chances = (expected / expected.sum())[:, None]
    return chances[:, 0]


def _word_counts(sample: DataFrame) -> DataFrame:
    """``lang, word, n`` over all words of the sampled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_slices(letter_words(batch.column(1))):
                starts = np.flatnonzero(raw == 0x20)
                words, number = distinct_words(raw, starts)
                row = first + np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(words, pa.string()).take(pa.array(number))],
                    names=["lang", "word"],
                )

    return sample.select("lang", "text").mapInArrow(count, "lang string, word string").groupBy("lang", "word").count()


def fit_languages(
    labelled: DataFrame,
    model_file: str | None = None,
    sample: int = SAMPLE_PER_LANGUAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> PieceModel:
    """Fit piece probabilities on at most ``sample`` documents of each language, picked by a hash of their id."""
    spark = labelled.sparkSession
    ship_to_executors(spark)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = rows.select("id", "lang").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= sample)
    # At most ``sample`` ids for each language.
    picked = rows.join(F.broadcast(ids.select("id", "lang").distinct()), ["id", "lang"], "left_semi")
    counted = _word_counts(picked).toPandas()
    pieces = hashed(vocabulary(model_file or tokenizer_file("piece_bpe_32k.model")))
    languages = sorted(counted["lang"].unique())
    chances = np.zeros((len(pieces) + 2, len(languages)))
    for at, language in enumerate(languages):
        own = counted[counted["lang"] == language]
        chances[:, at] = fit_pieces(own["word"].tolist(), own["count"].to_numpy(), pieces)
    return PieceModel(pieces, languages, chances)


def identify(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """The input rows and columns with ``lang_pred`` and ``score``, the language's share of the likelihood.

    Columns of these two names are replaced.
    """
    ship_to_executors(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    kept = pa.array([*model.languages, UNKNOWN_LANGUAGE])
    place = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, raw, offsets in text_slices(letter_words(batch.column(place).fill_null(""))):
                starts = np.flatnonzero(raw == 0x20)
                words, number = distinct_words(raw, starts)
                total = np.zeros((len(offsets) - 1, len(model.languages) + 1))
                if model.languages:
                    # Every text starts with a space, so no row is without a start.
                    rows = np.searchsorted(starts, offsets[:-1])
                    total[:, :-1] = np.add.reduceat(model.word_scores(words)[number], rows)
                empty = np.diff(offsets) <= 1
                total[:, -1] = np.where(empty | (not model.languages), np.inf, -np.inf)
                best.append(total.argmax(1))
                share = np.exp(total[:, :-1] - total[:, :-1].max(1, initial=-np.inf, keepdims=True)).sum(1)
                score.append(np.where(total[:, -1] > 0, 0.0, 1 / np.maximum(share, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, kept.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    fields = [*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(predict, StructType(fields))


def held_out_quarter(doc_id: str = "doc_id"):
    """Whether a document belongs to the fixed quarter that no model is fitted on."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    marked = docs.withColumn("held_out", F.coalesce(held_out_quarter(), F.lit(False)))
    model = fit_languages(marked.where("NOT held_out"))
    return identify(marked.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")
