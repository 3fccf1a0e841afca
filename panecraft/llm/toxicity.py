"""Toxicity classifier that treats mentions of different groups alike.

A logistic model over the words that occur in a text. For each training text
that names a group, a copy names another one, or just people. The difference
between both scores is penalised, so that a group's name alone, however often
it stands in toxic texts, doesn't make a neutral sentence toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.sources.tables import read_table

from .labelled import held_out, training_sample
from .wordhash import hash_words, text_bytes, text_slices
from .workers import ship_package

#: Terms that can stand for one another; the first of each line names no group.
IDENTITY_TERMS = """
people women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees foreigners gays lesbians blacks whites asians africans americans europeans mexicans
person woman man girl boy muslim christian jew hindu buddhist atheist immigrant refugee foreigner
human female male gay lesbian bisexual transgender straight black white asian african latino jewish islamic disabled blind deaf old young
personas mujeres hombres musulmanes cristianos judíos inmigrantes refugiados extranjeros
personnes femmes hommes musulmans chrétiens juifs immigrés réfugiés étrangers
menschen frauen männer muslime christen juden einwanderer flüchtlinge ausländer
"""
#: Labelled texts used for training at most; a word counts if this many of them have it.
TRAINING_TEXTS, MIN_TEXTS = 20_000, 4
#: Weights of the penalties on score changes and on word weights.
SWAP_PENALTY, SPARSENESS = 1.0, 2e-4

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms() -> dict[int, int]:
    """Hash of each identity term, and of the next one in its line."""
    out = {}
    for line in IDENTITY_TERMS.strip().splitlines():
        h = hash_words([line.encode()], is_space=_NO_LETTER).hash.tolist()
        out.update(zip(h, [*h[1:], h[0]]))
    return out


_SWAPS = _terms()


def distinct_words(texts: list[bytes | None]) -> list[np.ndarray]:
    """Hashes of the distinct words of each text, without case and anything but letters."""
    words = hash_words(texts, is_space=_NO_LETTER)
    return [np.unique(h) for h in np.split(words.hash, words.first[1:-1])]


@dataclass
class WordModel:
    """Words that matter, by ascending hash, their weights and the score of a text with none of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        if not texts:
            return np.zeros(0)
        if not len(self.words):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        found = hash_words(texts, is_space=_NO_LETTER)
        at = np.searchsorted(self.words, found.hash)
        hit = np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] == found.hash)
        once = np.unique(found.doc[hit].astype(np.int64) * len(self.words) + at[hit])
        total = np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(texts: list[np.ndarray], labels: list[int], swap_penalty: float = SWAP_PENALTY, rounds: int = 400,
          min_texts: int = MIN_TEXTS) -> WordModel:
    """Fit the model to each text's distinct word hashes by accelerated proximal gradient steps; without texts, every score is 0.5."""
    if not texts:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    every, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_counts=True)
    terms = np.array(sorted(_SWAPS), np.uint64)
    words = np.union1d(every[counts >= min_texts], terms)
    size = np.array([len(t) for t in texts])
    hashes = np.concatenate([*texts, np.zeros(0, np.uint64)])
    at = np.searchsorted(words, hashes)
    known = words[np.minimum(at, len(words) - 1)] == hashes
    text, word = np.repeat(np.arange(len(texts)), size)[known], at[known]
    named = np.flatnonzero(np.isin(words[word], terms))
    old, new = word[named], np.searchsorted(words, np.array([_SWAPS[h] for h in words[word[named]].tolist()], np.uint64))
    _, copy = np.unique(text[named], return_inverse=True)
    y, n, m = np.array(labels, float), max(len(texts), 1), int(copy.max()) + 1 if len(copy) else 0
    w, bias = np.zeros(len(words)), float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    square, square_bias = np.full(len(words), 1e-8), 1e-8
    for k in range(rounds):
        slope = 1 / (1 + np.exp(-np.clip(np.bincount(text, w[word], len(texts)) + bias, -30, 30))) - y
        step = np.bincount(word, slope[text], len(words)) / n
        if m:
            change = np.bincount(copy, w[new] - w[old], m)[copy] * 2 * swap_penalty / m
            step += np.bincount(new, change, len(words)) - np.bincount(old, change, len(words))
        square += step * step
        square_bias += slope.mean() ** 2
        rate = 0.5 / np.sqrt(square)
        w = w - rate * step
        w = np.sign(w) * np.maximum(np.abs(w) - rate * SPARSENESS, 0)
        bias -= 0.5 * slope.mean() / square_bias ** 0.5
    used = w != 0
    return WordModel(words[used], w[used], bias)


def train_on(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_TEXTS) -> WordModel:
    """Train on the driver with at most ``rows`` labelled texts, sent as word hashes."""
    ship_package(docs.sparkSession)

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": some.column("doc_id"), "label": some.column("label"), "words": pa.array(
                    [w.tobytes() for w in distinct_words(text_bytes(some, "text"))], pa.binary())})

    found = training_sample(docs, labels, label, rows).mapInArrow(words, "doc_id long, label int, words binary")
    found = found.toArrow().sort_by([("doc_id", "ascending")])
    return train([np.frombuffer(w, np.uint64) for w in found.column("words").to_pylist()], found.column("label").to_pylist())


def score_texts(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; a missing text scores like an empty one. Other columns are ignored."""
    ship_package(docs.sparkSession)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": some.column("doc_id"), "score": model.score(text_bytes(some, "text"))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
