"""Quality classifier: a convolutional network over bytes, in numpy.

A text is read in overlapping chunks that cover all of it. In each chunk every
filter keeps its strongest response (max-pooling). A text's mean and strongest
pooled responses are combined into one probability. A filter is a table of
weights for each byte value at each of its places, so a response is a sum of
table rows, and a training step changes only the rows under the maxima.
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
from .wordhash import text_bytes, text_slices
from .workers import ship_package

WIDTH, FILTERS, STRIDE = 8, 16, 2
CHUNK, OVERLAP = 512, 32
#: Labelled texts used for training at most, each one whole.
TRAINING_TEXTS = 3000
EPOCHS = 8
#: Texts that score below this are rejected.
THRESHOLD = 0.3


def chunks_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover each text, zero-padded, and the text each belongs to; one at least."""
    step = CHUNK - OVERLAP
    counts = [max(1, -(-(len(t or b"") - OVERLAP) // step)) for t in texts]
    padded = b"".join((t or b"").replace(b"\0", b" ").ljust(n * step + OVERLAP, b"\0") for t, n in zip(texts, counts))
    starts = np.concatenate([np.arange(n) * step + at for n, at in zip(
        counts, np.cumsum([0] + [n * step + OVERLAP for n in counts[:-1]]))])
    return np.frombuffer(padded, np.uint8)[starts[:, None] + np.arange(CHUNK)], np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteCnn:
    """``tables``: weight of each byte value at each place for each filter; ``out``: of mean and strongest responses."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    @classmethod
    def new(cls, seed: int = 1) -> ByteCnn:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   r.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and its place."""
        best, place = [], []
        for at in range(0, len(chunks), 32):
            some = chunks[at:at + 32]
            last = CHUNK - WIDTH + 1
            sums = self.tables[0][some[:, 0:last:STRIDE]]
            for k in range(1, WIDTH):
                sums += self.tables[k][some[:, k:last + k:STRIDE]]
            where = sums.argmax(1)
            place.append(where * STRIDE)
            best.append(np.take_along_axis(sums, where[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best) + self.bias, 0), np.concatenate(place)

    def combine(self, pooled: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each text and the features it comes from."""
        starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        size = np.diff(np.append(starts, len(text)))[:, None]
        features = np.concatenate((np.add.reduceat(pooled, starts) / size, np.maximum.reduceat(pooled, starts)), 1)
        return 1 / (1 + np.exp(-np.clip(features @ self.out + self.out_bias, -30, 30))), features

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each whole text is of label 1."""
        if not texts:
            return np.zeros(0)
        chunks, text = chunks_of(texts)
        return self.combine(self.pooled(chunks)[0], text)[0]


def train(texts: list[bytes | None], labels: list[int], epochs: int = EPOCHS, seed: int = 1) -> ByteCnn:
    """Fit the network by stochastic gradient descent with per-weight step sizes; without texts, every score is 0.5."""
    net, r = ByteCnn.new(seed), np.random.default_rng(seed)
    if not texts:
        net.out[:] = 0
        return net
    chunks, text = chunks_of(texts)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = [np.arange(a, b) for a, b in zip(first, first[1:])]
    y = np.array(labels, np.float32)
    square = [np.full_like(net.tables, 1e-6), np.full_like(net.bias, 1e-6), np.full_like(net.out, 1e-6), 1e-6]
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs) + 0.005
        order = r.permutation(len(texts))
        for at in range(0, len(order), 32):
            some = order[at:at + 32]
            use = np.concatenate([rows[i] for i in some])
            owner = np.repeat(np.arange(len(some)), [len(rows[i]) for i in some])
            pooled, place = net.pooled(chunks[use])
            p, features = net.combine(pooled, owner)
            slope = ((p - y[some]) / len(some)).astype(np.float32)
            mean, most = slope[:, None] * net.out[:FILTERS], slope[:, None] * net.out[FILTERS:]
            size = np.bincount(owner)[:, None]
            down = (mean / size)[owner] + np.where(pooled == features[owner, FILTERS:], most[owner], 0)
            down = np.where(pooled > 0, down, 0).astype(np.float32)
            tables = np.zeros_like(net.tables)
            for k in range(WIDTH):
                seen = np.take_along_axis(chunks[use], place + k, 1)
                np.add.at(tables[k], (seen, np.arange(FILTERS)), down)
            steps = [tables + 1e-5 * net.tables, down.sum(0), features.T @ slope + 1e-4 * net.out, float(slope.sum())]
            for k, s in enumerate(steps):
                square[k] = 0.99 * square[k] + 0.01 * s * s
            net.tables -= rate * 0.3 * steps[0] / (np.sqrt(square[0]) + 1e-4)
            net.bias -= rate * 0.3 * steps[1] / (np.sqrt(square[1]) + 1e-4)
            net.out -= rate * 0.3 * steps[2] / (np.sqrt(square[2]) + 1e-4)
            net.out_bias -= rate * 0.3 * steps[3] / (square[3] ** 0.5 + 1e-4)
    return net


def train_on(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_TEXTS) -> ByteCnn:
    """Train on the driver with at most ``rows`` labelled texts; labels set aside are never read."""
    found = training_sample(docs, labels, label, rows).withColumn("text", F.col("text").cast("binary"))
    found = found.toArrow().sort_by([("doc_id", "ascending")])
    return train(found.column("text").to_pylist(), found.column("label").to_pylist())


def score_texts(docs: DataFrame, net: ByteCnn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; a missing text scores like an empty one. Other columns are ignored."""
    ship_package(docs.sparkSession)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": some.column("doc_id"), "score": net.score(text_bytes(some, "text")).astype(float)})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a network trained on the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    net = train_on(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, net).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text doesn't score below ``THRESHOLD``, all columns as they are."""
    net, place = train_on(docs, labels), docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, place):
                yield some.filter(pa.array(net.score(text_bytes(some, place)) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
