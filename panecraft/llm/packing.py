"""Pack documents into fixed-length training sequences, related documents side by side.

Each task takes its documents in shards of a bounded number of ids. A shard has
a BM25 index over its documents' ids. A window is seeded by a document; the
seed's best unused neighbours then fill it, and a document that doesn't fit is
cut and seeds the next window. So no id is dropped or repeated, and only a
shard's last sequence can have padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.sources.tables import read_table

from .tokens import encoder
from .wordhash import text_slices
from .workers import ship_package

#: Ids in a shard; a larger shard finds closer neighbours and needs more memory.
SHARD_IDS = 4 << 20
#: A seed is looked up by this many of its most telling terms.
QUERY_TERMS = 16
#: Pieces sent back to Spark at once, which holds them several times over on both sides.
SENT_PIECES = 512
K1, B = 1.2, 0.75


class Bm25Index:
    """Inverted index over a shard's documents, whose terms are vocabulary ids."""

    def __init__(self, documents: list[np.ndarray]):
        self.n = len(documents)
        terms, counts = [], []
        for ids in documents:
            ids = np.sort(ids.astype(np.uint16) if len(ids) and ids.max() < 1 << 16 else ids, kind="stable")
            starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(ids)), bool), ids[1:] != ids[:-1])))
            terms.append(ids[starts].astype(np.uint32))
            counts.append(np.diff(np.append(starts, len(ids))))
        size = np.array([len(x) for x in documents], np.float32)
        doc = np.repeat(np.arange(self.n, dtype=np.int32), [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(np.float32)
        self.first = np.concatenate(([0], np.cumsum([len(t) for t in terms])))
        df = np.bincount(term)
        idf = np.log1p((self.n - df + 0.5) / (df + 0.5)).astype(np.float32)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[doc] / max(size.mean(), 1)))
        self.term, self.weight = term, np.where(df[term] > 1, weight, 0)
        order = np.argsort(term.astype(np.uint16) if len(df) <= 1 << 16 else term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.posting = np.concatenate(([0], np.cumsum(df)))

    def neighbours(self, seed: int, used: np.ndarray, most: int = 32) -> list[int]:
        """Unused documents that share the seed's most telling terms, best first; ties by position."""
        own = slice(self.first[seed], self.first[seed + 1])
        terms, weight = self.term[own], self.weight[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.posting[t], self.posting[t + 1]) for t in terms.tolist()]
        if not spans:
            return []
        score = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                            np.concatenate([self.weights[s] for s in spans]), self.n)
        score[used] = 0
        found = np.flatnonzero(score)
        if len(found) > most:
            found = found[np.argpartition(-score[found], most)[:most]]
        return found[np.lexsort((found, -score[found]))].tolist()


def pack_shard(documents: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place every id of every document: (document, start in it, length, sequence, offset there)."""
    index = Bm25Index(documents)
    used = np.zeros(len(documents), bool)
    sequence = offset = upto = 0
    seed, near = None, []
    for _ in documents:
        doc = None
        if seed is not None:
            doc = next((d for d in near if not used[d]), None)
            if doc is None:
                near = index.neighbours(seed, used)
                doc = near[0] if near else None
        if doc is None:
            while used[upto]:
                upto += 1
            doc = upto
        if offset == 0:
            seed, near = doc, []
        used[doc] = True
        at, size = 0, len(documents[doc])
        while at < size:
            length = min(size - at, window - offset)
            yield doc, at, length, sequence, offset
            at, offset = at + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                seed, near = doc, []


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and pack all ids into sequences of ``window``.

    Returns a row for each piece of a document: ``doc_id``, ``start`` and
    ``length`` in the document, ``doc_tokens`` (its ids with the end id),
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. A missing or empty text is the end id alone;
    repeated rows are packed as often as they occur; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([end_id], np.uint32)
        sequences = TaskContext.get().partitionId() << 36
        keys: list[int | None] = []
        held: list[np.ndarray] = []

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            columns = [np.array(x) for x in zip(*pack_shard(held, window))]
            doc, start, length, sequence, offset = columns
            for at in range(0, len(doc), SENT_PIECES):
                to = slice(at, at + SENT_PIECES)
                yield pa.record_batch({
                    "doc_id": pa.array([keys[d] for d in doc[to].tolist()], pa.int64()),
                    "start": start[to], "length": length[to],
                    "doc_tokens": np.array([len(held[d]) for d in doc[to].tolist()]),
                    "sequence_id": sequences + sequence[to], "offset": offset[to],
                    "ids": pa.array([held[d][a:a + n].tobytes() for d, a, n in zip(
                        doc[to].tolist(), start[to].tolist(), length[to].tolist())], pa.binary())})
            sequences += int(sequence[-1]) + 1

        size = 0
        for batch in batches:
            for some in text_slices(batch, "text"):
                keys += some.column("id").to_pylist()
                # One array for all documents of the slice: thousands of small ones would leave gaps in memory.
                ids = encode.encode(some.column("text").to_pylist())
                ends = np.cumsum([len(x) + 1 for x in ids])
                held += np.split(np.concatenate([x for own in ids for x in (own, end)]), ends[:-1])
                size += int(ends[-1])
                if size >= SHARD_IDS:
                    yield from shard()
                    keys, held, size = [], [], 0
        if held:
            yield from shard()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids; a row for each piece, with the CRC-32 of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
