"""Remove passages that an earlier document already holds, word for word.

A window is 13 consecutive words. A document loses every word that lies in a window
which also starts in a document with a smaller id.

1. Documents are written once to the shared folder, in blocks of a few megabytes.
2. Each window has a minimiser: the three-word run in it with the smallest hash.
   Consecutive windows with the same minimiser overlap in all but one word each, so
   they travel to the minimiser's bucket as one packed string. A block sends each
   distinct string once, with the smallest id that it has there.
3. A bucket's windows are sorted, and each string learns which of its windows have a
   smaller id elsewhere.
4. Each block collects these answers, marks the covered words and returns the rest.

A minimiser that fills more than an average bucket, such as one at the edge of a passage
that a third of all documents share, is not sent as one: its windows are dealt singly by
their own hashes, and a block sends equal ones once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .storage import new_file, open_store
from .wordhash import hash_words, mix, text_bytes, text_slices
from .workers import ship_package

WINDOW, MINIMISER = 13, 3
#: Text bytes in a block, and packed strings in an average bucket; both bound a task's memory.
BLOCK_BYTES, BUCKET_STRINGS = 8 << 20, 1 << 17
#: A block reports minimisers that it has at least so often, to find those too frequent for one bucket.
REPORTED = 4
#: Strings copied at once.
STEP = 1 << 15
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Block:
    """Words of some documents: each is followed by one space in ``data``."""

    ids: np.ndarray
    per_doc: np.ndarray
    data: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.per_doc)

    @property
    def starts(self) -> np.ndarray:
        """Where each word starts in ``data``, and the end of the last one."""
        return np.concatenate(([0], np.flatnonzero(self.data == 0x20) + 1))

    def save(self, folder: str) -> str:
        store, path, uri = new_file(folder, ".arrow")
        table = pa.table({"ids": [self.ids.tobytes()], "per_doc": [self.per_doc.astype(np.int64).tobytes()],
                          "data": pa.array([self.data.tobytes()], pa.large_binary())})
        with store.open_output_stream(path) as out, pa.ipc.new_stream(
                out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        return uri

    @classmethod
    def load(cls, uri: str) -> Block:
        store, path = open_store(uri)
        with store.open_input_stream(path) as data:
            row = pa.ipc.open_stream(data).read_all()
        ids, per_doc, words = (np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in enumerate((np.int64, np.int64, np.uint8)))
        return cls(ids, per_doc, words)


def _words_only(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words, each followed by one space, and their number in each text."""
    words = hash_words(texts, lower=False)
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start], edges[words.end + 1] = 1, -1
    # Where one word's space is followed by the next word, both edges fall on one place.
    edges[np.intersect1d(words.start, words.end + 1)] = 0
    data = words.data.copy()
    data[words.end] = 0x20
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0], words.per_doc


def packed_runs(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first and last window of each, and the minimiser's hash."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    small = hashes[:len(hashes) - MINIMISER + 1].copy()
    for k in range(1, MINIMISER):
        small = small * _FACTOR + hashes[k:len(small) + k]
    small = mix(small)
    least, at = small[:n].copy(), np.arange(n)
    for k in range(1, WINDOW - MINIMISER + 1):
        better = np.flatnonzero(small[k:n + k] < least)
        least[better], at[better] = small[better + k], better + k
    window = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    at = at[window]
    new = np.ones(len(window) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)
    return window[new[:-1]], window[new[1:]], least[window[new[:-1]]]


class Strings:
    """A block's packed strings: windows ``first`` to ``last`` each, numbered by content in ``code``."""

    def __init__(self, block: Block, busy: np.ndarray):
        hashes = hash_words([block.data.tobytes()], lower=False).hash
        first, last, key = packed_runs(hashes, block.doc)
        alone = np.isin(key, busy)
        n = (last - first + 1)[alone]
        single = np.repeat(first[alone] - np.cumsum(n) + n, n) + np.arange(n.sum())
        own = np.zeros(len(single), np.uint64)
        for k in range(WINDOW):
            own = own * _FACTOR + hashes[single + k]
        self.first, self.last = np.concatenate((first[~alone], single)), np.concatenate((last[~alone], single))
        key = np.concatenate((key[~alone], mix(own)))
        self.doc_id = block.ids[block.doc[self.first]]
        coded = self._texts(block).dictionary_encode()
        chunks = coded.chunks
        self.texts = chunks[-1].dictionary if chunks else pa.array([], pa.large_binary())
        self.code = np.concatenate([c.indices.to_numpy() for c in chunks] or [np.zeros(0, np.int32)])
        self.least_id = np.full(len(self.texts), _NO_ID)
        np.minimum.at(self.least_id, self.code, self.doc_id)
        self.key, self.windows = np.zeros(len(self.texts), np.uint64), np.zeros(len(self.texts), np.uint8)
        self.key[self.code], self.windows[self.code] = key, self.last - self.first + 1

    def _texts(self, block: Block) -> pa.ChunkedArray:
        starts, parts = block.starts, []
        for i in range(0, len(self.first), STEP):
            begin, end = starts[self.first[i:i + STEP]], starts[self.last[i:i + STEP] + WINDOW]
            ends = np.cumsum(end - begin)
            data = block.data[np.repeat(end - ends, end - begin) + np.arange(ends[-1])]
            parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(data)]))
        return pa.chunked_array(parts, pa.large_binary()).unify_dictionaries()


def _write_blocks(folder: str, block_bytes: int):
    def write(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, per_doc, data = (np.concatenate(parts) for parts in zip(*held))
        held.clear()
        block = Block(ids, per_doc, data)
        key = packed_runs(hash_words([data.tobytes()], lower=False).hash, block.doc)[2]
        keys, n = np.unique(key, return_counts=True)
        often = n >= REPORTED
        return pa.record_batch([pa.array([block.save(folder)]), pa.array([len(key)], pa.int64()),
                                pa.array([keys[often].view(np.int64)], pa.list_(pa.int64())),
                                pa.array([n[often]], pa.list_(pa.int64()))], names=["block", "strings", "keys", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for some in text_slices(batch, "text"):
                data, per_doc = _words_only(text_bytes(some, "text"))
                held.append((some.column("id").fill_null(_NO_ID).to_numpy(), per_doc, data))
                if sum(len(h[2]) for h in held) >= block_bytes:
                    yield write(held)
        if held:
            yield write(held)
    return run


def _post(buckets: int, busy: np.ndarray):
    """Send each block's distinct strings to their buckets, one compressed row for each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("block").to_pylist():
                strings = Strings(Block.load(uri), busy)
                bucket = (strings.key % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable").astype(np.int32)
                texts = strings.texts.take(pa.array(order))
                at = np.frombuffer(texts.buffers()[1], np.int64)[:len(order) + 1] if len(order) else np.zeros(1, np.int64)
                data = memoryview(texts.buffers()[2]) if len(order) else b""
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket[order])) + 1, [len(order)]))
                packer, rows = zstandard.ZstdCompressor(), []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if b > a:
                        some = order[a:b]
                        rows.append((bucket[order[a]], b - a, packer.compress(b"".join((
                            some.tobytes(), strings.least_id[some].tobytes(), strings.windows[some].tobytes(), data[at[a]:at[b]])))))
                where, n, packed = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch([pa.array(where, pa.int32()), pa.array([uri] * len(rows), pa.string()),
                                       pa.array(n, pa.int32()), pa.array(packed, pa.binary())],
                                      names=["bucket", "block", "n", "packed"])
    return run


def earlier_windows(words: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows, starting at word ``at``, equal one with a smaller id; ``words`` are numbered by content."""
    h = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        h = mix(h * _FACTOR + words[at + k].astype(np.uint64))

    def equal_neighbours(order: np.ndarray) -> np.ndarray:
        same = h[order[1:]] == h[order[:-1]]
        pairs = np.flatnonzero(same)
        for k in range(WINDOW):
            same[pairs] &= words[at[order[pairs + 1]] + k] == words[at[order[pairs]] + k]
        return same

    order = np.argsort(h)
    same = equal_neighbours(order)
    if np.count_nonzero(same) < np.count_nonzero(h[order[1:]] == h[order[:-1]]):
        # Two different windows share a hash: sort by the words themselves.
        order = np.lexsort([words[at + k] for k in range(WINDOW)])
        same = equal_neighbours(order)
    begins = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.minimum.reduceat(ids[order], begins)
    earlier = np.zeros(len(at), bool)
    earlier[order] = np.repeat(least, np.diff(np.append(begins, len(at)))) < ids[order]
    return earlier


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """For each block, the strings with windows that have a smaller id elsewhere, and a bit for each such window."""
    code, ids, windows, texts = [], [], [], []
    for n, packed in zip(rows.column("n").to_pylist(), rows.column("packed").to_pylist()):
        data = np.frombuffer(zstandard.decompress(packed), np.uint8)
        code.append(data[:4 * n].view(np.int32))
        ids.append(np.frombuffer(data[4 * n:12 * n].tobytes(), np.int64))
        windows.append(data[12 * n:13 * n].astype(np.int64))
        texts.append(data[13 * n:])
    text, each = np.concatenate(texts), np.concatenate(windows)
    ends = np.concatenate(([0], np.flatnonzero(text == 0x20) + 1))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends), pa.py_buffer(text)]).dictionary_encode().indices.to_numpy()
    string = np.repeat(np.arange(len(each)), each)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(each) - each, each)
    first = np.cumsum(each + WINDOW - 1) - (each + WINDOW - 1)
    earlier = earlier_windows(words, first[string] + offset, np.concatenate(ids)[string])
    bits = np.bincount(string[earlier], 2.0 ** offset[earlier], len(each)).astype(np.uint16)
    found, at = [], 0
    for codes in code:
        some = bits[at:at + len(codes)]
        found.append(codes[some > 0].tobytes() + some[some > 0].tobytes())
        at += len(codes)
    return pa.table({"block": rows.column("block"), "found": pa.array(found, pa.binary())}).filter(
        pa.array([len(f) > 0 for f in found], pa.bool_()))


def _remove(busy: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, answers in zip(batch.column("block").to_pylist(), batch.column("found").to_pylist()):
                block = Block.load(uri)
                strings = Strings(block, busy)
                bits = np.zeros(len(strings.texts), np.uint16)
                for answer in answers or ():
                    n = len(answer) // 6
                    bits[np.frombuffer(answer, np.int32, n)] = np.frombuffer(answer, np.uint16, n, 4 * n)
                # A string that the block has under a smaller id goes as a whole.
                bits = np.where(strings.doc_id > strings.least_id[strings.code], 0xFFFF, bits[strings.code])
                edges = np.zeros(block.per_doc.sum() + 1, np.int64)
                for k in range(WINDOW - MINIMISER + 1):
                    at = (strings.first + k)[(bits >> k & 1 > 0) & (strings.first + k <= strings.last)]
                    edges += np.bincount(at, minlength=len(edges)) - np.bincount(at + WINDOW, minlength=len(edges))
                keep = np.cumsum(edges[:-1]) == 0
                yield from _kept_texts(block, keep)
    return run


def _kept_texts(block: Block, keep: np.ndarray) -> Iterator[pa.RecordBatch]:
    starts, first = block.starts, np.concatenate(([0], np.cumsum(block.per_doc)))
    data = block.data[np.repeat(keep, np.diff(starts))]
    kept = np.concatenate(([0], np.cumsum(keep)))[first]
    ends = np.concatenate(([0], np.cumsum(np.diff(starts)[keep])))[kept]
    for i in range(0, len(block.ids), 1000):
        upto = min(i + 1000, len(block.ids))
        texts = [data[a:max(a, b - 1)].tobytes().decode("utf-8", "replace") for a, b in zip(ends[i:upto], ends[i + 1:upto + 1])]
        yield pa.record_batch([
            pa.array(block.ids[i:upto], mask=block.ids[i:upto] == _NO_ID), pa.array(block.per_doc[i:upto], pa.int64()),
            pa.array(block.per_doc[i:upto] - np.diff(kept[i:upto + 1]), pa.int64()), pa.array(texts, pa.string())],
            names=["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                             bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """Every document without the passages that one with a smaller id holds.

    Returns a row for each input row: ``id``, ``n_words``, ``n_removed`` and ``text``, the
    kept words joined by one space. Windows are judged on the input, not on what is left.

    A missing text has no words; texts of fewer than 13 words stay whole. Rows with equal
    ids don't remove each other's words. Rows without an id come after all others. Other
    columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "passages")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.schema(df.schema).parquet(join_path(folder, name))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = kept(rows.mapInArrow(_write_blocks(join_path(folder, "words"), block_bytes),
                                  "block string, strings long, keys array<long>, n array<long>"), "blocks")
    n_blocks, strings = blocks.agg(F.count("*"), F.coalesce(F.sum("strings"), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), strings // bucket_strings + 1)
    # At most one minimiser for each bucket can have more strings than an average bucket.
    often = blocks.select(F.explode(F.arrays_zip("keys", "n")).alias("k")).groupBy("k.keys").agg(F.sum("k.n").alias("n"))
    busy = np.array([r[0] for r in often.where(F.col("n") > strings / buckets).select("keys").collect()], np.int64).view(np.uint64)
    tasks = min(max(n_blocks, 1), 100_000)
    blocks = blocks.select("block").repartition(tasks, "block")
    found = kept(blocks.mapInArrow(_post(buckets, busy), "bucket int, block string, n int, packed binary")
                 .groupBy("bucket").applyInArrow(_sort_bucket, "block string, found binary"), "found")
    # The rows are few and small, but each one stands for a block of work: deal them to many tasks.
    answers = found.repartition(tasks, "block").groupBy("block").agg(F.collect_list("found").alias("found"))
    return blocks.join(answers, "block", "left").mapInArrow(
        _remove(busy), "id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document has and loses, with a digest of what is left."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
