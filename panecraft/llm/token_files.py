"""Token files: one or more zstandard frames per document, with a seek table at the end.

The layout is the public zstandard seekable format, so any zstandard tool can
decompress a file as a whole. Every frame is independent and has a checksum
(the low half of XXH64 over its plain bytes) in the seek table. The frame
before the table is the directory: document ids, which of them are missing,
and ids per document. A reader fetches the table and the directory, then only
the frames of the documents asked for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .storage import new_file, open_store
from .tokens import encoder
from .wordhash import text_slices
from .workers import ship_package

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Ids in a frame at most; a longer document has several frames.
FRAME_IDS = 1 << 20
#: A file is closed once it holds this many ids.
FILE_IDS = 32 << 20
#: Bytes fetched at once when reading a file through.
READ_BYTES = 8 << 20


class TokenFileWriter:
    """Writes documents one by one to an open binary stream."""

    def __init__(self, stream, wide: bool = True):
        self.stream, self.type = stream, np.dtype("<u4" if wide else "<u2")
        self.zip = zstandard.ZstdCompressor(level=1)
        self.frames: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for at in range(0, max(len(ids), 1), FRAME_IDS):
            self._frame(ids[at:at + FRAME_IDS].astype(self.type).tobytes())
        self.ids.append(doc_id)
        self.sizes.append(len(ids))

    def _frame(self, plain: bytes) -> None:
        packed = self.zip.compress(plain)
        self.stream.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        missing = np.array([i is None for i in self.ids], "u1")
        self._frame(struct.pack("<BI", self.type.itemsize, len(self.ids)) + missing.tobytes()
                    + np.array([i or 0 for i in self.ids], "<i8").tobytes() + np.array(self.sizes, "<i8").tobytes())
        table = np.array(self.frames, "<u4").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE))
        self.stream.close()


class TokenFile:
    """Reads single documents, or all in order, from a token file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.stream = store.open_input_file(path)
        self.unzip = zstandard.ZstdDecompressor()
        size = self.stream.size()
        frames, flags, magic = struct.unpack("<IBI", self.stream.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & 0x80:
            raise ValueError(f"{uri} has no seek table with checksums")
        table = self.stream.read_at(12 * frames, size - 9 - 12 * frames)
        self.frames = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.frames[:, 0])))
        plain = self._plain(frames - 1, self.stream.read_at(int(self.frames[-1, 0]), int(self.offsets[-2])))
        width, n = struct.unpack_from("<BI", plain)
        self.type = np.dtype(f"<u{width}")
        missing = np.frombuffer(plain, "u1", n, 5)
        ids = np.frombuffer(plain, "<i8", n, 5 + n)
        self.ids = [None if m else i for i, m in zip(ids.tolist(), missing.tolist())]
        self.sizes = np.frombuffer(plain, "<i8", n, 5 + 9 * n)
        self.first = np.concatenate(([0], np.cumsum(np.maximum(1, -(-self.sizes // FRAME_IDS)))))

    def _plain(self, frame: int, packed: bytes) -> bytes:
        plain = self.unzip.decompress(packed, max_output_size=int(self.frames[frame, 1]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.frames[frame, 2]:
            raise ValueError(f"frame {frame} is damaged")
        return plain

    def _fetch(self, first: int, last: int) -> Iterator[np.ndarray]:
        """Frames ``first`` to before ``last``, fetched with one read."""
        at = int(self.offsets[first])
        block = self.stream.read_at(int(self.offsets[last]) - at, at)
        for k in range(first, last):
            yield np.frombuffer(self._plain(k, block[int(self.offsets[k]) - at:int(self.offsets[k + 1]) - at]), self.type)

    def document(self, index: int) -> np.ndarray:
        """The ids of the document at ``index``, reading its frames only."""
        return np.concatenate(list(self._fetch(int(self.first[index]), int(self.first[index + 1]))))

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document in order, fetching neighbouring frames together."""
        at = 0
        while at < len(self.ids):
            upto = int(np.searchsorted(self.offsets[self.first], self.offsets[self.first[at]] + READ_BYTES, "right")) - 1
            upto = min(max(upto, at + 1), len(self.ids))
            frames = self._fetch(int(self.first[at]), int(self.first[upto]))
            for i in range(at, upto):
                parts = [next(frames) for _ in range(int(self.first[i + 1] - self.first[i]))]
                yield self.ids[i], parts[0] if len(parts) == 1 else np.concatenate(parts)
            at = upto


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write them in ascending id order.

    Returns the files in order: ``file_no``, ``path``, ``n_documents``,
    ``n_tokens`` and ``start``, the ids in all files before it. A missing or
    empty text is the end id alone; rows without an id come first; rows with
    equal ids stay separate documents in no set order. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    data = join_path(folder, "data")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        wide = max(encode.full.get_vocab_size(), end_id + 1) > 1 << 16
        part, done, writer, held = TaskContext.get().partitionId(), 0, None, 0

        def close() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({
                "part": [part], "nth": [done], "path": [uri], "n_documents": [len(writer.ids)], "n_tokens": [held]})

        for batch in batches:
            for some in text_slices(batch, "text"):
                for doc_id, ids in zip(some.column("id").to_pylist(), encode.encode(some.column("text").to_pylist())):
                    if writer is None:
                        store, path, uri = new_file(data, ".ids.zst")
                        writer, held = TokenFileWriter(store.open_output_stream(path, compression=None), wide), 0
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if held >= FILE_IDS:
                        yield close()
                        done, writer = done + 1, None
        if writer is not None:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = join_path(folder, "files")
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, "part long, nth long, path string, n_documents long, n_tokens long")
     .write.parquet(files))
    order = Window.orderBy("part", "nth")
    return spark.read.parquet(files).select(
        F.row_number().over(order).cast("long").alias("file_no"), "path", "n_documents", "n_tokens",
        (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: its id, ``start`` among all ids, and ``ids`` as
    little-endian unsigned 32-bit integers."""
    ship_package(files.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list) -> pa.RecordBatch:
            ids, starts, tokens = zip(*found)
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                    pa.array(tokens, pa.binary())], ["doc_id", "start", "ids"])

        for batch in batches:
            for uri, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                found, size = [], 0
                for doc_id, ids in TokenFile(uri).documents():
                    found.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += 4 * len(ids)
                    if size > READ_BYTES:
                        yield rows(found)
                        found, size = [], 0
                if found:
                    yield rows(found)

    count = max(1, files.count())
    return (files.select("path", "start", "file_no").repartitionByRange(count, "file_no").select("path", "start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return what each document holds there.

    Per document: where its ids start, how many it has with the end id, and
    their CRC-32. The files stay below ``spark.checkpoint.dir``.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, data_dir, "documents"), new_run_dir(spark, "token_files"),
                              vocabulary, end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
