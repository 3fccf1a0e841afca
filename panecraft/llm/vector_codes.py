"""Compress vectors to one byte for each part, with codebooks fitted to all of them.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part position's codebook. Components are integers with few
distinct values, so distances need no arithmetic per vector: for each dimension, a
dictionary lists the distinct integers, and a table holds the squared difference of
each one to every codebook entry. A part's distances to all entries are then rows of
these tables, gathered by dictionary code and added up.

Every pass over the vectors is one Spark job. A task holds one Arrow batch, its
dictionaries and the codebooks, and returns one row of sums for each codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .vectors import first_vectors, integer_rows, is_usable
from .workers import ship_package

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vectors whose distances to all entries are held at once.
CHUNK = 512


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codebook entry of each row and the squared distance to it; ties go to the first entry."""
    reach = int(max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0)))
    number = np.int32 if part.shape[1] * (2 * reach) ** 2 < 1 << 31 else np.int64
    codes, tables = [], []
    for column, at in zip(part.T, entries.T):
        distinct, code = np.unique(column, return_inverse=True)
        codes.append(code)
        tables.append(((distinct[:, None] - at) ** 2).astype(number))
    nearest = np.zeros(len(part), np.int64)
    distance = np.zeros(len(part), np.int64)
    gathered = np.empty((CHUNK, len(entries)), number)
    total = np.empty_like(gathered)
    for begin in range(0, len(part), CHUNK):
        some = slice(begin, min(begin + CHUNK, len(part)))
        n = some.stop - begin
        tables[0].take(codes[0][some], axis=0, out=total[:n], mode="clip")
        for code, table in zip(codes[1:], tables[1:]):
            table.take(code[some], axis=0, out=gathered[:n], mode="clip")
            total[:n] += gathered[:n]
        best = total[:n].argmin(axis=1)
        nearest[some] = best
        distance[some] = total[np.arange(n), best]
    return nearest, distance


def _cuts(dims: int, parts: int) -> list[slice]:
    """Where each part lies; parts differ by one component where ``dims`` cannot be divided."""
    return [slice(dims * p // parts, dims * (p + 1) // parts) for p in range(parts)]


def _sums(codebook: np.ndarray, parts: int):
    """For each entry of each part: how many parts are nearest to it, and their components' sums."""
    entries, dims = codebook.shape
    cuts = _cuts(dims, parts)
    width = max(c.stop - c.start for c in cuts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = integer_rows(batch.column("vector"), dims)
            for p, cut in enumerate(cuts):
                nearest, _ = nearest_entries(rows[:, cut], codebook[:, cut])
                total[p, :, 0] += np.bincount(nearest, minlength=entries)
                for j, column in enumerate(rows[:, cut].T, 1):
                    total[p, :, j] += np.bincount(nearest, column, entries).astype(np.int64)
        flat = total.reshape(parts * entries, width + 1)
        used = np.flatnonzero(flat[:, 0])
        yield pa.record_batch([pa.array(used, pa.int32()), *[pa.array(c) for c in flat[used].T]],
                              names=["entry", *[f"s{j}" for j in range(width + 1)]])
    return run, "entry int, " + ", ".join(f"s{j} long" for j in range(width + 1))


def _encode(codebook: np.ndarray, parts: int):
    dims = codebook.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = integer_rows(batch.column("vector"), dims)
            found = [nearest_entries(rows[:, cut], codebook[:, cut]) for cut in _cuts(dims, parts)]
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
            others = [n for n in batch.schema.names if n != "vector"]
            yield pa.record_batch([*[batch.column(n) for n in others],
                                   pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   pa.array(sum(distance for _, distance in found), pa.int64())],
                                  names=[*others, "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    The rows are ``id``, ``label`` if ``label_col`` names one, ``code`` (two hex digits
    for each part) and ``error`` (squared distance to the coded vector, in scaled
    integers). The codebooks are a matrix: row k joins entry k of every part. They start
    as the vectors with the smallest ids, at most ``entries`` (256 or fewer), and each
    round moves an entry to the mean of its parts, rounded down.

    Vectors that are missing, empty or hold a missing or non-finite component are left
    out, as are those of another length than the first one by id. Rows without an id come
    last in that order; repeated rows count each time. Other columns are ignored. An empty
    table gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    label = [F.col(label_col).alias("label")] if label_col else []
    rows = vectors.where(is_usable(vector_col)).select(F.col(id_col).alias("id"), *label, F.col(vector_col).alias("vector"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).head()
    rows = rows.where(F.size("vector") == (first[0] if first else 0))
    codebook = first_vectors(rows, [F.col("id").asc_nulls_last()], "vector", entries)
    cuts = _cuts(codebook.shape[1], parts)
    for _ in range(rounds if first else 0):
        run, schema = _sums(codebook, parts)
        sums = rows.select("vector").mapInArrow(run, schema).groupBy("entry").sum().drop("sum(entry)").collect()
        moved = codebook.copy()
        for entry, n, *total in sums:
            cut = cuts[entry // len(codebook)]
            moved[entry % len(codebook), cut] = [t // n for t in total[:cut.stop - cut.start]]
        if np.array_equal(moved, codebook):
            break
        codebook = moved
    label_type = f"label {vectors.schema[label_col].dataType.simpleString()}, " if label_col else ""
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, {label_type}code string, error long"
    return rows.mapInArrow(_encode(codebook, parts), schema), codebook


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code and error, its label's summed error, and a digest of the codebooks."""
    found, codebook = compress_vectors(read_table(spark, data_dir, "embeddings"), label_col="label")
    path = join_path(new_run_dir(spark, "vector_codes"), "codes")
    found.write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = [codebook[:, cut].ravel().tolist() for cut in _cuts(codebook.shape[1], PARTS)]
    digest = hashlib.sha256(",".join(str(n) for part in numbers for n in part).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
