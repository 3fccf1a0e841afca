"""Cluster vectors around centroids, measuring again only those that may have changed sides.

A vector stays with its centroid as long as the gap between its distance to the second
nearest centroid and that to its own is wider than what the centroids have moved since.
Each cluster keeps a heap of its vectors by the total drift at which their gap runs out
(gap, plus the cluster's drift when it was measured). A round adds to each cluster's
drift and pops only the vectors whose entry has been reached; they are measured against
all centroids and pushed onto their cluster's heap again. A heap is kept as a sorted
array, so the vectors to pop are its front.

Vectors are written once to the shared folder in blocks, and every round writes the
blocks' heaps anew, so a lost executor costs only the tasks it was running. A round is
one Spark job over the blocks; what reaches Spark's driver are sums for each centroid.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .storage import new_file, open_store
from .vectors import first_vectors, integer_rows, is_usable
from .workers import ship_package

DIMS, CLUSTERS, ROUNDS, SEED = 64, 8, 10, 3
#: Vectors in a block, and in one step of measuring distances.
BLOCK_ROWS, STEP_ROWS = 1 << 17, 1 << 14
#: Subtracted from every gap, for the rounding of square roots and of summed drifts.
SLACK = 1e-4
_BLOCKS = "vectors string, heaps string, moved array<long>"


def _save(folder: str, **arrays: np.ndarray) -> str:
    data = io.BytesIO()
    np.savez(data, **arrays)
    store, path, uri = new_file(folder, ".npz")
    with store.open_output_stream(path) as out:
        out.write(data.getbuffer())
    return uri


def _load(uri: str) -> dict[str, np.ndarray]:
    store, path = open_store(uri)
    with store.open_input_stream(path) as data:
        return dict(np.load(io.BytesIO(data.read())))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    reach = max(int(np.abs(m).max(initial=0)) for m in (vectors, centroids))
    if vectors.shape[1] * 4 * reach ** 2 < 1 << 52:
        # Integers of this size are exact as floating-point numbers, for which products are fast.
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors.astype(np.int64) - c) ** 2).sum(1) for c in centroids], 1)


def nearest_and_gap(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and how much farther the next one is."""
    nearest, gap = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.inf)
    for begin in range(0, len(vectors), STEP_ROWS):
        d = squared_distances(vectors[begin:begin + STEP_ROWS], centroids)
        nearest[begin:begin + STEP_ROWS] = d.argmin(1)
        if len(centroids) > 1:
            two = np.sqrt(np.partition(d, 1, axis=1)[:, :2].astype(np.float64))
            gap[begin:begin + STEP_ROWS] = two[:, 1] - two[:, 0] - SLACK
    return nearest, gap


class Heaps:
    """Per cluster, rows of a block in the order in which their gaps run out."""

    def __init__(self, rows: list[np.ndarray], limits: list[np.ndarray]):
        self.rows, self.limits = rows, limits

    @classmethod
    def load(cls, uri: str) -> Heaps:
        saved = _load(uri)
        ends = np.cumsum(saved["sizes"])[:-1]
        return cls(np.split(saved["rows"], ends), np.split(saved["limits"], ends))

    def save(self, folder: str) -> str:
        return _save(folder, sizes=np.array([len(r) for r in self.rows]), rows=np.concatenate(self.rows),
                     limits=np.concatenate(self.limits))

    def pop(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take out all rows whose limit their cluster's drift has reached: rows, and the clusters they were in."""
        n = [int(np.searchsorted(limits, d, "right")) for limits, d in zip(self.limits, drift)]
        popped = np.concatenate([rows[:k] for rows, k in zip(self.rows, n)])
        self.rows = [rows[k:] for rows, k in zip(self.rows, n)]
        self.limits = [limits[k:] for limits, k in zip(self.limits, n)]
        return popped, np.repeat(np.arange(len(n)), n)

    def push(self, rows: np.ndarray, clusters: np.ndarray, limits: np.ndarray) -> None:
        for c in np.unique(clusters):
            new = clusters == c
            both = np.concatenate((self.limits[c], limits[new]))
            order = np.argsort(both, kind="stable")
            self.limits[c] = both[order]
            self.rows[c] = np.concatenate((self.rows[c], rows[new].astype(np.int32)))[order]


def _write_blocks(folder: str, dims: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids, known, vectors = (np.concatenate(parts) for parts in zip(*held))
            held.clear()
            small = next(t for t in (np.int16, np.int32) if np.abs(vectors).max() <= np.iinfo(t).max)
            uri = _save(folder, ids=ids, known=known, vectors=vectors.astype(small))
            return pa.record_batch([pa.array([uri]), pa.array([None], pa.string()), pa.array([None], pa.list_(pa.int64()))],
                                   names=["vectors", "heaps", "moved"])
        for batch in batches:
            ids = batch.column("id")
            held.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False),
                         integer_rows(batch.column("vector"), dims)))
            if sum(len(h[0]) for h in held) >= BLOCK_ROWS:
                yield block()
        if sum(len(h[0]) for h in held):
            yield block()
    return run


def _assign(folder: str, centroids: np.ndarray, drift: np.ndarray):
    """Bring each block's heaps up to date; ``moved`` tells how that changes each centroid's count and sums."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        for batch in batches:
            for at, state in zip(batch.column("vectors").to_pylist(), batch.column("heaps").to_pylist()):
                vectors = _load(at)["vectors"]
                if state:
                    heaps = Heaps.load(state)
                    rows, before = heaps.pop(drift)
                else:
                    heaps = Heaps([np.zeros(0, np.int32)] * k, [np.zeros(0)] * k)
                    rows, before = np.arange(len(vectors)), np.full(len(vectors), -1)
                nearest, gap = nearest_and_gap(vectors[rows], centroids)
                heaps.push(rows, nearest, gap + drift[nearest])
                moved = np.zeros((k, dims + 1), np.int64)
                changed = np.flatnonzero(nearest != before)
                for c in range(k):
                    came, left = rows[changed[nearest[changed] == c]], rows[changed[before[changed] == c]]
                    moved[c, 0] = len(came) - len(left)
                    moved[c, 1:] = vectors[came].sum(0, dtype=np.int64) - vectors[left].sum(0, dtype=np.int64)
                yield pa.record_batch([pa.array([at]), pa.array([heaps.save(folder)]),
                                       pa.array([moved.ravel()], pa.list_(pa.int64()))], names=["vectors", "heaps", "moved"])
    return run


def _results(centroids: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, state in zip(batch.column("vectors").to_pylist(), batch.column("heaps").to_pylist()):
                block, heaps = _load(at), Heaps.load(state)
                rows = np.concatenate(heaps.rows)
                cluster = np.repeat(np.arange(len(centroids)), [len(r) for r in heaps.rows])
                for begin in range(0, len(rows), STEP_ROWS):
                    some, own = rows[begin:begin + STEP_ROWS], cluster[begin:begin + STEP_ROWS]
                    apart = block["vectors"][some].astype(np.int64) - centroids[own]
                    yield pa.record_batch([pa.array(block["ids"][some], mask=~block["known"][some]),
                                           pa.array(own, pa.int32()), pa.array((apart ** 2).sum(1))],
                                          names=["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS, seed: int = SEED,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Returns rows of ``id``, ``cluster`` and ``distance`` (squared, in scaled integers), and
    the centroids as a matrix. These start as the vectors whose seeded id has the smallest
    SHA-256 and move to the mean of their vectors, rounded down; one without vectors stays.

    Vectors that are missing, of another length than ``dims``, or hold a missing or
    non-finite component are left out. A row without an id is clustered but never a start
    while there are others. Repeated rows count each time. Fewer vectors than clusters give
    fewer centroids, an empty table none. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "clustering")
    rows = vectors.where(is_usable(vector_col, dims)).select(F.col(id_col).cast("long").alias("id"),
                                                            F.col(vector_col).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256).asc_nulls_last()
    centroids = first_vectors(rows, [order], "vector", clusters).reshape(-1, dims)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.schema(_BLOCKS).parquet(join_path(folder, name))

    blocks = kept(rows.mapInArrow(_write_blocks(join_path(folder, "vectors"), dims), _BLOCKS), "blocks")
    total = np.zeros(centroids.size + len(centroids), np.int64)
    drift = np.zeros(len(centroids))
    for turn in range(rounds + 1):
        blocks = kept(blocks.mapInArrow(_assign(join_path(folder, "heaps"), centroids, drift), _BLOCKS), f"round={turn}")
        if turn == rounds:
            break
        for at, change in blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).collect():
            total[at] += change
        count, sums = total.reshape(len(centroids), dims + 1)[:, :1], total.reshape(len(centroids), dims + 1)[:, 1:]
        moved = np.where(count > 0, sums // np.maximum(count, 1), centroids)
        if np.array_equal(moved, centroids):
            break
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
        others = [max(np.delete(steps, c), default=0.0) for c in range(len(steps))]
        drift, centroids = drift + steps + others, moved
    return blocks.mapInArrow(_results(centroids), "id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster and distance, with the summed distances and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    path = join_path(new_run_dir(spark, "vector_clusters"), "assigned")
    found.write.parquet(path)
    assigned = spark.read.parquet(path)
    sums = {r.cluster: int(r.d) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    largest = 2 ** 63 - 1
    rows = [(c, min(sums[c], largest), min(sum(sums.values()), largest),
             hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in sorted(sums)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
