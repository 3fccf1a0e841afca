"""Find near-duplicate documents by an inverted join of MinHash signature coordinates.

1. A document's set holds its distinct runs of five words. Documents with equal
   sets form a class, so exact copies cost one row each from here on.
2. A class's signature has 48 coordinates, each joining five MinHash minima:
   two sets with similarity J agree on a coordinate with probability J^5.
   Classes are posted under each (coordinate, value) pair; pairs that only one
   class has are dropped.
3. Each list is merged with its first class: (class, first class) pairs that
   collide, and whose minima agree often enough, are compared on their full
   sets. That links most groups without listing all pairs in them.
4. Lists that still hold unconnected classes are merged once more, skipping all
   pairs that are already connected.
5. Links confirmed on full sets give the connected components.

At similarity 0.75 a pair is missed with a probability of about three in a million,
taking minima as independent: two that it collides nowhere, one that its minima
agree too seldom for the comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .components import connected_components
from .wordhash import hash_words, mix, text_bytes, text_slices, windows
from .workers import ship_package

SHINGLE_WORDS = 5
COORDINATES, MINIMA = 48, 5
#: Minima, and bits kept of each, for estimating a similarity from signatures alone.
SKETCH_MINIMA, SKETCH_BITS = 960, 2
SKETCH_LONGS = SKETCH_MINIMA * SKETCH_BITS // 64
#: How far an estimate may lie below the threshold: five standard deviations.
MARGIN = 0.09
#: Documents whose minima are computed at once; their number, not their length, decides the memory that takes.
SIGNED_DOCS = 256
_FACTORS = (np.random.default_rng(7).integers(1, 1 << 31, SKETCH_MINIMA, dtype=np.int64) * 2 + 1).astype(np.uint32)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle, one without words none."""
    words = hash_words(texts)
    hashes, at = windows(words, SHINGLE_WORDS)
    bounds = np.searchsorted(words.doc[at], np.arange(len(texts) + 1)).tolist()
    first, out = words.first.tolist(), []
    for i in range(len(texts)):
        if bounds[i + 1] > bounds[i]:
            s = np.sort(hashes[bounds[i]:bounds[i + 1]])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif first[i + 1] > first[i]:
            h = np.uint64(first[i + 1] - first[i])
            for word in words.hash[first[i]:first[i + 1]]:
                h = mix(np.array([h ^ word], np.uint64))[0]
            out.append(np.array([h], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and sketch of each non-empty set, both as rows of 64-bit integers."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    short = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    minima = np.stack([np.minimum.reduceat(short * f, starts) for f in _FACTORS], 1)
    coordinates = np.zeros((len(sets), COORDINATES), np.uint64)
    for k in range(MINIMA):
        some = minima[:, k * COORDINATES:(k + 1) * COORDINATES]
        coordinates = mix(coordinates * np.uint64(31) + some + np.uint64(1))
    low = (mix(minima.astype(np.uint64)) & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.uint8)
    bits = np.unpackbits(low[:, :, None], axis=2)[:, :, -SKETCH_BITS:].reshape(len(sets), -1)
    return coordinates, np.packbits(bits, axis=1).view(np.uint64)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in text_slices(batch, "text", rows=SIGNED_DOCS):
            sets = shingle_sets(text_bytes(some, "text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            coordinates: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            if full:
                found = signatures([sets[i] for i in full])
                for i, c, s in zip(full, found[0].view(np.int64).tolist(), found[1].view(np.int64).tolist()):
                    coordinates[i], sketches[i] = c, s
            one = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
            two = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.record_batch({
                "id": some.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64()),
                "coordinates": pa.array(coordinates, pa.list_(pa.int64())),
                "sketch": pa.array(sketches, pa.list_(pa.int64()))})


def _compare(threshold: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "x"):
                x, y = text_bytes(some, "x"), text_bytes(some, "y")
                texts = list(dict.fromkeys(x + y))
                sets = dict(zip(texts, shingle_sets(texts)))
                linked = []
                for p, q in zip(map(sets.get, x), map(sets.get, y)):
                    both = np.sort(np.concatenate((p, q)))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    linked.append(100 * shared >= threshold * (len(p) + len(q) - shared))
                yield some.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return compare


def _likely(x: str, y: str, threshold: int) -> Column:
    """Whether two sketches allow a similarity of ``threshold`` percent: unequal minima differ in half their bits."""
    unequal = sum(F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_LONGS))
    return unequal * 2 <= int(64 * SKETCH_LONGS * (1 - threshold / 100 + MARGIN))


def near_duplicates(docs: DataFrame, threshold: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``threshold`` percent or more.

    Returns a row for each input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over such links. Texts that are
    missing or have no words link with nothing. Repeated rows are copies. A row
    without an id keeps a null id and takes part like any other copy of its
    text. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near_duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    found = kept(rows.mapInArrow(_features, "id long, n_shingles long, one long, two long, "
                                 "coordinates array<long>, sketch array<long>"), "features")
    classes = kept(found.where("n_shingles > 0 AND id IS NOT NULL").groupBy("one", "two", "n_shingles").agg(
        F.min("id").alias("rep"), F.min_by(F.struct("coordinates", "sketch"), "id").alias("s")), "classes")
    posted = classes.select("rep", F.posexplode("s.coordinates")).select(
        "rep", "pos", F.xxhash64("pos", "col").alias("list"))
    lists = posted.groupBy("list").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    posted = kept(posted.join(lists, "list").select("list", "pos", "rep", "first"), "lists")
    sketches = classes.select("rep", "s.sketch")
    signed = classes.select("rep", "s.sketch", "s.coordinates")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that are similar enough on their full sets.

        Texts are moved to the pairs, not sets: compressed, they take a fraction of the hashes' size.
        """
        texts = rows.groupBy("id").agg(F.first("text").alias("text")) if repeated else rows
        second = texts.join(pairs.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
        both = (pairs.join(texts.toDF("a", "x"), "a").join(second.toDF("b", "y"), "b").select("a", "b", "x", "y"))
        return kept(both.mapInArrow(_compare(threshold), "a long, b long"), f"links_{name}")

    repeated = bool(found.groupBy("id").count().where("count > 1 AND id IS NOT NULL").take(1))
    stars = posted.where("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    stars = (stars.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
             .where(_likely("x", "y", threshold)).select("a", "b"))
    links = confirmed(kept(stars, "pairs_first"), "first")
    roots = connected_components(links)

    members = (posted.join(roots.toDF("rep", "root"), "rep", "left")
               .select("list", "pos", "rep", "first", F.coalesce("root", "rep").alias("root")))
    heads = members.where("rep = first").select("list", F.col("root").alias("head"))
    members = members.join(heads, "list")
    open_lists = members.where("root <> head").select("list").distinct()
    members = kept(members.join(open_lists, "list", "left_semi").join(signed, "rep"), "open")
    outer = members.where("root <> head").select("list", "pos", F.col("rep").alias("a"), F.col("root").alias("ra"),
                                                 F.col("sketch").alias("x"), F.col("coordinates").alias("p"))
    inner = members.where("rep <> first").select("list", F.col("rep").alias("b"), F.col("root").alias("rb"),
                                                 (F.col("root") == F.col("head")).alias("own"), F.col("sketch").alias("y"),
                                                 F.col("coordinates").alias("q"))
    # A pair meets in each list that both are in; only the first one counts.
    first_meeting = F.array_position(F.zip_with("p", "q", lambda p, q: p == q), True) == F.col("pos") + 1
    rest = (outer.join(inner, (outer["list"] == inner["list"]) & (F.col("ra") != F.col("rb"))
                       & (F.col("own") | (F.col("a") < F.col("b"))) & _likely("x", "y", threshold) & first_meeting)
            .select("a", "b"))
    more = confirmed(kept(rest, "pairs_rest"), "rest")
    roots = connected_components(links.union(more)) if more.take(1) else roots

    groups = classes.join(roots.toDF("rep", "root"), "rep", "left").select(
        "one", "two", "n_shingles", F.coalesce("root", "rep").alias("component_id"))
    return found.join(groups, ["one", "two", "n_shingles"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, its group, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with one of each group of near duplicates: that with the smallest id.

    Rows without an id stay.
    """
    drop = near_duplicates(docs, id_col=id_col, text_col=text_col).where("doc_id <> component_id")
    return docs.join(drop.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(*docs.columns)
