"""Hidden Markov language model over words, trained on all texts.

A word is emitted in two steps: the latent state chooses a word class (by the
word's last three bytes), the class chooses the word by its count in the
training texts. States so follow the language and the style of a text, while
every word of an unbounded vocabulary keeps a probability of its own.

Texts are kept in units of some tens of megabytes, as files in the shared folder;
Spark's rows only name them. A unit has one list of its distinct words, sorted by
hash, and slices of a few megabytes that are read one at a time. Word counts are
exchanged between units as runs of that list, so a word costs one entry per unit
however often it occurs, and what a task holds doesn't grow with the corpus.
Baum-Welch counts have a fixed size and are summed across partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .labelled import held_out
from .storage import new_file, open_store
from .wordhash import Words, hash_words, mix, text_bytes, text_slices
from .workers import ship_package

STATES, CLASSES, ROUNDS = 8, 1024, 5
#: Training reads texts in stretches of this many words; scoring reads each text in one piece.
STRETCH = 256
#: Text bytes in a slice and in a unit; both bound a task's memory.
SLICE_BYTES, UNIT_BYTES = 2 << 20, 32 << 20
#: Distinct words of all units that one task merges, about.
BUCKET_WORDS = 400_000
SMOOTHING = 0.1


def word_classes(words: Words, at: np.ndarray) -> np.ndarray:
    """Class of some words, from 1 on, by their last three bytes; class 0 is the end of a text."""
    size, end = (words.end - words.start)[at], words.end[at]
    last = np.zeros(len(at), np.uint64)
    for k in range(1, 4):
        last = last * np.uint64(256) + np.where(size >= k, words.data[end - k], 0).astype(np.uint64)
    return (mix(last) % np.uint64(CLASSES - 1)).astype(np.uint16) + np.uint16(1)


class Model:
    """Start, transition and class probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def new(cls, seed: int = 5) -> Model:
        r = np.random.default_rng(seed)
        emit = r.uniform(0.5, 1.5, (STATES, CLASSES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))

    @classmethod
    def estimate(cls, counts: np.ndarray) -> Model:
        """The next model from expected counts, each smoothed a little."""
        start, rest = counts[:STATES] + 1e-2, counts[STATES:]
        move, emit = rest[:STATES ** 2].reshape(STATES, STATES) + 1e-2, rest[STATES ** 2:].reshape(STATES, CLASSES) + 1e-2
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    reach = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return order, reach


def log_likelihood(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion over all of it."""
    order, reach = _steps(lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    emit, total = np.ascontiguousarray(model.emit.T), np.zeros(len(lengths))
    state = np.repeat(model.start[None], len(lengths), 0)
    for t, n in enumerate(reach.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * emit[classes[first[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emitted classes over some sequences, as one array."""
    order, reach = _steps(lengths)
    first, emit = (np.cumsum(lengths) - lengths)[order], np.ascontiguousarray(model.emit.T)
    forward, scales, state = [], [], None
    for t, n in enumerate(reach.tolist()):
        state = (state[:n] @ model.move if t else np.repeat(model.start[None], n, 0)) * emit[classes[first[:n] + t]]
        scale = state.sum(1, keepdims=True)
        state = state / scale
        forward.append(state)
        scales.append(scale)
    moves, emitted = np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
    back = np.ones((0, STATES))
    weights, seen = [], []
    for t in range(len(reach) - 1, -1, -1):
        n = int(reach[t])
        back = np.concatenate((back, np.ones((n - len(back), STATES))))
        seen.append(classes[first[:n] + t])
        weights.append(forward[t] * back)
        if t:
            ahead = emit[seen[-1]] * back / scales[t]
            moves += forward[t - 1][:n].T @ ahead
            back = ahead @ model.move.T
    if weights:
        seen, weight = np.concatenate(seen), np.concatenate(weights)
        for s in range(STATES):
            emitted[s] = np.bincount(seen, weight[:, s], CLASSES)
    starts = weights[-1].sum(0) if weights else np.zeros(STATES)
    return np.concatenate((starts, (moves * model.move).ravel(), emitted.ravel()))


def _save(folder: str, rows: list[dict]) -> str:
    """Write rows to a new file, each to be read by itself."""
    batches = [pa.record_batch({name: [value] for name, value in row.items()}) for row in rows]
    store, path, uri = new_file(folder, ".arrow")
    with store.open_output_stream(path) as out, pa.ipc.new_stream(
            out, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return uri


def _load(uri: str, **types: type | str) -> Iterator[list[np.ndarray]]:
    """The named columns of each row in a file, as arrays."""
    store, path = open_store(uri)
    with store.open_input_stream(path) as data:
        for row in pa.ipc.open_stream(data):
            yield [np.frombuffer(row.column(name)[0].as_buffer(), kind) for name, kind in types.items()]


def _slice(some: pa.RecordBatch) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Some texts as places in a list of their distinct words; and these words' hashes, training counts and classes."""
    words = hash_words(text_bytes(some, "text"))
    distinct, which, times = np.unique(words.hash, return_inverse=True, return_counts=True)
    common = np.argsort(-times, kind="stable")  # frequent words get small numbers, which pack well
    place = np.empty(len(common), np.uint32)
    place[common] = np.arange(len(common), dtype=np.uint32)
    sample = np.empty(len(distinct), np.int64)
    sample[which] = np.arange(len(which))
    learn = ~np.array(some.column("held_out"), bool)
    count = np.bincount(which[learn[words.doc]], minlength=len(distinct)).astype(np.uint32)
    ids = some.column("doc_id")
    texts = {"docs": ids.fill_null(0).to_numpy().tobytes(), "no_id": np.array(ids.is_null(), "u1").tobytes(),
             "learn": learn.astype("u1").tobytes(), "sizes": words.per_doc.astype("<i8").tobytes(), "places": place[which].tobytes()}
    return texts, distinct[common], count[common], word_classes(words, sample[common])


def _write_units(folder: str, unit_bytes: int):
    def write(held: list[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        texts, hashes, counts, classes = zip(*held)
        held.clear()
        distinct, at, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        count = np.bincount(number, np.concatenate(counts), len(distinct)).astype(np.uint32)
        numbers = np.split(number.astype(np.uint32), np.cumsum([len(h) for h in hashes])[:-1])
        return pa.record_batch({
            "unit": [_save(folder, [t | {"classes": c.tobytes(), "numbers": n.tobytes()} for t, c, n in zip(texts, classes, numbers)])],
            "words": [_save(folder, [{"hashes": distinct.tobytes(), "counts": count.tobytes(),
                                      "classes": np.concatenate(classes)[at].tobytes()}])],
            "n_words": [len(distinct)], "n_learn": [sum(t["learn"].count(1) for t in texts)]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for some in text_slices(batch, "text", min(SLICE_BYTES, unit_bytes)):
                held.append(_slice(some))
                size += some.column("text").nbytes
                if size >= unit_bytes:
                    yield write(held)
                    size = 0
        if held:
            yield write(held)
    return run


def _deal(buckets: int):
    """Cut each unit's sorted words into one run for each bucket, an equal range of hashes."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, words in zip(batch.column("unit").to_pylist(), batch.column("words").to_pylist()):
                for arrays in _load(words, hashes=np.uint64, counts=np.uint32, classes=np.uint16):
                    to = (arrays[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                    cuts = np.searchsorted(to, np.arange(buckets + 1, dtype=np.uint64)).tolist()
                    yield pa.record_batch({"unit": [unit] * buckets, "bucket": list(range(buckets))} | {
                        name: [a[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
                        for name, a in zip(("hashes", "counts", "classes"), arrays)})
    return deal


def _merge(group: pa.Table) -> pa.Table:
    """Sum each word's counts over all units; answer every unit in the order it asked."""
    asked = [np.frombuffer(h, np.uint64) for h in group.column("hashes").to_pylist()]
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32)
    classes = np.frombuffer(b"".join(group.column("classes").to_pylist()), np.uint16)
    _, at, which = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    total = np.bincount(which, counts, len(at)).astype(np.int64)
    by_class = np.bincount(classes[at], total, CLASSES).astype(np.int64)
    types = np.bincount(classes[at][total > 0], minlength=CLASSES)
    answers = np.split(total[which], np.cumsum([len(a) for a in asked])[:-1])
    rest = [None] * (len(asked) - 1)
    return pa.table({"unit": group.column("unit"), "bucket": group.column("bucket"),
                     "totals": [a.tobytes() for a in answers],
                     "class_counts": pa.array([by_class.tolist(), *rest], pa.list_(pa.int64())),
                     "class_types": pa.array([types.tolist(), *rest], pa.list_(pa.int64()))})


def _count_with(model: Model):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES ** 2 + STATES * CLASSES)
        for batch in batches:
            for unit in batch.column("unit").to_pylist():
                for places, classes, sizes, learn in _load(unit, places=np.uint32, classes=np.uint16, sizes="<i8", learn="?"):
                    sequence = np.insert(classes[places], np.cumsum(sizes), 0)[np.repeat(learn, sizes + 1)]
                    stretches = [np.full(-(-n // STRETCH), STRETCH) for n in (sizes[learn] + 1).tolist()]
                    for stretch, n in zip(stretches, (sizes[learn] + 1).tolist()):
                        stretch[-1] = n - STRETCH * (len(stretch) - 1)
                    if stretches:
                        total += expected_counts(model, sequence, np.concatenate(stretches))
        yield pa.record_batch({"counts": pa.array([total.tolist()], pa.list_(pa.float64()))})
    return count


def _score_with(model: Model, class_counts: np.ndarray, class_types: np.ndarray, ends: int):
    tokens, types = int(class_counts.sum()) + ends, int(class_types.sum()) + bool(ends)
    base = np.log10(tokens + SMOOTHING * (types + 1))
    in_class = np.log10(class_counts + SMOOTHING * (class_types + 1))

    def score(group: pa.Table) -> pa.Table:
        runs = group.sort_by("bucket").column("totals").to_pylist()
        totals, scored = np.frombuffer(b"".join(runs), np.int64), []
        for docs, no_id, sizes, places, classes, numbers in _load(
                group.column("unit")[0].as_py(), docs=np.int64, no_id="?", sizes="<i8", places=np.uint32, classes=np.uint16, numbers=np.uint32):
            total, doc = totals[numbers], np.repeat(np.arange(len(sizes)), sizes)
            own = np.log10(total + SMOOTHING)
            unigram = np.bincount(doc, own[places], len(sizes)) + np.log10(ends + SMOOTHING) - base * (sizes + 1)
            chosen = np.bincount(doc, (own - in_class[classes])[places], len(sizes))
            sequence = np.insert(classes[places], np.cumsum(sizes), 0)
            scored.append(pa.record_batch({
                "doc_id": pa.array(docs, mask=no_id), "n_tokens": sizes + 1,
                "n_known": np.bincount(doc, total[places] > 0, len(sizes)).astype(np.int64) + bool(ends),
                "train_tokens": np.full(len(sizes), tokens), "base_score": unigram,
                "score": chosen + log_likelihood(model, sequence, sizes + 1)}))
        return pa.Table.from_batches(scored)
    return score


def score_texts(docs: DataFrame, held_out_col: Column, id_col: str = "doc_id", text_col: str = "text",
                rounds: int = ROUNDS, unit_bytes: int = UNIT_BYTES, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Train on the rows that aren't held out and score all.

    Returns for each row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (of these, seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts alone) and ``score`` (by the
    hidden Markov model). A missing text has no words but its end; repeated
    rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "language_model")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(join_path(folder, name))
        return spark.read.schema(df.schema).parquet(join_path(folder, name))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out_col, F.lit(False)).alias("held_out"))
    units = kept(rows.mapInArrow(_write_units(join_path(folder, "texts"), unit_bytes),
                                 "unit string, words string, n_words long, n_learn long"), "units")
    n_units, n_words, ends = units.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n_learn"))).first()
    buckets = max(8, n_words // bucket_words)
    # The rows are few and small, but each one stands for a unit of work: deal them to many tasks.
    tasks = min(max(n_units, 1), 100_000)
    units = units.select("unit", "words").repartition(tasks, "unit")
    totals = kept(units.mapInArrow(
        _deal(buckets), "unit string, bucket long, hashes binary, counts binary, classes binary").groupBy("bucket").applyInArrow(
        _merge, "unit string, bucket long, totals binary, class_counts array<long>, class_types array<long>"), "totals")
    by_class = np.zeros((2, CLASSES), np.int64)
    for k, name in enumerate(("class_counts", "class_types")):
        for row in totals.select(F.posexplode(name).alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
            by_class[k, row["at"]] = row["n"]

    model = Model.new()
    for _ in range(rounds):
        counts = (units.select("unit").mapInArrow(_count_with(model), "counts array<double>")
                  .select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).toArrow())
        found = np.zeros(STATES + STATES ** 2 + STATES * CLASSES)
        found[np.array(counts.column("at"))] = np.array(counts.column("n"))
        model = Model.estimate(found)

    return totals.select("unit", "bucket", "totals").repartition(tasks, "unit").groupBy("unit").applyInArrow(
        _score_with(model, *by_class, ends),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by a model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    set_aside = held_out(F.col("doc_id"), 10)
    return score_texts(docs, set_aside).select(
        "doc_id", set_aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
