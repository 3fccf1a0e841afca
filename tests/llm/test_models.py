"""Classifiers by held-out accuracy, the language model against plain sums, archives by round trip. All texts are made up."""

import hashlib
import itertools
import math
import random
import zipfile
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panecraft.llm import language_model as lm
from panecraft.llm.archives import ZipPackage, read_archives, write_archives
from panecraft.llm.byte_cnn import CHUNK, chunks_of, score_texts, train, train_on
from panecraft.llm.toxicity import distinct_words
from panecraft.llm.toxicity import score_texts as score_toxicity
from panecraft.llm.toxicity import train as train_words
from panecraft.llm.toxicity import train_on as train_words_on
from panecraft.session import checkpoint_root

WORDS = ["river", "stone", "window", "paper", "garden", "music", "summer", "letter", "bridge", "market"]


def test_chunks_cover_every_byte():
    for n in (0, 1, 511, 512, 513, 5000):
        text = bytes(1 + k % 250 for k in range(n))
        chunks, owner = chunks_of([b"x", text, None])
        own = chunks[owner == 1]
        whole = own[0].tobytes() + b"".join(c.tobytes()[32:] for c in own[1:])
        assert whole[:n] == text and own.shape[1] == CHUNK


def test_network_separates_held_out_texts(documents):
    r = random.Random(1)
    texts = [(" ".join(w + ("$$" if bad else "") for w in r.choices(WORDS, k=r.randint(5, 200))).encode(), 1 - bad)
             for bad in (0, 1) for _ in range(150)]
    r.shuffle(texts)
    net = train(*map(list, zip(*texts[:200])))
    right = [(p >= 0.5) == y for p, (_, y) in zip(net.score([t for t, _ in texts[200:]]), texts[200:])]
    assert np.mean(right) > 0.95
    got = score_texts(documents([(1, None), (2, ""), (3, "a" * 100_000)]), net).collect()
    assert got[0].score == got[1].score and all(0 <= g.score <= 1 for g in got)


def test_one_bad_passage_in_a_long_text_is_learnt():
    r = random.Random(2)
    texts = []
    for k in range(240):
        words = r.choices(WORDS, k=3000)
        if k % 2:
            words[r.randrange(3000)] = "$$$$$$$$$$$$"
        texts.append((" ".join(words).encode(), 1 - k % 2))
    net = train(*map(list, zip(*texts[:160])))
    assert np.mean([(p >= 0.5) == y for p, (_, y) in zip(net.score([t for t, _ in texts[160:]]), texts[160:])]) > 0.9


def test_without_labels_every_score_is_the_same(spark, documents):
    docs, labels = documents([(1, "river"), (2, None)]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [g.score for g in score_texts(docs, train_on(docs, labels)).collect()] == [0.5, 0.5]
    assert [g.score for g in score_toxicity(docs, train_words_on(docs, labels)).collect()] == [0.5, 0.5]


def test_group_names_do_not_make_a_text_toxic(documents):
    r = random.Random(6)
    rows = [(" ".join(r.choices(WORDS, k=12)), 0) for _ in range(300)]
    # Insults in this made-up sample nearly always stand beside one group's name.
    rows += [(" ".join([*r.choices(WORDS, k=12), "nasty", "muslims"]), 1) for _ in range(60)]
    words, labels = distinct_words([t.encode() for t, _ in rows]), [y for _, y in rows]
    neutral = b"muslims walk over the bridge"
    fair, plain = train_words(words, labels), train_words(words, labels, swap_penalty=0)
    assert fair.score([neutral])[0] < plain.score([neutral])[0]
    assert fair.score([neutral])[0] < 0.5 < fair.score([b"nasty people"])[0]
    got = score_toxicity(documents([(1, None), (2, ""), (3, "river")]), fair).collect()
    assert got[0].score == got[1].score


def test_forward_recursion_sums_over_all_paths():
    model = lm.Model.new()
    sequence = np.array([3, 9, 1, 0])
    want = 0.0
    for path in itertools.product(range(lm.STATES), repeat=4):
        p = model.start[path[0]] * model.emit[path[0], sequence[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[path[t], sequence[t]]
        want += p
    assert abs(lm.log_likelihood(model, sequence, np.array([4]))[0] - math.log10(want)) < 1e-9


def test_training_never_lowers_the_likelihood():
    r = np.random.default_rng(3)
    lengths = r.integers(1, 40, 60)
    sequence = np.concatenate([r.integers(1, 20, n) + 30 * (k % 2) for k, n in enumerate(lengths)])
    model, last = lm.Model.new(), -np.inf
    for _ in range(6):
        now = lm.log_likelihood(model, sequence, lengths).sum()
        assert now > last
        counts = lm.expected_counts(model, sequence, lengths)
        assert abs(counts[lm.STATES + lm.STATES ** 2:].sum() - len(sequence)) < 1e-6
        model, last = lm.Model.estimate(counts), now


def test_language_model_counts(documents):
    r = random.Random(9)
    rows = [(k, " ".join(r.choices(WORDS, k=r.randint(0, 60)))) for k in range(40)] + [(50, None), (51, "never seen"), (None, "river")]
    got = {g.doc_id: g for g in lm.score_texts(documents(rows), F.col("doc_id") >= 35, rounds=2).collect()}
    counts = Counter(w for i, t in rows if i is None or i < 35 for w in [*(t or "").split(), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert abs(got[i].base_score - base) < 1e-9 * abs(base) + 1e-9 and got[i].score < 0
    assert lm.score_texts(documents([]), F.lit(False), rounds=1).count() == 0


def test_language_model_keeps_spark_rows_small(spark):
    # Made-up words, nearly all different, in one partition.
    texts = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 300), k -> hex(xxhash64(id, k))), ' ') AS text")
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "runs" / "language_model"
    before = set(root.glob("*"))
    got = lm.score_texts(texts, F.lit(False), rounds=1)
    assert got.agg(F.count("*"), F.sum("n_known"), F.max("train_tokens")).first() == (1200, 1200 * 301, 1200 * 301)
    [run] = set(root.glob("*")) - before
    rows = [table.slice(k, 1).to_pylist()[0] for table in map(pq.read_table, run.glob("*/*.parquet")) for k in range(len(table))]
    assert rows and max(sum(len(v) for v in row.values() if isinstance(v, bytes)) for row in rows) < 1 << 20


def test_language_model_does_not_depend_on_units_and_buckets(documents):
    r = random.Random(4)
    docs = documents([(k, " ".join(r.choices(WORDS, k=r.randint(0, 40)))) for k in range(80)] + [(None, "river"), (90, None)]).coalesce(1)
    one, many = (lm.score_texts(docs, F.col("doc_id") % 10 == 0, rounds=2, **sizes).orderBy("doc_id").collect()
                 for sizes in ({}, {"unit_bytes": 300, "bucket_words": 5}))
    assert len(one) == len(many) == 82
    for a, b in zip(one, many):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], rtol=1e-9)


def test_archives_round_trip(spark, tmp_path):
    same, long = "s" * 100, "é" * 200_000
    rows = [(4, "http://a/ b", same), (2, None, same), (3, "http://c", same), (5, "http://d", "short"), (6, "http://e", "short"),
            (7, "http://f", None), (None, "http://g", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    packages = write_archives(pages, str(tmp_path / "out"))
    got = {g.page_id: g for g in read_archives(packages).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        g = got[page_id]
        assert (g.payload_bytes, g.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (g.record_type, g.refers_to) == (("revisit", 2) if page_id in (3, 4) else ("response", None))
        assert g.payload == (payload if g.record_type == "response" else b"")
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("one", b"1" * 50)
        z.writestr("two", b"2" * 60)
    package = ZipPackage(str(tmp_path / "a.zip"))
    assert (package.read("one"), package.read("two")) == (b"1" * 50, b"2" * 60)
