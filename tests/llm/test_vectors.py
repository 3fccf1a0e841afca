"""Vector codes and clusters compared with plain loops, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from panecraft.llm.clustering import cluster_vectors
from panecraft.llm.vector_codes import compress_vectors


def made_up(seed, n, dims, spread=0.3):
    r = random.Random(seed)
    centres = [[r.uniform(-1, 1) for _ in range(dims)] for _ in range(6)]
    return [(i * 7 + 1, [x + r.gauss(0, spread) for x in r.choice(centres)]) for i in range(n)]


def odd_rows(dims):
    return [(5000, None), (5001, [None] + [0.0] * (dims - 1)), (5002, [math.nan] * dims), (5003, [math.inf] * dims), (5004, [])]


@pytest.fixture
def table(spark):
    def build(rows, kind="float"):
        return spark.createDataFrame([(i, v, "x", 1) for i, v in rows],
                                     f"vec_id long, embedding array<{kind}>, code string, cluster int")
    return build


def integers(vector):
    return [math.floor(1024 * float(np.float32(x))) for x in vector]


def gap(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, integers(v)) for i, v in rows)
    width = len(kept[0][1]) // parts
    out = {i: ["", 0] for i, _ in kept}
    books = []
    for p in range(parts):
        pieces = [(i, v[p * width:(p + 1) * width]) for i, v in kept]
        book = [v for _, v in pieces[:entries]]
        for turn in range(rounds + 1):
            near = [min(range(len(book)), key=lambda e: (gap(v, book[e]), e)) for _, v in pieces]
            if turn < rounds:
                for e in set(near):
                    mine = [v for (_, v), n in zip(pieces, near) if n == e]
                    book[e] = [sum(c) // len(mine) for c in zip(*mine)]
        for (i, v), n in zip(pieces, near):
            out[i][0] += f"{n:02x}"
            out[i][1] += gap(v, book[n])
        books.append(book)
    return {i: tuple(o) for i, o in out.items()}, books


def test_codes_match_plain_loops(table):
    rows = made_up(1, 300, 8)
    want, books = plain_codes(rows, 4, 16, 4)
    coded, codebook = compress_vectors(table(rows + odd_rows(8) + [(6000, [0.5] * 4)]), entries=16)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == want
    assert codebook.tolist() == [sum((book[e] for book in books), []) for e in range(16)]


def test_codes_of_few_huge_or_no_vectors(table):
    coded, codebook = compress_vectors(table([(1, [3e38] * 8), (2, [-3e38] * 8), (None, [0.0] * 8), (2, [-3e38] * 8)]))
    assert len(codebook) == 4
    assert sorted((r.id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert compress_vectors(table(odd_rows(8)))[0].count() == 0


def plain_clusters(rows, k, rounds, seed=3):
    kept = [(i, integers(v)) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        near = [min(range(len(centroids)), key=lambda c: (gap(v, centroids[c]), c)) for _, v in kept]
        if turn < rounds:
            for c in set(near):
                mine = [v for (_, v), n in zip(kept, near) if n == c]
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (n, gap(v, centroids[n])) for (i, v), n in zip(kept, near)}, centroids


@pytest.mark.parametrize("spread", [0.02, 0.6])
def test_clusters_match_plain_loops(table, spread):
    rows = made_up(2, 400, 8, spread)
    want, centroids = plain_clusters(rows, 8, 10)
    found, got = cluster_vectors(table(rows + odd_rows(8) + [(6000, [0.5] * 4)]), dims=8)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == want
    assert got.tolist() == centroids


def test_clusters_of_equal_few_huge_or_no_vectors(table):
    same = [(i, [0.25] * 8) for i in range(20)] + [(None, [0.25] * 8)]
    assert {(r.cluster, r.distance) for r in cluster_vectors(table(same), dims=8)[0].collect()} == {(0, 0)}
    found, centroids = cluster_vectors(table([(1, [3e38] * 8), (2, [-3e38] * 8)]), dims=8)
    assert len(centroids) == 2 and sorted(r.distance for r in found.collect()) == [0, 0]
    assert cluster_vectors(table(odd_rows(8)), dims=8)[0].count() == 0
