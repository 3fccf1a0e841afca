"""Repeated passages compared with a plain search of all windows, on made-up texts."""

import random
import re

import numpy as np
import pytest

from panecraft.llm.passages import WINDOW, earlier_windows, remove_repeated_passages


def plain_removal(rows):
    """Word counts, removed words and kept text, by looking up every window in a dictionary."""
    docs = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = {None: float("inf")}
    first = {}
    for i, words in docs:
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at:at + WINDOW])
            first[window] = min(first.get(window, float("inf")), order.get(i, i))
    out = []
    for i, words in docs:
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at:at + WINDOW])] < order.get(i, i):
                gone.update(range(at, at + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(out, key=str)


def removed(df, **options):
    return sorted((tuple(r) for r in remove_repeated_passages(df, **options).collect()), key=str)


def made_up(seed, n):
    r = random.Random(seed)
    vocabulary = ["Wort", "über", "a", "b", "c", "naïve", "x" * 40, "the", "of", "日本"]
    shared = [" ".join(r.choices(vocabulary, k=r.randint(12, 60))) for _ in range(4)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(r.randint(0, 4)):
            parts.append(r.choice(shared) if r.random() < 0.4 else " ".join(
                w + str(r.randint(0, 99)) for w in r.choices(vocabulary, k=r.randint(1, 40))))
        rows.append((i * 3, r.choice([" ", "\n", " \t\r\n", "  "]).join(parts)))
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("options", [{}, {"block_bytes": 2000, "bucket_strings": 50}])
def test_equals_plain_search(documents, options):
    rows = made_up(5, 150)
    rows += [(7000, None), (7001, ""), (7002, " \n "), (None, rows[0][1]), (None, rows[0][1]), rows[1], rows[1],
             (rows[2][0], rows[3][1]), (7003, "w " * 500), (7004, "w " * 400), (7005, " ".join(map(str, range(12))))]
    got = removed(documents(rows), **options)
    assert got == plain_removal(rows)
    assert sum(r[2] for r in got) > 1000


def test_passage_in_most_documents(documents):
    """The edges of a passage that all share have one minimiser but different words."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{i} before{i} and {i * 7} {passage} after{i} {i * 5} then {i}") for i in range(400)]
    got = removed(documents(rows), block_bytes=5000, bucket_strings=100)
    assert got == plain_removal(rows)


def test_empty_table(documents):
    assert removed(documents([])) == []


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("panecraft.llm.passages.mix", lambda h: h % np.uint64(3))
    r = np.random.default_rng(1)
    words, at = r.integers(0, 2, 3000), np.arange(2900)
    ids = r.integers(0, 50, 2900)
    least = {}
    for a, i in zip(at, ids):
        key = tuple(words[a:a + WINDOW])
        least[key] = min(least.get(key, 99), i)
    want = [least[tuple(words[a:a + WINDOW])] < i for a, i in zip(at, ids)]
    assert earlier_windows(words, at, ids).tolist() == want
