"""Near duplicates, repetition rules, decontamination and licences on small made-up texts."""

import random
from importlib.resources import files

import numpy as np

from panecraft.llm.components import connected_components
from panecraft.llm.decontamination import find_benchmark_items, without_benchmark_items
from panecraft.llm.licences import find_notices, scan_licences
from panecraft.llm.near_duplicates import SKETCH_LONGS, SKETCH_MINIMA, _likely, near_duplicates, without_near_duplicates
from panecraft.llm.repetition import longest_repeats, passing_rules, text_rules
from panecraft.llm.wordhash import hash_words


def invented(r, n):
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


def brute_force(rows):
    sets, parent = {}, {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
        parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_near_duplicates_match_all_pairs(documents):
    r = random.Random(8)
    rows = []
    for _ in range(12):
        base = invented(r, r.choice([3, 40, 120]))
        for _ in range(r.randint(1, 9)):
            text = list(base)
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = "changed"
            rows.append((len(rows) * 3 + 1, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, rows[0][1].upper()), (1004, "word")]
    want = brute_force(rows)
    got = near_duplicates(documents(rows + [rows[0], (None, rows[0][1])])).collect()
    assert len(got) == len(rows) + 2
    assert {g.doc_id: (g.n_shingles, g.component_id) for g in got if g.doc_id is not None} == want
    kept = without_near_duplicates(documents(rows))
    assert kept.columns == ["doc_id", "text", "score", "id"]
    assert {k.doc_id for k in kept.collect()} == {i for i, (_, c) in want.items() if i == c}
    assert near_duplicates(documents([])).count() == 0


def test_sketches_rule_out_hardly_any_pair_at_the_threshold(spark):
    # Of a pair at 0.75, each minimum differs in 0, 1 or 2 bits with these chances.
    chances = np.ones(1)
    for _ in range(SKETCH_MINIMA):
        chances = np.convolve(chances, [0.8125, 0.125, 0.0625])

    def sketch(bits):
        return [max(0, min(60, bits - 60 * k)) for k in range(SKETCH_LONGS)]
    rows = [(n, [0] * SKETCH_LONGS, [(1 << b) - 1 for b in sketch(n)]) for n in range(200, 500)]
    pairs = spark.createDataFrame(rows, "n int, x array<long>, y array<long>")
    most = max(r.n for r in pairs.where(_likely("x", "y", 75)).collect())
    assert chances[most + 1:].sum() < 2e-6


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(900, 901), (901, 900), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {k: 0 for k in range(201)} | {900: 900, 901: 900}


def test_longest_repeats_match_every_pair_of_words():
    r = random.Random(3)
    for _ in range(40):
        texts = [" ".join(r.choices("abc", k=r.randint(0, 30))).encode() for _ in range(4)]
        want = []
        for text in texts:
            w = text.split()
            for i in range(len(w)):
                want.append(max([0] + [next((n for n in range(len(w)) if i + n >= len(w) or j + n >= len(w) or w[i + n] != w[j + n]), 0)
                                       for j in range(len(w)) if j != i]))
        assert longest_repeats(hash_words(texts)).tolist() == want


def test_rules_reject_short_and_repetitive_texts(documents):
    r = random.Random(5)
    clean, passage = invented(r, 200), invented(r, 60)
    rows = [(1, " ".join(clean)), (2, " ".join(clean[:20])), (3, " ".join(passage * 2 + clean[:20])), (4, None), (5, "a " * 4000)]
    assert {m.doc_id: m.kept for m in text_rules(documents(rows)).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    kept = passing_rules(documents(rows)).collect()
    assert [(k.doc_id, k.score) for k in kept] == [(1, "x")]
    assert text_rules(documents([])).count() == 0


def test_changed_numbers_and_names_are_still_found(spark, documents):
    item = "If the farmer Karl has 12 kg of apples and sells 5 kg of them to Karl again then what weight is left at noon"
    same = item.replace("12", "40").replace("5", "9").replace("Karl", "Berta")
    rows = [(1, "Some words before it, " + same + ". And after."), (2, "nothing of the kind here at all, my friend"), (3, None),
            (4, ""), (None, item), (1, "Some words before it, " + same + ". And after.")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = find_benchmark_items(documents(rows), items).collect()
    assert [(f.doc_id, f.item_id) for f in found] == [(1, 7)]
    assert {k.doc_id for k in without_benchmark_items(documents(rows), items).collect()} == {2, 3, 4, None}
    assert find_benchmark_items(documents([]), items).count() == 0


def test_worksheets_that_repeat_an_item_are_found(spark, documents):
    item = "if the farmer Karl has 12 apples and sells 5 of them to Karl again then what number of them is left at noon"

    def sheet(*values):
        return " ".join(item.replace("12", a).replace("5", b).replace("Karl", name) + " ?" for a, b, name in values)
    rows = [(1, sheet(("40", "9", "Berta"), ("31", "8", "Otto"), ("77", "6", "Emil"), ("58", "3", "Frieda"))),
            (2, sheet(("12", "5", "Karl"), ("31", "8", "Otto"), ("77", "6", "Emil"), ("58", "3", "Frieda")))]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(f.doc_id, f.item_id) for f in find_benchmark_items(documents(rows), items).collect()} == {(1, 7), (2, 7)}


def test_names_that_open_sentences_may_change(spark, documents):
    item = "Tom has 5 red apples. Tom gives 2 apples to Ann. Tom buys 7 more apples. How many apples has Tom now?"
    rows = [(1, item.replace("Tom", "Ben")), (2, item.lower()), (3, "ALL OF THIS IS WRITTEN IN CAPITALS AND SAYS NOTHING")]
    items = spark.createDataFrame([(7, item), (8, "WHAT IS THE NAME OF THE LONGEST RIVER HERE")], "item_id long, text string")
    assert {(f.doc_id, f.item_id) for f in find_benchmark_items(documents(rows), items).collect()} == {(1, 7), (2, 7)}


def test_short_items_are_found_as_they_are(spark, documents):
    rows = [(1, "Quiz. What is the capital of France? Paris."), (2, "what is the CAPITAL, of France"), (3, "the capital of France is what it is"), (4, "Yes")]
    items = spark.createDataFrame([(7, "What is the capital of France?"), (8, "Yes")], "item_id long, text string")
    assert {(f.doc_id, f.item_id) for f in find_benchmark_items(documents(rows), items).collect()} == {(1, 7), (2, 7)}


def test_licence_notices(documents):
    rows = [(1, "Some text.\nreleased under the MIT license\nmore"), (2, "the license of the driver was released"), (3, None),
            (4, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
                "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nint x;")]
    assert {(f.doc_id, f.licence) for f in scan_licences(documents(rows)).collect()} == {(1, "MIT"), (4, "GPL-3.0")}
    assert {f.doc_id for f in scan_licences(documents(rows)).collect()} == {1, 4}
    assert scan_licences(documents([])).count() == 0


def test_licences_are_found_inside_lines_and_told_apart():
    lines = (files("panecraft.llm") / "licence_texts.txt").read_text("utf-8").splitlines()
    named = [line.split(": ", 1) for line in lines]
    around = "some words of no meaning at all " * 20
    # The copyright line is made up for this test.
    texts = ["Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0."] + [around + text + " " + around for _, text in named]
    found = find_notices([t.encode() for t in texts])
    assert sorted(found) == [(k, name) for k, name in enumerate(["Apache-2.0"] + [name for name, _ in named])]


def test_licences_in_typographic_quotes_and_many_headers():
    texts = ["Released under the \u201cMIT License\u201d.", "Licensed under the Apache License, Version 2.0.\n" * 4000]
    assert sorted(find_notices([t.encode() for t in texts])) == [(0, "MIT"), (1, "Apache-2.0")]
