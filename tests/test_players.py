"""Streaks and strength against plain loops and a directly solved system; medians against sorting."""

import random

import numpy as np
import pytest

from panecraft.operators.medians import exact_medians
from panecraft.plans.cities import filter_losses
from panecraft.plans.players import retention, strength_ranks, win_streaks
from panecraft.plans.prices import overpriced

from .helpers import ats, sales_rows, ts

COLUMNS = "seq long, publish_ts timestamp, winner_id string, loser_id string"


def random_battles(seed, n, players):
    """(seq, second, winner, loser); the first player takes part in a third of all, some against themselves."""
    rnd = random.Random(seed)
    pick = lambda: "P0" if rnd.random() < 0.2 else f"P{rnd.randrange(players)}"
    return [(i, rnd.randrange(n // 2), pick(), pick()) for i in range(n)]


def frame(spark, battles):
    return spark.createDataFrame([(i, ats(s), w, l) for i, s, w, l in battles], COLUMNS)


def plain_streaks(battles):
    runs = {}
    for _, second, winner, loser in sorted(set(battles), key=lambda b: (b[1], b[0])):
        if winner != loser:
            runs.setdefault(winner, [[]])[-1].append(second)
            runs.setdefault(loser, [[]]).append([])
    best = {p: max(r, key=len) for p, r in runs.items()}
    return {(p, len(b), ts(b[0]), ts(b[-1]), len(runs[p][-1])) for p, b in best.items() if b}


@pytest.mark.parametrize("slice_s", [1, 60, 100000])
def test_streaks_match_a_plain_loop(spark, slice_s):
    battles = random_battles(slice_s, 1200, 40)
    got = win_streaks(frame(spark, battles + battles[:50]), slice_s).collect()
    assert len(got) == len({r.player_id for r in got})
    assert {tuple(r) for r in got} == plain_streaks(battles)


def test_strength_matches_the_solved_system(spark):
    battles = random_battles(5, 300, 60) + [(1000, 1, "new", "P1"), (1001, 2, "top", "new"), (1002, 2, "alone", "alone")]
    real = [b for b in battles if b[2] != b[3]]
    names = sorted({p for b in real for p in b[2:]})
    at, n = {p: i for i, p in enumerate(names)}, len(names)
    wins = np.zeros((n, n))
    for _, _, winner, loser in real:
        wins[at[winner], at[loser]] += 1
    lost = wins.sum(0)
    passed = np.where(lost > 0, wins / np.maximum(lost, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.player_id: r for r in strength_ranks(frame(spark, battles + battles[:9])).collect()}
    assert sorted(got) == names
    for p in names:
        assert got[p].strength == pytest.approx(exact[at[p]], rel=1e-3)
        assert (got[p].n_wins, got[p].n_losses) == (wins[at[p]].sum(), lost[at[p]])
    assert sum(r.strength for r in got.values()) == pytest.approx(1)


def test_no_battles(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert win_streaks(none).count() == 0 and strength_ranks(none).count() == 0


def test_medians_match_sorting(spark):
    rnd = random.Random(3)
    groups = {"hot": [rnd.randrange(-5000, 50000) for _ in range(4001)], "one": [7], "two": [9, -2],
              "ties": [5] * 10 + [6] * 10, "far": [-(1 << 63), (1 << 63) - 1, 0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), (None, 3)]
    got = exact_medians(spark.createDataFrame(rows, "k string, v long"), "k", "v").collect()
    assert sorted(map(tuple, got)) == sorted((k, sorted(v)[(len(v) - 1) // 2]) for k, v in groups.items())


def test_overpriced_sales(spark):
    usual = [(i, i, "S", "Mumbai", "P", 1, 50, 100, 0) for i in range(3)]
    edge, typo = (8, 8, None, None, "P", 2, 50, 1000, 0), (9, 9, None, None, "P", None, 50, 1001, 0)
    free = [(20 + i, 1, "S", "Mumbai", "F", 1, 0, price, 0) for i, price in enumerate((0, 0, 500))]
    got = overpriced(sales_rows(spark, usual + [edge, typo, typo] + free)).collect()
    assert [tuple(r) for r in got] == [(9, ts(9), None, "P", 1001, 100, None)]


def test_retention_over_days(spark):
    day = 86400
    battles = [(1, 0, "A", "B"), (1, 0, "A", "B"), (2, 5, "A", "A"), (3, day - 1, "C", "B"), (4, day, "D", "A"),
               (5, 3 * day, "D", "A"), (6, 3 * day + 1, "B", "E")]
    got = {(r.cohort_day.day, r.days_after): (r.n_cohort, r.n_active, r.retention)
           for r in retention(frame(spark, battles)).collect()}
    assert got == {(1, 0): (3, 3, 1.0), (1, 1): (3, 1, 1 / 3), (1, 3): (3, 2, 2 / 3),
                   (2, 0): (1, 1, 1.0), (2, 2): (1, 1, 1.0), (4, 0): (1, 1, 1.0)}


def test_city_filter_losses(spark):
    places = {"S1": ["Mumbai", " mumbai\u00a0", "MUMBAI", None, "Pune", "Bangalore"], "S2": ["Pune", "Mumbai", "pune"],
              "S3": ["mumbai", "Bangalore", ""], "S4": [None, " "]}
    rows = [(10 * i + j, j, store, place, "P", 1, 1, 1 + 10 ** j, 0)
            for i, (store, named) in enumerate(places.items()) for j, place in enumerate(named)]
    got = filter_losses(sales_rows(spark, rows + rows[:3])).collect()
    assert sorted(map(tuple, got)) == [("S1", "Mumbai", 2, 100001, 4, 11110), ("S3", "Bangalore", 1, 10, 2, 101)]
