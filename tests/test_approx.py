"""Approximate statistics stay within their stated error of the exact answer."""

import math

from panecraft.plans import daily, game

from .compare import data_dir, duck


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= tol * n + 1e-9


def test_battle_time_quantiles(spark):
    d = data_dir("odd")
    got = {r.game_id: r for r in game.battle_time_quantiles_approx(spark, d).collect()}
    rows = duck(d).execute("SELECT game_id, battle_time FROM game_battles WHERE battle_time IS NOT NULL").fetchall()
    by_game = {}
    for g, t in rows:
        by_game.setdefault(g, []).append(t)
    assert set(got) == set(by_game)
    for g, vals in by_game.items():
        assert got[g].n_battles == len(vals)
        assert _rank_ok(vals, got[g].bt_p50, 0.5) and _rank_ok(vals, got[g].bt_p95, 0.95)


def test_event_lag_quantiles(spark):
    d = data_dir("odd")
    got = {r.store_id: r for r in daily.event_lag_quantiles_approx(spark, d).collect()}
    rows = duck(d).execute("SELECT store_id, epoch_us(publish_ts) // 1000000 - unix_timestamp FROM shop_sales "
                           "WHERE unix_timestamp IS NOT NULL").fetchall()
    by_store = {}
    for s, lag in rows:
        by_store.setdefault(s, []).append(lag)
    assert set(got) == set(by_store)
    for s, vals in by_store.items():
        r = got[s]
        assert r.n_rows == len(vals)
        assert all(_rank_ok(vals, v, q) for v, q in [(r.lag_p50, .5), (r.lag_p90, .9), (r.lag_p99, .99)])


def test_distinct_products(spark):
    d = data_dir("odd")
    got = {(r.store_id, r.day): r for r in daily.distinct_products_store_day_approx(spark, d).collect()}
    exact = duck(d).execute(
        "SELECT store_id, CAST(publish_ts AS DATE), count(*), count(DISTINCT product_id) FROM "
        "(SELECT DISTINCT * FROM shop_sales) GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for store, day, n, k in exact:
        r = got[(store, day)]
        assert r.n_rows == n
        assert abs(r.n_products - k) <= 0.05 * k and (r.n_products == 0) == (k == 0)


def test_distinct_players(spark):
    d = data_dir("odd")
    got = {(r.team_id, r.day): r for r in game.distinct_players_team_day_approx(spark, d).collect()}
    exact = duck(d).execute(
        "WITH b AS (SELECT DISTINCT * FROM game_battles), a AS (SELECT winner_team_id AS t, winner_id AS p, publish_ts FROM b "
        "UNION ALL SELECT loser_team_id, loser_id, publish_ts FROM b) "
        "SELECT t, CAST(publish_ts AS DATE), count(*), count(DISTINCT p) FROM a GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for team, day, n, k in exact:
        r = got[(team, day)]
        assert r.n_appearances == n
        assert abs(r.n_players - k) <= 0.05 * k
