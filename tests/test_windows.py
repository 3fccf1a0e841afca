from pyspark.sql import functions as F
from panecraft.operators.windows import windowed_aggregate
from panecraft.plans.sales import product_sessions, store_window_profit

from .helpers import keyed_rows, ts


def _windows(df):
    return sorted((r.window_start, r.window_end, r.profit) for r in df.collect())


def test_tumbling_edges(spark):
    rows = keyed_rows(spark, [(1, 0, "S", 1), (2, 19.999999, "S", 2), (3, 20, "S", 4)])
    assert _windows(store_window_profit(rows, 20)) == [(ts(0), ts(20), 3), (ts(20), ts(40), 4)]


def test_sliding_three_windows(spark):
    rows = keyed_rows(spark, [(1, 25, "S", 1)])
    assert _windows(store_window_profit(rows, 30, 10)) == [
        (ts(0), ts(30), 1), (ts(10), ts(40), 1), (ts(20), ts(50), 1)]


def test_session_gap_is_strict(spark):
    rows = keyed_rows(spark, [(1, 0, "P", 1), (2, 2, "P", 2), (3, 5, "P", 4)], key="product_id")
    got = sorted((r.window_start, r.window_end, r.n_rows, r.profit) for r in product_sessions(rows).collect())
    assert got == [(ts(0), ts(5), 2, 3), (ts(5), ts(8), 1, 4)]


def test_session_merges_out_of_order_rows(spark):
    rows = keyed_rows(spark, [(1, 0, "P", 1), (2, 4, "P", 2), (3, 2, "P", 4)], key="product_id")
    got = [(r.window_start, r.window_end, r.n_rows) for r in product_sessions(rows).collect()]
    assert got == [(ts(0), ts(7), 3)]


def test_session_copies_and_null_key(spark):
    rows = keyed_rows(spark, [(1, 0, None, 1), (1, 0, None, 1), (2, 3, None, 2), (3, 2.999999, "P", 5),
                              (4, 5.999998, "P", 6)], key="product_id")
    got = sorted(((r.product_id or ""), r.window_start, r.n_rows, r.profit) for r in product_sessions(rows).collect())
    assert got == [("", ts(0), 2, 2), ("", ts(3), 1, 2), ("P", ts(2.999999), 2, 11)]


def test_session_matches_sorted_scan(spark):
    # a long busy key: many buckets, sessions spanning bucket edges
    import random
    rnd = random.Random(7)
    t, rows = 0.0, []
    for i in range(3000):
        t += rnd.choice([0.0, 0.4, 1.1, 2.9, 2.999999, 3.0, 3.5, 10.0])
        rows.append((i, round(t, 6), "K" if i % 5 else "L", 1))
    df = keyed_rows(spark, rows, key="product_id")
    got = sorted((r.product_id, r.window_start, r.window_end, r.n_rows) for r in product_sessions(df).collect())
    expected = []
    for key in ("K", "L"):
        times = sorted(p for _, p, k, _ in rows if k == key)
        start, last, n = times[0], times[0], 1
        for x in times[1:]:
            if round((x - last) * 1e6) >= 3_000_000:
                expected.append((key, ts(start), ts(last + 3), n))
                start, n = x, 0
            last, n = x, n + 1
        expected.append((key, ts(start), ts(last + 3), n))
    assert got == sorted(expected)


def test_windowed_aggregate_on_stream_plan(spark):
    rows = keyed_rows(spark, [(1, 0, "S", 1)])
    out = windowed_aggregate(rows, ["store_id"], "publish_ts", 20, [F.count(F.lit(1)).alias("n")])
    assert out.columns == ["store_id", "window_start", "window_end", "n"]
