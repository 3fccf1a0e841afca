"""Whole-result laws of the jobs, over the odd tables (nulls, repeats, dirty lines)."""

import os

import pytest
from pyspark.sql import functions as F

from panecraft.plans import daily, feeds, game, sales
from panecraft.plans.sales import valid_sales
from panecraft.sources.tables import game_battles, game_feed, shop_export, shop_feed, shop_sales

from .compare import data_dir

ODD = data_dir("odd")


def _total(df, col="profit"):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.fixture(scope="module")
def valid_total(spark):
    return _total(valid_sales(shop_sales(spark, ODD)))


def test_window_totals(spark, valid_total):
    assert _total(sales.store_profit_tumbling(spark, ODD)) == valid_total
    assert _total(sales.store_profit_sliding(spark, ODD)) == 3 * valid_total
    assert _total(sales.product_profit_sessions(spark, ODD)) == valid_total
    union = sales.product_and_store_profit(spark, ODD)
    for label in ("Product Profit", "Store Profit"):
        assert _total(union.where(F.col("label") == label)) == valid_total


@pytest.mark.parametrize("job", ["store_panes_count_or_delay", "store_panes_early_ontime",
                                 "store_panes_every_n_rows"])
def test_discarding_panes_add_up_to_windows(spark, job):
    panes = getattr(sales, job)(spark, ODD).groupBy("store_id", "window_start").agg(
        F.sum("profit").alias("p"), F.sum("n_rows").alias("n"))
    windows = sales.store_profit_tumbling(spark, ODD)
    joined = windows.join(panes, [windows.store_id.eqNullSafe(panes.store_id),
                                  windows.window_start == panes.window_start], "full")
    assert joined.where(~F.col("profit").eqNullSafe(F.col("p"))).count() == 0


def test_accumulating_last_pane_is_window_total(spark):
    acc = sales.store_panes_accumulating(spark, ODD)
    last = acc.groupBy("store_id", "window_start").agg(F.max_by("profit", "pane_index").alias("p"),
                                                       F.max_by("n_rows", "pane_index").alias("n"))
    assert _total(last, "p") == _total(sales.store_profit_tumbling(spark, ODD))
    bad = (acc.groupBy("store_id", "window_start")
              .agg(F.sort_array(F.collect_list(F.struct("pane_index", "n_rows"))).alias("s"))
              .where(F.exists("s", lambda x: x.n_rows <= 0)))
    assert bad.count() == 0


def test_count_or_delay_pane_sizes(spark):
    panes = sales.store_panes_count_or_delay(spark, ODD)
    assert panes.where((F.col("n_rows") < 1) | (F.col("n_rows") > 5)).count() == 0
    assert panes.where((F.col("n_rows") == 5) & (F.col("timing") != "EARLY")).count() == 0


def test_product_sessions_do_not_overlap(spark):
    s = sales.product_profit_sessions(spark, ODD)
    from pyspark.sql import Window
    w = Window.partitionBy("product_id").orderBy("window_start")
    # the previous session of a product ends at or before the next one starts
    prev = s.withColumn("prev_end", F.lag("window_end").over(w))
    assert prev.where(F.col("prev_end") > F.col("window_start")).count() == 0


def test_game_counts_add_up(spark):
    n = game_battles(spark, ODD).count()
    assert _total(game.points_distribution(spark, ODD), "n_battles") == n
    wins = game.wins_tumbling(spark, ODD)
    for scope in ("Player", "Team"):
        assert _total(wins.where(F.col("scope") == scope), "wins") == n
    stats = game.player_session_stats(spark, ODD)
    assert _total(stats, "n_battles") == 2 * n


def test_valid_and_rejected_cover_every_message(spark):
    for feed, parse in (("shop_feed", feeds.parsed_sales_messages), ("game_feed", feeds.parsed_battle_messages)):
        messages = (shop_feed if feed == "shop_feed" else game_feed)(spark, ODD)
        parsed = parse(messages)
        valid = parsed.where(F.col("__reason").isNull()).count()
        rejected = feeds.rejected_rows(parsed).count()
        assert valid + rejected == messages.count()
    lines = shop_export(spark, ODD)
    first_lines = lines.where(F.col("line_no") == 1).count()
    assert (feeds.scan_shop_export(spark, ODD).count() + feeds.shop_export_rejects(spark, ODD).count()
            + first_lines) == lines.count()


def test_feed_quality_counts(spark):
    q = feeds.feed_quality_minutely(spark, ODD)
    assert q.where(F.col("n_valid") + F.col("n_bad_utf8") + F.col("n_field_count") + F.col("n_not_integer")
                   != F.col("n_messages")).count() == 0
    shop = q.where(F.col("feed") == "shop")
    assert _total(shop, "n_messages") == shop_feed(spark, ODD).count()


def test_daily_totals(spark):
    counted = shop_sales(spark, ODD).where(
        F.col("pieces_sold").isNotNull() & F.col("buy_rate").isNotNull() & F.col("sell_price").isNotNull())
    n = counted.count()
    assert _total(daily.store_daily_summary(spark, ODD), "n_sales") == n
    assert _total(daily.category_profit_daily(spark, ODD), "n_sales") == n


def test_fail_fast_landing(spark, tmp_path):
    parsed = feeds.parsed_sales_messages(shop_feed(spark, ODD))
    with pytest.raises(feeds.RejectedLinesError):
        feeds.land(parsed, feeds.SALES_ROW_COLS, os.path.join(tmp_path, "v"), os.path.join(tmp_path, "r"),
                   on_error="fail")
    assert not os.path.exists(os.path.join(tmp_path, "v"))


def test_cli_runs_a_job(tmp_path):
    from panecraft.cli import find_job
    assert find_job("store_profit_tumbling") is sales.store_profit_tumbling
