"""Streaming jobs: exactly-once across restarts, quarantine laws, live windows equal batch windows."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from panecraft.plans.feeds import SALES_ROW_COLS
from panecraft.plans.game import merge_running_wins, running_win_panes
from panecraft.streaming import live

from .compare import data_dir, rows_of


def _split_feed(name, parts=2):
    """Copy a feed into a fresh folder as ``parts`` files, in publish order."""
    pdf = pd.read_parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).sort_values(["publish_ts", "seq"])
    folder = tempfile.mkdtemp(prefix="feed-")
    size = -(-len(pdf) // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        files.append((path, pdf.iloc[i * size:(i + 1) * size]))
    return folder, files, pdf


def _write(pdf, path):
    pdf.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _same(a, b):
    return rows_of(a.toPandas()) == rows_of(b.toPandas())


def _closing_message(pdf):
    # made up for the test: one valid sale a day after the feed ends, to close every window
    t = pdf["publish_ts"].max() + pd.Timedelta(days=1)
    line = b"STR_CLOSE,Mumbai,PR_CLOSE,Toys,1,1,2,0\r\n"
    return pd.DataFrame({"msg_id": ["close"], "publish_ts": [t], "seq": [10 ** 12], "value": [line]})


def test_running_wins_upsert_is_idempotent(spark):
    battles = spark.read.parquet(os.path.join(data_dir("sf0.001"), "game_battles.parquet"))
    panes = running_win_panes(battles, clock=F.lit(dt.datetime(2026, 1, 2))).cache()
    folder = tempfile.mkdtemp()
    early = panes.where(F.col("pane_index") == 0)
    table = merge_running_wins(spark, early, folder)
    table = merge_running_wins(spark, panes, folder)
    once = table.read()
    merge_running_wins(spark, early, folder)
    merge_running_wins(spark, panes, folder)
    twice = table.read()
    assert _same(once, twice)
    assert once.count() == panes.select("scope", "id", "name", "window_start").distinct().count()
    totals = once.groupBy("scope").agg(F.sum("wins").alias("w")).collect()
    assert all(r.w == battles.count() for r in totals)


def _pane_key(df):
    return df.select("store_id", "window_start", "pane_index", "n_rows", "profit")


def _set_clock(value, second):
    """Replace the till clock (last field) of a valid-looking sales line."""
    try:
        line = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return value
    body = line.rstrip("\r\n")
    fields = body.split(",")
    if len(fields) != 8:
        return value
    fields[7] = str(second)
    return (",".join(fields) + line[len(body):]).encode("utf-8")
