"""Store profit published on the wall clock, whether or not further sales arrive.

A pane opens at a sale and is published at its 5th sale, 10 seconds later, or when
its window's end has come, whichever is first. The operator keeps the open pane of
each store and window and sets a timer for it; Spark runs a micro-batch for due timers
even when the feed is silent. Sales of a window that is over are published in the
micro-batch that reads them, so a recorded feed needs no waiting.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..functions.timecols import MICROS
from ..plans.feed_jobs import profit_sales_parser
from ..plans.feeds import SALES_ROW_COLS
from ..plans.sales import PANE_COUNT, PANE_DELAY_S, STORE_LABEL, STORE_WINDOW_S, valid_sales
from ..session import join_path, new_run_dir, path_exists
from ..sources.sinks import Topic, read_batches
from ..sources.streams import Feed, read_message_stream
from ..sources.tables import table_path
from .landing import landed_valid, start_landing
from .live import emit_to
from .runner import with_trigger

#: How long a window's last pane number is remembered after a sale of it: later ones are numbered from 0 again.
REMEMBERED_S = 7 * 86400
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _pane_processor(size_s: int, count_n: int, delay_s: float, remembered_s: int) -> StatefulProcessor:
    """The operator of one store and window, built here so that it travels to the workers by value."""
    delay_ms, names = int(delay_s * 1000), ["store_id", "__wi", "pane_index", "n_rows", "profit"]

    class Panes(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.open = handle.getValueState("open", "n long, profit long, due long")
            self.index = handle.getValueState("index", "next long", remembered_s * 1000)

        def _published(self, key, panes: list[tuple[int, int]]) -> pd.DataFrame:
            first = self.index.get()[0] if self.index.exists() else 0
            self.index.update((first + len(panes),))
            return pd.DataFrame([(*key, first + k, n, v) for k, (n, v) in enumerate(panes)], columns=names)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            held, profit, due = self.open.get() if self.open.exists() else (0, 0, None)
            waiting = due
            for frame in rows:
                values, at, panes = frame["profit"].to_numpy(np.int64), 0, []
                while at < len(values):
                    if held == 0:
                        due = min(now + delay_ms, (int(key[1]) + 1) * size_s * 1000)
                    some = values[at:at + count_n - held]
                    at, held, profit = at + len(some), held + len(some), profit + int(some.sum())
                    if held == count_n:
                        panes.append((held, profit))
                        held, profit, due = 0, 0, None
                if panes:
                    yield self._published(key, panes)
            if held and due <= now:
                yield self._published(key, [(held, profit)])
                held, profit, due = 0, 0, None
            if waiting is not None and waiting != due:
                self.handle.deleteTimer(waiting)
            if not held:
                self.open.clear()
            else:
                self.open.update((held, profit, due))
                if waiting != due:
                    self.handle.registerTimer(due)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            if self.open.exists():
                held, profit, _ = self.open.get()
                self.open.clear()
                yield self._published(key, [(held, profit)])

        def close(self) -> None:
            pass

    return Panes()


def wall_clock_panes(sales: DataFrame, size_s: int = STORE_WINDOW_S, count_n: int = PANE_COUNT,
                     delay_s: float = PANE_DELAY_S, remembered_s: int = REMEMBERED_S) -> DataFrame:
    """Panes of streamed sales (``store_id``, ``publish_ts``, ``profit``), each sale in exactly one."""
    size = size_s * MICROS
    schema = T.StructType([T.StructField("store_id", T.StringType())] + [
        T.StructField(c, T.LongType()) for c in ("__wi", "pane_index", "n_rows", "profit")])
    rows = sales.select("store_id", F.floor(F.unix_micros("publish_ts") / size).cast("long").alias("__wi"), "profit")
    panes = rows.groupBy("store_id", "__wi").transformWithStateInPandas(
        statefulProcessor=_pane_processor(size_s, count_n, delay_s, remembered_s), outputStructType=schema,
        outputMode="Append", timeMode="ProcessingTime")
    return panes.select("store_id", F.timestamp_micros(F.col("__wi") * size).alias("window_start"),
                        F.timestamp_micros((F.col("__wi") + 1) * size).alias("window_end"),
                        "pane_index", "n_rows", "profit")


def start_wall_clock_panes(spark: SparkSession, source: Feed | str, run_dir: str, trigger: str | None = "1 second",
                           max_files_per_trigger: int | None = None, topic: Topic | None = None,
                           delay_s: float = PANE_DELAY_S) -> list[StreamingQuery]:
    """Publish store profit live: a pane every 5 sales or 10 s, at its window's end at the latest.

    Rejected lines are quarantined by the landing query. Each pane is a row of the results
    folder and a message such as ``('STR_2', 1454, 'Store Profit')``.
    """
    landing = start_landing(spark, source, join_path(run_dir, "landing"), profit_sales_parser(), SALES_ROW_COLS,
                            trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    messages = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    sales = valid_sales(profit_sales_parser()(messages).where(F.col("__reason").isNull()))
    writer = (wall_clock_panes(sales, delay_s=delay_s).writeStream.outputMode("append")
              .foreachBatch(emit_to(run_dir, ["store_id", "profit", F.lit(STORE_LABEL)],
                                    ["store_id", "window_start", "pane_index"], topic))
              .option("checkpointLocation", join_path(run_dir, "checkpoint", "panes")))
    # Timers need the RocksDB state store; a query keeps the settings it was started with.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        return [landing, with_trigger(writer, trigger).start()]
    finally:
        spark.conf.set(PROVIDER, before)


def published_panes(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published panes added up per store and window."""
    return read_batches(spark, join_path(run_dir, "results")).groupBy("store_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_panes"), F.sum("n_rows").alias("n_rows"), F.sum("profit").alias("profit"))


def _published_sales(spark: SparkSession, run_dir: str) -> int:
    folder = join_path(run_dir, "results")
    if not path_exists(spark, folder):
        return 0
    return read_batches(spark, folder, "n_rows long").agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]


def live_store_panes_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the live job over a recorded feed until every sale is published; then add up each window's panes."""
    run, source = run_dir or new_run_dir(spark, "live_store_panes_feed"), table_path(data_dir, "shop_feed")
    landing, panes = start_wall_clock_panes(spark, source, run)
    landing.processAllAvailable()
    sales = landed_valid(spark, join_path(run, "landing")).count()
    # A query with timers never counts as finished: stop it once each sale is in a pane.
    while panes.isActive and _published_sales(spark, run) < sales:
        time.sleep(0.5)
    for query in (landing, panes):
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return published_panes(spark, run)
