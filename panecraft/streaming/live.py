"""Live windowed jobs: append-mode streaming aggregations over message feeds.

Each job is two streaming queries over the same feed. One lands it (valid
rows and quarantine, see :mod:`.landing`). The other parses the feed, keeps
the valid lines, sets a watermark on publish time and aggregates per key and
window. In append mode a window is emitted exactly once, when the watermark
passes its end. Every emitted micro-batch is written to a results folder and
published as tuple-text messages from the written rows, in ``batch=<id>``
folders so that a replayed batch replaces its own output. The feed and the topic
can be folders or a broker, see :class:`..sources.streams.Feed` and
:class:`..sources.sinks.Topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.encoding import tuple_message
from ..functions.timecols import utc_text
from ..operators.sessions import session_window_column, strict_session_end
from ..plans.feed_jobs import battle_parser, profit_sales_parser, publish
from ..plans.feeds import BATTLE_ROW_COLS, SALES_ROW_COLS
from ..plans.game import (SCORE_KEY, SESSION_GAP_S, WINS_PANE_COUNT, WINS_PANE_DELAY_S, WINS_WINDOW_S,
                          scored, wins)
from ..plans.sales import (PANE_COUNT, PANE_DELAY_S, PRODUCT_LABEL, PRODUCT_SESSION_GAP_S, STORE_LABEL,
                           STORE_WINDOW_S, store_window_profit, valid_sales)
from ..session import join_path, new_run_dir
from ..sources.sinks import Topic, batch_path, read_batches, write_batch
from ..sources.streams import Feed, read_message_stream
from ..sources.tables import table_path
from .landing import landed_valid, start_landing
from .panes import live_count_or_delay
from .runner import finish, with_trigger


def emit_to(run_dir: str, message_parts: list, key_cols: list[str], topic: Topic | None = None):
    """A batch handler that writes results and publishes messages made from what it wrote."""
    results_dir, topic = join_path(run_dir, "results"), topic or Topic()

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, results_dir, batch_id)
        written = batch.sparkSession.read.schema(batch.schema).parquet(batch_path(results_dir, batch_id))
        topic.publish(written.withColumn("value", tuple_message(*message_parts)), key_cols, run_dir, batch_id)
    return emit


def _start(agg: DataFrame, run_dir: str, emit, trigger) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("append").foreachBatch(emit)
                 .option("checkpointLocation", join_path(run_dir, "checkpoint", "windows")))
    return with_trigger(writer, trigger).start()


def _valid_sales_stream(spark, source, max_files_per_trigger, delay):
    msgs = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    parsed = profit_sales_parser()(msgs)
    return valid_sales(parsed.where(F.col("__reason").isNull())).withWatermark("publish_ts", delay)


def start_store_profit(spark: SparkSession, source: Feed | str, run_dir: str, size_s: int = STORE_WINDOW_S,
                       slide_s: int | None = None, watermark_delay: str = "0 seconds",
                       trigger: str | None = None, max_files_per_trigger: int | None = None,
                       topic: Topic | None = None) -> list[StreamingQuery]:
    """Store profit per tumbling (or sliding) window of publish time, emitted at window close."""
    landing = start_landing(spark, source, join_path(run_dir, "landing"), profit_sales_parser(),
                            SALES_ROW_COLS, trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    valid = _valid_sales_stream(spark, source, max_files_per_trigger, watermark_delay)
    agg = store_window_profit(valid, size_s, slide_s)
    return [landing, _start(agg, run_dir, emit_to(run_dir, ["store_id", "profit"], ["store_id", "window_start"], topic),
                            trigger)]


def start_product_store_profit(spark: SparkSession, source: Feed | str, run_dir: str,
                               watermark_delay: str = "0 seconds", trigger: str | None = None,
                               max_files_per_trigger: int | None = None,
                       topic: Topic | None = None) -> list[StreamingQuery]:
    """Product sessions (3 s gap) unioned with store 20 s windows, in one append-mode query."""
    landing = start_landing(spark, source, join_path(run_dir, "landing"), profit_sales_parser(),
                            SALES_ROW_COLS, trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    valid = _valid_sales_stream(spark, source, max_files_per_trigger, watermark_delay)
    products = (valid.groupBy("product_id", session_window_column("publish_ts", PRODUCT_SESSION_GAP_S).alias("w"))
                     .agg(F.sum("profit").alias("profit"))
                     .select(F.col("product_id").alias("key"), F.lit(PRODUCT_LABEL).alias("label"),
                             F.col("w.start").alias("window_start"),
                             strict_session_end(F.col("w.end")).alias("window_end"), "profit"))
    stores = (store_window_profit(valid, STORE_WINDOW_S)
              .select(F.col("store_id").alias("key"), F.lit(STORE_LABEL).alias("label"),
                      "window_start", "window_end", "profit"))
    agg = products.unionByName(stores)
    return [landing, _start(agg, run_dir, emit_to(run_dir, ["key", "profit", "label"],
                                                   ["label", "key", "window_start"], topic), trigger)]


def start_session_mean_points(spark: SparkSession, source: Feed | str, run_dir: str,
                              watermark_delay: str = "0 seconds", trigger: str | None = None,
                              max_files_per_trigger: int | None = None,
                       topic: Topic | None = None) -> list[StreamingQuery]:
    """Mean battle score per game, winner, team and weapon over 30 s sessions, emitted at close.

    Battles under 10 s are quarantined by the landing query and never open or
    extend a session.
    """
    parse = battle_parser(reject_short_battles=True)
    landing = start_landing(spark, source, join_path(run_dir, "landing"), parse, BATTLE_ROW_COLS,
                            trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    msgs = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = scored(parse(msgs).where(F.col("__reason").isNull())).withWatermark("publish_ts", watermark_delay)
    agg = (valid.groupBy(*SCORE_KEY, session_window_column("publish_ts", SESSION_GAP_S).alias("w"))
                .agg(F.avg("points").alias("mean_points"))
                .select(*SCORE_KEY, F.col("w.start").alias("window_start"),
                        strict_session_end(F.col("w.end")).alias("window_end"), "mean_points"))
    key_text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in SCORE_KEY])
    return [landing, _start(agg, run_dir, emit_to(run_dir, [key_text, F.col("mean_points")],
                                                   [*SCORE_KEY, "window_start"], topic), trigger)]


def start_store_panes(spark: SparkSession, source: Feed | str, run_dir: str, count_n: int | None = PANE_COUNT,
                      delay_s: float = PANE_DELAY_S, accumulate: bool = False, once: bool = False,
                      trigger: str | None = None, max_files_per_trigger: int | None = None,
                       topic: Topic | None = None) -> list[StreamingQuery]:
    """Store panes per 20 s window, emitted live as they close.

    Defaults: a pane every 5 sales or 10 s. ``count_n=None`` gives early panes
    every 10 s and the on-time pane; ``once`` gives the one-shot pane 10 s
    after the window's first sale; ``delay_s=float("inf")`` gives a pane at
    every n-th sale plus the remainder at close.
    """
    landing = start_landing(spark, source, join_path(run_dir, "landing"), profit_sales_parser(),
                            SALES_ROW_COLS, trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    msgs = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = valid_sales(profit_sales_parser()(msgs).where(F.col("__reason").isNull()))
    panes = live_count_or_delay(valid, ["store_id"], "publish_ts", "seq", "profit", STORE_WINDOW_S,
                                count_n, delay_s, accumulate=accumulate, once=once)
    emit = emit_to(run_dir, ["store_id", "profit", F.lit(STORE_LABEL)], ["store_id", "window_start", "pane_index"], topic)
    return [landing, _start(panes, run_dir, emit, trigger)]


def start_player_team_wins(spark: SparkSession, source: Feed | str, run_dir: str,
                           trigger: str | None = None, max_files_per_trigger: int | None = None,
                       topic: Topic | None = None) -> list[StreamingQuery]:
    """Running wins per player and per team in 100 s windows, a pane every 60 wins or 30 s.

    Each valid battle is a win of its player and of its team; panes
    accumulate and are stamped with their emission time, and each is
    published as ``('<Player|Team> ,<id>,<name>', wins, '<time>')``.
    """
    parse = battle_parser()
    landing = start_landing(spark, source, join_path(run_dir, "landing"), parse, BATTLE_ROW_COLS,
                            trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    msgs = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    w = wins(parse(msgs).where(F.col("__reason").isNull())).withColumn("__one", F.lit(1))
    panes = live_count_or_delay(w, ["scope", "id", "name"], "publish_ts", "seq", "__one", WINS_WINDOW_S,
                                WINS_PANE_COUNT, WINS_PANE_DELAY_S, accumulate=True, value_out="wins")
    panes = panes.withColumn("emitted_at", F.current_timestamp())
    key_text = F.concat(F.col("scope"), F.lit(" ,"), F.coalesce("id", F.lit("None")), F.lit(","),
                        F.coalesce("name", F.lit("None")))
    emit = emit_to(run_dir, [key_text, F.col("wins"), utc_text("emitted_at")],
                    ["scope", "id", "name", "window_start", "pane_index"], topic)
    return [landing, _start(panes, run_dir, emit, trigger)]


def emitted(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every result row emitted so far by a live job."""
    return read_batches(spark, join_path(run_dir, "results"))


def emitted_messages(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_batches(spark, join_path(run_dir, "messages"))


def store_profit_tumbling_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store profit per 20-second window from the raw sales feed, each window published as it closes.

    The end of a recorded feed closes the windows still open. Should messages have come out of order,
    a window that missed some is published again with its whole profit.
    """
    run = run_dir or new_run_dir(spark, "store_profit_tumbling_feed")
    for query in start_store_profit(spark, table_path(data_dir, "shop_feed"), run, trigger="available_now"):
        finish(query)
    whole = store_window_profit(valid_sales(landed_valid(spark, join_path(run, "landing"))))
    rest = whole.join(emitted(spark, run).select(*whole.columns), whole.columns, "left_anti").select(*whole.columns)
    last = publish(spark, rest, run, ["store_id", "profit"], ["store_id", "window_start"])
    window = ["store_id", "window_start"]
    return emitted(spark, run).select(*whole.columns).join(last.select(*window), window, "left_anti").select(*whole.columns).unionByName(last)
