"""Store profit on the till clock: published when a window closes, then corrected for late sales.

The watermark is the greatest till clock among the sales that arrived before, over all
stores. Spark's own watermark moves once per micro-batch; here each sale meets the exact
one, so it makes no difference how a feed is cut into batches. Between batches the job
keeps, in tables below its run folder, the watermark and one row for each store and window
that is open or can still get late sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.encoding import tuple_message
from ..functions.timecols import MICROS
from ..operators.watermark import classify_lateness
from ..plans.event_time import ALLOWED_LATENESS_S, LATE_PANE_COUNT, event_time_sales
from ..plans.feed_jobs import profit_sales_parser
from ..plans.feeds import REJECT_COLS, SALES_ROW_COLS, rejected_rows, valid_rows
from ..plans.sales import STORE_LABEL, STORE_WINDOW_S
from ..session import cut_lineage, join_path, new_run_dir
from ..sources.sinks import Topic, batch_path, read_batches, write_batch
from ..sources.streams import Feed, read_message_stream
from ..sources.tables import table_path
from .runner import finish, with_trigger

#: A window between batches: its on-time sales, its published late ones in full revisions, and a late one still waiting.
STATE = ("store_id string, __wi long, on_n long, on_v long, revisions long, late_v long, waiting_n long, waiting_v long")
WATERMARK = "watermark long"
REVISIONS = ("store_id string, window_start timestamp, window_end timestamp, revision int, n_rows bigint, profit bigint, "
             "total_profit bigint")
_KEY = ["store_id", "__wi"]
_SEEN = "store_id string, __wi long, profit long, late boolean, arrival struct<publish_ts: timestamp, seq: long, msg_id: string>"
_END_OF_TIME = 1 << 62


def advance(state: DataFrame, sales: DataFrame | None, before: int | None, now: int | None, size_s: int = STORE_WINDOW_S,
            lateness_s: int = ALLOWED_LATENESS_S, late_n: int = LATE_PANE_COUNT) -> tuple[DataFrame, DataFrame]:
    """Take in some more sales, or none: the revisions to publish, and the next state.

    ``before`` and ``now`` are the watermark before and after these sales, in microseconds. Sales need ``seq``,
    ``publish_ts``, ``msg_id``, ``store_id``, ``profit`` and ``event_ts``. At most ``late_n`` late sales make a revision.
    """
    size, lateness = size_s * MICROS, lateness_s * MICROS
    before, now = -_END_OF_TIME if before is None else before, -_END_OF_TIME if now is None else now
    end = (F.col("__wi") + 1) * size
    if sales is None:
        seen = state.sparkSession.createDataFrame([], _SEEN)
    else:
        seen = classify_lateness(sales, "event_ts", "publish_ts", "seq", size_s, lateness_s)
        late = F.col("late") | (end <= before)
        seen = cut_lineage(seen.where(~(F.col("dropped") | (end + lateness <= before))).select(
            *_KEY, "profit", late.alias("late"), F.struct("publish_ts", "seq", "msg_id").alias("arrival")))

    zero = F.lit(0).cast("long")
    fresh = seen.groupBy(*_KEY).agg(F.count(F.when(~F.col("late"), 1)).alias("on_n"),
                                    F.coalesce(F.sum(F.when(~F.col("late"), F.col("profit"))), zero).alias("on_v"))
    windows = (state.select(*_KEY, "on_n", "on_v", "revisions", "late_v")
               .unionByName(fresh.select("*", zero.alias("revisions"), zero.alias("late_v")))
               .groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in ("on_n", "on_v", "revisions", "late_v")]))

    # Late sales in arrival order, after the one that waits for its partner.
    waiting = state.where("waiting_n > 0").select(*_KEY, F.lit(None).cast(seen.schema["arrival"].dataType).alias("arrival"),
                                                  F.col("waiting_n").alias("n"), F.col("waiting_v").alias("v"))
    arrivals = waiting.unionByName(seen.where("late").select(*_KEY, "arrival", F.lit(1).cast("long").alias("n"), F.col("profit").alias("v")))
    in_order = Window.partitionBy(*_KEY).orderBy(F.col("arrival").asc_nulls_first())
    place = F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    groups = (arrivals.withColumn("k", F.ceil(place / late_n)).groupBy(*_KEY, "k")
              .agg(F.sum("n").alias("n"), F.sum("v").alias("v")).join(windows, _KEY))
    due = (F.col("n") == late_n) | (end + lateness <= now)
    running = Window.partitionBy(*_KEY).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def revision(number, n, profit, total) -> list:
        return ["store_id", F.timestamp_micros(F.col("__wi") * size).alias("window_start"), F.timestamp_micros(end).alias("window_end"),
                number.cast("int").alias("revision"), n.alias("n_rows"), profit.alias("profit"), total.alias("total_profit")]

    closed = windows.where((end > before) & (end <= now) & (F.col("on_n") > 0)).select(
        *revision(F.lit(0), F.col("on_n"), F.col("on_v"), F.col("on_v")))
    corrected = groups.where(due).select(*revision(F.col("revisions") + F.col("k"), F.col("n"), F.col("v"),
                                                   F.col("on_v") + F.col("late_v") + F.sum("v").over(running)))
    changes = groups.groupBy(*_KEY).agg(
        F.count(F.when(due, 1)).alias("more"), F.sum(F.when(due, F.col("v"))).alias("more_v"),
        F.sum(F.when(~due, F.col("n"))).alias("waiting_n"), F.sum(F.when(~due, F.col("v"))).alias("waiting_v"))
    left = windows.where(end + lateness > now).join(changes, _KEY, "left").select(
        *_KEY, "on_n", "on_v", (F.col("revisions") + F.coalesce("more", zero)).alias("revisions"),
        (F.col("late_v") + F.coalesce("more_v", zero)).alias("late_v"),
        F.coalesce("waiting_n", zero).alias("waiting_n"), F.coalesce("waiting_v", zero).alias("waiting_v"))
    return closed.unionByName(corrected), left


def _last(spark: SparkSession, run_dir: str, batch_id: int) -> tuple[DataFrame, int | None]:
    """The state and watermark that a batch left behind; nothing before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], STATE), None
    state = spark.read.schema(STATE).parquet(batch_path(join_path(run_dir, "state"), batch_id))
    return state, spark.read.schema(WATERMARK).parquet(batch_path(join_path(run_dir, "watermark"), batch_id)).first()[0]


def _publish(revisions: DataFrame, run_dir: str, folder: str, batch_id: int, topic: Topic) -> None:
    write_batch(revisions, join_path(run_dir, folder), batch_id)
    written = revisions.sparkSession.read.schema(REVISIONS).parquet(batch_path(join_path(run_dir, folder), batch_id))
    topic.publish(written.withColumn("value", tuple_message("store_id", "profit", F.lit(STORE_LABEL))),
                  ["store_id", "window_start", "revision"], join_path(run_dir, folder), batch_id)


def start_profit_corrections(spark: SparkSession, source: Feed | str, run_dir: str, trigger: str | None = None,
                             max_files_per_trigger: int | None = None, topic: Topic | None = None,
                             lateness_s: int = ALLOWED_LATENESS_S) -> list[StreamingQuery]:
    """Publish each store's profit when its till-clock window closes, and a correction for every two late sales.

    A last single late sale is published when the allowed lateness is over. The messages of a feed must come in
    the order of their publish times, as a broker or a folder with one new file after another gives them. Rejected
    lines go to the quarantine table.
    """
    parse = profit_sales_parser(require_timestamp=True)

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = parse(batch)
        write_batch(valid_rows(parsed, SALES_ROW_COLS), join_path(run_dir, "valid"), batch_id)
        write_batch(rejected_rows(parsed, REJECT_COLS), join_path(run_dir, "rejects"), batch_id)
        landed = session.read.schema(valid_rows(parsed, SALES_ROW_COLS).schema).parquet(batch_path(join_path(run_dir, "valid"), batch_id))
        sales = event_time_sales(landed, ["msg_id"])
        state, before = _last(session, run_dir, batch_id - 1)
        newest = sales.agg(F.max(F.unix_micros("event_ts"))).first()[0]
        now = max((t for t in (before, newest) if t is not None), default=None)
        revisions, left = advance(state, sales, before, now, lateness_s=lateness_s)
        _publish(revisions, run_dir, "results", batch_id, topic or Topic())
        write_batch(left, join_path(run_dir, "state"), batch_id)
        write_batch(session.createDataFrame([(now,)], WATERMARK), join_path(run_dir, "watermark"), batch_id)

    writer = (read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(take)
              .option("checkpointLocation", join_path(run_dir, "checkpoint")))
    return [with_trigger(writer, trigger).start()]


def close_feed(spark: SparkSession, run_dir: str, topic: Topic | None = None, lateness_s: int = ALLOWED_LATENESS_S) -> DataFrame:
    """All revisions of a feed that has ended: those published so far and those of the windows still open."""
    taken = read_batches(spark, join_path(run_dir, "watermark"), WATERMARK + ", batch long").count()
    state, before = _last(spark, run_dir, taken - 1)
    revisions, _ = advance(state, None, before, _END_OF_TIME, lateness_s=lateness_s)
    _publish(revisions, run_dir, "ended", taken, topic or Topic())
    return read_batches(spark, join_path(run_dir, "results"), REVISIONS).unionByName(
        spark.read.schema(REVISIONS).parquet(batch_path(join_path(run_dir, "ended"), taken)))


def start_store_profit_event_time(spark: SparkSession, source: Feed | str, run_dir: str, trigger: str | None = None,
                                  max_files_per_trigger: int | None = None, topic: Topic | None = None) -> list[StreamingQuery]:
    """Publish each store's profit once, when its till-clock window closes; sales that come later are dropped."""
    return start_profit_corrections(spark, source, run_dir, trigger, max_files_per_trigger, topic, lateness_s=0)


def store_profit_event_time_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store profit per 20 s window of the till clock from the raw sales feed, dropping sales after their window closed."""
    run = run_dir or new_run_dir(spark, "store_profit_event_time_feed")
    for query in start_store_profit_event_time(spark, table_path(data_dir, "shop_feed"), run, trigger="available_now"):
        finish(query)
    return close_feed(spark, run, lateness_s=0).select("store_id", "window_start", "window_end", "n_rows", "profit")


def store_profit_corrections_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each window's profit at its close and every correction after it, from the raw sales feed."""
    run = run_dir or new_run_dir(spark, "store_profit_corrections_feed")
    for query in start_profit_corrections(spark, table_path(data_dir, "shop_feed"), run, trigger="available_now"):
        finish(query)
    return close_feed(spark, run)
