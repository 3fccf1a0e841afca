"""Landing raw message feeds and exported files as typed tables.

Messages are decoded as strict UTF-8 and stripped of surrounding Unicode
whitespace; lines that fail validation go to a quarantine table with the
reason. Valid rows and quarantine together hold every input row exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import tuple_message
from ..functions.parsing import parse_battles, parse_sales
from ..functions.text import decode_line, strip_unicode
from ..functions.timecols import utc_minute
from ..schemas import (BATTLE_FIELDS, REASON_BAD_UTF8, REASON_FIELD_COUNT, REASON_NOT_INTEGER,
                       SALES_FIELDS)
from ..session import join_path, new_run_dir
from ..sources.sinks import write_messages
from ..sources.tables import game_feed, shop_export, shop_feed, shop_sales
from .sales import store_window_profit, valid_sales

MESSAGE_COLS = ["msg_id", "seq", "publish_ts"]
SALES_ROW_COLS = MESSAGE_COLS + SALES_FIELDS
BATTLE_ROW_COLS = MESSAGE_COLS + BATTLE_FIELDS
REJECT_COLS = ["msg_id", "seq", "publish_ts", "value", "reason"]


class RejectedLinesError(ValueError):
    """Raised in fail-fast mode when any line fails validation."""


# ---- building blocks over DataFrames ---------------------------------------

def decode_messages(messages: DataFrame) -> DataFrame:
    """``msg_id, seq, publish_ts, line``: strict UTF-8 decode and Unicode strip."""
    return messages.select("msg_id", "seq", "publish_ts", decode_line("value").alias("line"))


def parsed_sales_messages(messages: DataFrame) -> DataFrame:
    """Every sales message with its typed fields and rejection reason."""
    return parse_sales(messages.withColumn("line", decode_line("value")))


def parsed_battle_messages(messages: DataFrame, reject_short_battles: bool = False) -> DataFrame:
    """Every battle message with its typed fields and rejection reason."""
    return parse_battles(messages.withColumn("line", decode_line("value")),
                         reject_short_battles=reject_short_battles)


def valid_rows(parsed: DataFrame, cols: list[str]) -> DataFrame:
    return parsed.where(F.col("__reason").isNull()).select(*cols)


def rejected_rows(parsed: DataFrame, cols: list[str] = REJECT_COLS) -> DataFrame:
    return (parsed.where(F.col("__reason").isNotNull() & (F.col("__reason") != "ignored"))
                  .withColumnRenamed("__reason", "reason").select(*cols))


def check_no_rejects(parsed: DataFrame) -> None:
    """Fail fast: raise when any line was rejected."""
    bad = parsed.where(F.col("__reason").isNotNull() & (F.col("__reason") != "ignored")).limit(1).collect()
    if bad:
        first = bad[0].asDict()
        where = first.get("msg_id") or f"{first.get('file_name', '')}:{first.get('line_no', '')}"
        raise RejectedLinesError(f"line rejected ({first['__reason']}): {where}")


def land(parsed: DataFrame, valid_cols: list[str], valid_dir: str, reject_dir: str,
         reject_cols: list[str] = REJECT_COLS, on_error: str = "quarantine") -> None:
    """Write valid rows to ``valid_dir`` and rejected ones to ``reject_dir``.

    The parsed rows are computed once and kept on the executors for both
    writes. ``on_error='fail'`` raises before writing anything instead.
    """
    if on_error == "fail":
        check_no_rejects(parsed)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid_rows(parsed, valid_cols).write.mode("overwrite").parquet(valid_dir)
        rejected_rows(parsed, reject_cols).write.mode("overwrite").parquet(reject_dir)
    finally:
        parsed.unpersist()


def export_lines(lines: DataFrame) -> DataFrame:
    """Exported lines after each file's first (header) line, parsed and checked."""
    body = lines.where(F.col("line_no") != 1).withColumn("__line", strip_unicode("line"))
    parsed = parse_sales(body, "__line")
    return parsed


def minute_quality(parsed: DataFrame, feed: str) -> DataFrame:
    """Per minute of one feed: messages, redelivered copies and rejects by reason.

    Copies of a message share its id, bytes and publish time, so counting per
    (minute, id) first gives exact distinct counts with two hash aggregates.
    """
    per_id = (parsed.groupBy(utc_minute("publish_ts").alias("minute_start"), "msg_id")
                    .agg(F.count(F.lit(1)).alias("c"), F.first("__reason").alias("r")))

    def n(reason):
        return F.sum(F.when(F.col("r") == reason, F.col("c")).otherwise(0)).cast("long")

    out = per_id.groupBy("minute_start").agg(
        F.sum("c").cast("long").alias("n_messages"), F.count(F.lit(1)).alias("__ids"),
        n(REASON_BAD_UTF8).alias("n_bad_utf8"), n(REASON_FIELD_COUNT).alias("n_field_count"),
        n(REASON_NOT_INTEGER).alias("n_not_integer"))
    return out.select(F.lit(feed).alias("feed"), "minute_start", "n_messages",
                      (F.col("n_messages") - F.col("__ids")).alias("n_repeats"),
                      "n_bad_utf8", "n_field_count", "n_not_integer",
                      (F.col("n_messages") - F.col("n_bad_utf8") - F.col("n_field_count")
                       - F.col("n_not_integer")).alias("n_valid"))


# ---- jobs -------------------------------------------------------------------

def decode_shop_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales messages as text lines (NULL where the bytes are not UTF-8)."""
    return decode_messages(shop_feed(spark, data_dir))


def decode_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battle messages as text lines (NULL where the bytes are not UTF-8)."""
    return decode_messages(game_feed(spark, data_dir))


def _land_and_read(spark, parsed, valid_cols, job, on_error="quarantine"):
    run = new_run_dir(spark, job)
    valid_dir, reject_dir = join_path(run, "valid"), join_path(run, "rejects")
    land(parsed, valid_cols, valid_dir, reject_dir, on_error=on_error)
    return spark.read.parquet(valid_dir), spark.read.parquet(reject_dir)


def parse_shop_feed(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Land sales messages as a typed sales table; failing lines go to quarantine."""
    valid, _ = _land_and_read(spark, parsed_sales_messages(shop_feed(spark, data_dir)),
                              SALES_ROW_COLS, "parse_shop_feed", on_error)
    return valid


def shop_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales messages that fail validation, with the reason."""
    return rejected_rows(parsed_sales_messages(shop_feed(spark, data_dir)))


def parse_game_feed(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Land battle messages as a typed battles table; failing lines go to quarantine."""
    valid, _ = _land_and_read(spark, parsed_battle_messages(game_feed(spark, data_dir)),
                              BATTLE_ROW_COLS, "parse_game_feed", on_error)
    return valid


def game_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battle messages that fail validation, with the reason."""
    return rejected_rows(parsed_battle_messages(game_feed(spark, data_dir)))


def scan_shop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported sales lines as typed rows, each file's first line skipped as its header."""
    run = new_run_dir(spark, "scan_shop_export")
    valid_dir, reject_dir = join_path(run, "valid"), join_path(run, "rejects")
    parsed = export_lines(shop_export(spark, data_dir))
    land(parsed, ["file_name", "line_no", *SALES_FIELDS], valid_dir, reject_dir,
         reject_cols=["file_name", "line_no", "line", "reason"])
    return spark.read.parquet(valid_dir)


def shop_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lines that fail validation, with file, line number and reason."""
    return rejected_rows(export_lines(shop_export(spark, data_dir)),
                         ["file_name", "line_no", "line", "reason"])


def feed_quality_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and minute: messages, redelivered copies, rejects by reason and valid lines."""
    shop = minute_quality(parsed_sales_messages(shop_feed(spark, data_dir)), "shop")
    game = minute_quality(parsed_battle_messages(game_feed(spark, data_dir)), "game")
    return shop.unionByName(game)


def encode_store_profit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 20-second profit as the tuple-text messages subscribers expect.

    The results are computed once and written to a results table; the
    messages are encoded from that table and published to a message folder
    (fan-out from one computation).
    """
    run = new_run_dir(spark, "encode_store_profit_messages")
    results_dir, messages_dir = join_path(run, "results"), join_path(run, "messages")
    store_window_profit(valid_sales(shop_sales(spark, data_dir))).write.mode("overwrite").parquet(results_dir)
    results = spark.read.parquet(results_dir)
    encoded = results.withColumn("value", tuple_message("store_id", "profit"))
    write_messages(encoded, messages_dir, key_cols=["store_id", "window_start", "window_end"], mode="overwrite")
    return spark.read.parquet(messages_dir)
