"""Sales exported by the tills compared with those that the message feed delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sales import profit
from ..functions.timecols import clock_fault, utc_day
from ..schemas import SALES_FIELDS
from ..session import join_path
from ..sources.text_files import read_text_lines
from .feeds import REJECT_COLS, export_lines, land, parsed_sales_messages


def _dated(spark: SparkSession, parsed: DataFrame, folder: str, row_cols: list[str], reject_cols: list[str]) -> DataFrame:
    """Valid sales with a usable till clock, read from ``folder/valid``; all others go to ``folder/rejects`` with a reason."""
    checked = parsed.withColumn("__reason", F.coalesce("__reason", clock_fault("unix_timestamp")))
    land(checked, row_cols + SALES_FIELDS, join_path(folder, "valid"), join_path(folder, "rejects"), reject_cols)
    return spark.read.parquet(join_path(folder, "valid"))


def _daily(sales: DataFrame, side: str) -> DataFrame:
    """One side's sales and their profit per store and UTC day of the till clock."""
    return sales.groupBy("store_id", utc_day(F.timestamp_seconds("unix_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias(f"{side}_sales"), F.sum(profit()).alias(f"{side}_profit"))


def reconcile_exports(spark: SparkSession, export_path: str, messages: DataFrame, run_dir: str) -> DataFrame:
    """Per store and UTC day of the till clock: exported and delivered sales, their profit, and what is missing.

    ``export_path`` holds text files of any size, whose first lines are headers. Redelivered
    messages count once. Lines and messages that are invalid or have no usable till clock go to
    quarantine tables below ``run_dir``.
    """
    exported = _dated(spark, export_lines(read_text_lines(spark, export_path)), join_path(run_dir, "export"),
                      ["file_name", "line_no"], ["file_name", "line_no", "line", "reason"])
    delivered = _dated(spark, parsed_sales_messages(messages), join_path(run_dir, "feed"), ["msg_id"], REJECT_COLS)
    both = _daily(exported, "export").unionByName(_daily(delivered.dropDuplicates(["msg_id"]), "feed"), allowMissingColumns=True)
    sums = ["export_sales", "feed_sales", "export_profit", "feed_profit"]
    totals = both.groupBy("store_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return totals.select("store_id", "day", "export_sales", "feed_sales",
                         (F.col("export_sales") - F.col("feed_sales")).alias("missing_sales"), "export_profit", "feed_profit",
                         (F.col("export_profit") - F.col("feed_profit")).alias("missing_profit"))
