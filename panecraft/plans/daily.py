"""Daily store, category and product summaries over all stores, and clock lag.

These count every sale whose pieces, buy rate and sell price are present,
in every city; the day is the UTC date of the publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sales import has_numbers, profit
from ..functions.timecols import utc_day, whole_seconds
from ..operators.ranking import top_k
from ..sources.tables import shop_sales

TOP_PRODUCTS = 5


def counted_sales(sales: DataFrame) -> DataFrame:
    """Sales with all three numbers present, with ``day`` and ``profit``."""
    return (sales.where(has_numbers("pieces_sold", "buy_rate", "sell_price"))
                 .withColumn("day", utc_day("publish_ts"))
                 .withColumn("profit", profit()))


def store_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: sales, pieces, profit and loss-making sales."""
    s = counted_sales(shop_sales(spark, data_dir))
    return s.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("pieces_sold").cast("long").alias("pieces"),
        F.sum("profit").cast("long").alias("profit"), F.count(F.when(F.col("profit") < 0, 1)).alias("n_losses"))


def category_profit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product category: sales, pieces and profit."""
    s = counted_sales(shop_sales(spark, data_dir))
    return s.groupBy("day", "product_category").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("pieces_sold").cast("long").alias("pieces"),
        F.sum("profit").cast("long").alias("profit"))


def top_products_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most profitable products per store and day."""
    s = (counted_sales(shop_sales(spark, data_dir))
         .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()))
    per_product = s.groupBy("store_id", "day", "product_id").agg(F.sum("profit").cast("long").alias("profit"))
    ranked = top_k(per_product, ["store_id", "day"], [F.col("profit").desc(), F.col("product_id").asc()],
                   TOP_PRODUCTS)
    return ranked.select("store_id", "day", "rank", "product_id", "profit")


def event_lag_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per store: approximate median, 90th and 99th percentile of till-clock lag in seconds."""
    s = shop_sales(spark, data_dir).where(F.col("unix_timestamp").isNotNull())
    lag = (whole_seconds("publish_ts") - F.col("unix_timestamp")).alias("lag_s")
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return (s.select("store_id", lag).groupBy("store_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
             .select("store_id", "n_rows", F.col("__q")[0].alias("lag_p50"),
                     F.col("__q")[1].alias("lag_p90"), F.col("__q")[2].alias("lag_p99")))


def distinct_products_store_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: rows, and approximately how many distinct products sold.

    Repeated rows (same ``seq``) count once.
    """
    s = shop_sales(spark, data_dir).dropDuplicates(["seq"])
    return (s.groupBy("store_id", utc_day("publish_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)).alias("n_products")))
