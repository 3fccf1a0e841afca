"""What the exact city filter of the profit jobs misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sales import PROFIT_CITIES, has_numbers, in_cities, profit
from ..functions.text import strip_unicode
from ..sources.tables import shop_sales


def filter_losses(sales: DataFrame) -> DataFrame:
    """Per store of the profit cities: sales and profit that the filter catches and misses.

    A store's city is the location that most of its sales name, whatever the case
    and padding; of equally frequent ones, the first in binary order. Repeated
    rows (same ``seq``) count once. Sales without a store or a number are left out.
    """
    caught = in_cities("store_location")
    # Totals for each store and spelling come first, so a busy store is never gathered in one task.
    spellings = (sales.where(F.col("store_id").isNotNull() & has_numbers("pieces_sold", "buy_rate", "sell_price"))
                 .select("seq", "store_id", "store_location", profit().alias("profit")).dropDuplicates(["seq"])
                 .groupBy("store_id", F.nullif(F.lower(strip_unicode("store_location")), F.lit("")).alias("place"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(caught).alias("n_caught"),
                      F.sum("profit").alias("profit"), F.sum(F.when(caught, F.col("profit")).otherwise(0)).alias("profit_caught")))
    named = F.when(F.col("place").isNotNull(), F.struct(-F.col("n"), F.col("place")))
    stores = spellings.groupBy("store_id").agg(
        F.min_by("place", named).alias("place"), F.sum("n_caught").alias("n_caught"),
        F.sum("profit_caught").alias("profit_caught"), (F.sum("n") - F.sum("n_caught")).alias("n_missed"),
        (F.sum("profit") - F.sum("profit_caught")).alias("profit_missed"))
    cities = F.create_map(*[F.lit(text) for city in PROFIT_CITIES for text in (city.lower(), city)])
    return (stores.where(F.col("place").isin(*[city.lower() for city in PROFIT_CITIES]))
            .select("store_id", cities[F.col("place")].alias("city"), "n_caught", "profit_caught", "n_missed", "profit_missed"))


def city_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit of Bangalore and Mumbai stores that the exact city filter misses."""
    return filter_losses(shop_sales(spark, data_dir))
