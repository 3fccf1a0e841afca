"""Sales whose price was probably mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.medians import exact_medians
from ..sources.tables import shop_sales

#: A price above so many times the product's usual one is suspect.
SUSPECT_FACTOR = 10


def overpriced(sales: DataFrame, factor: int = SUSPECT_FACTOR) -> DataFrame:
    """Sales at more than ``factor`` times the product's median price, with the profit that the difference makes.

    The median covers all sales of the product, suspect ones included. Repeated
    rows (same ``seq``) count once. Products whose median is not above 0 have
    no usual price, so none of their sales is suspect.
    """
    priced = sales.where(F.col("product_id").isNotNull() & F.col("sell_price").isNotNull())
    once = priced.select("seq", "product_id", "sell_price").dropDuplicates(["seq"])
    usual = exact_medians(once, "product_id", "sell_price").withColumnRenamed("median", "usual_price")
    limit = F.col("usual_price").cast("decimal(20,0)") * factor
    effect = (F.col("sell_price") - F.col("usual_price")) * F.col("pieces_sold")
    return (priced.join(usual.where("usual_price > 0"), "product_id").where(F.col("sell_price") > limit)
            .dropDuplicates(["seq"])
            .select("seq", "publish_ts", "store_id", "product_id", "sell_price", "usual_price",
                    effect.alias("profit_effect")))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales at more than ten times their product's usual price."""
    return overpriced(shop_sales(spark, data_dir))
