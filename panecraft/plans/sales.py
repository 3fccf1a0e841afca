"""Store and product profit over the typed sales table.

A *valid sale* is a row of a Bangalore or Mumbai store (exact text) whose
pieces, buy rate and sell price are all present; profit is
``(sell_price - buy_rate) * pieces_sold``. Store windows run on the publish
clock; product sessions end after 3 s without a sale of that product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sales import has_numbers, in_cities, profit
from ..functions.timecols import MICROS
from ..operators import panes as P
from ..operators.sessions import session_aggregate
from ..operators.windows import windowed_aggregate
from ..session import join_path, new_run_dir
from ..sources.tables import shop_sales

# Window and trigger settings of the store and product jobs.
STORE_WINDOW_S = 20
SLIDING_SIZE_S, SLIDING_SLIDE_S = 30, 10
PRODUCT_SESSION_GAP_S = 3
PANE_DELAY_S = 10
PANE_COUNT = 5
STORE_LABEL, PRODUCT_LABEL = "Store Profit", "Product Profit"


# ---- building blocks over DataFrames ---------------------------------------

def valid_sales(sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid sales with their profit: ``seq, publish_ts, store_id, product_id, profit``."""
    cols = ["seq", "publish_ts", "store_id", "product_id", *(extra or [])]
    return (sales.where(in_cities("store_location")
                        & has_numbers("pieces_sold", "buy_rate", "sell_price"))
                 .select(*cols, profit().alias("profit")))


def store_window_profit(valid: DataFrame, size_s: int = STORE_WINDOW_S,
                        slide_s: int | None = None) -> DataFrame:
    """Profit per store and (tumbling or sliding) window of publish time."""
    return windowed_aggregate(valid, ["store_id"], "publish_ts", size_s,
                              [F.sum("profit").alias("profit")], slide_s)


def product_sessions(valid: DataFrame, gap_s: float = PRODUCT_SESSION_GAP_S) -> DataFrame:
    """Profit and sale count per product and activity session."""
    out = session_aggregate(valid, ["product_id"], "publish_ts", gap_s,
                            [("n_rows", "count", None), ("profit", "sum", "profit")])
    return out.select("product_id", "window_start", "window_end",
                      F.col("n_rows").cast("long"), F.col("profit").cast("long"))


def product_and_store_totals(valid: DataFrame) -> DataFrame:
    """Profit per product session and per store window, from one pass over the sales.

    Each sale counts once for its product and once for its store. Both are
    summed by time bucket: a session gap wide for products, a window wide for
    stores. A store's bucket is its window; a product's buckets join into
    sessions while the next sale comes less than a gap later.
    """
    gap_us, size_us = PRODUCT_SESSION_GAP_S * MICROS, STORE_WINDOW_S * MICROS
    us = F.unix_micros("publish_ts")

    def entry(label, key, width_us):
        return F.struct(F.lit(label).alias("label"), F.col(key).alias("key"),
                        F.floor(us / width_us).cast("long").alias("bucket"))

    sales = valid.where(F.col("publish_ts").isNotNull()).select(us.alias("us"), "profit", F.inline(F.array(
        entry(PRODUCT_LABEL, "product_id", gap_us), entry(STORE_LABEL, "store_id", size_us))))
    buckets = sales.groupBy("label", "key", "bucket").agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.sum("profit").alias("profit"))
    in_order = Window.partitionBy("label", "key").orderBy("bucket")
    before = F.lag("hi").over(in_order)
    is_store = F.col("label") == STORE_LABEL
    opens = is_store | before.isNull() | (F.col("lo") - before >= gap_us)
    spans = buckets.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(in_order))
    totals = spans.groupBy("label", "key", "span").agg(
        F.min("bucket").alias("bucket"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("profit").alias("profit"))
    start = F.when(is_store, F.col("bucket") * size_us).otherwise(F.col("lo"))
    end = F.when(is_store, (F.col("bucket") + 1) * size_us).otherwise(F.col("hi") + gap_us)
    return totals.select("key", "label", F.timestamp_micros(start).alias("window_start"),
                         F.timestamp_micros(end).alias("window_end"), F.col("profit").cast("long").alias("profit"))


def label_union(products: DataFrame, stores: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Union product and store rows under one ``key`` with a ``label``; no de-duplication."""
    extra = extra or []
    cols = ["key", "label", "window_start", "window_end", *extra]
    p = products.select(F.col("product_id").alias("key"), F.lit(PRODUCT_LABEL).alias("label"),
                        "window_start", "window_end", *extra)
    s = stores.select(F.col("store_id").alias("key"), F.lit(STORE_LABEL).alias("label"),
                      "window_start", "window_end", *extra)
    return p.select(*cols).unionByName(s.select(*cols))


def product_rows_as_panes(products: DataFrame) -> DataFrame:
    """Product sessions in pane shape: one ``ON_TIME`` pane 0 each."""
    return products.select("product_id", "window_start", "window_end",
                           F.lit(0).alias("pane_index"), F.lit(P.ON_TIME).alias("timing"),
                           "n_rows", "profit")


# ---- jobs -------------------------------------------------------------------

def sales_profit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sale profit of the Bangalore and Mumbai stores, losses kept."""
    return valid_sales(shop_sales(spark, data_dir))


def loss_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss-making valid sale, with the loss as a positive amount."""
    v = valid_sales(shop_sales(spark, data_dir))
    return (v.where(F.col("profit") < 0)
             .select("seq", "publish_ts", "store_id", "product_id", "profit",
                     (-F.col("profit")).alias("loss")))


def store_profit_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per store in 20-second windows of publish time."""
    return store_window_profit(valid_sales(shop_sales(spark, data_dir)))


def store_profit_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per store over 30-second windows sliding every 10 seconds."""
    return store_window_profit(valid_sales(shop_sales(spark, data_dir)),
                               SLIDING_SIZE_S, SLIDING_SLIDE_S)


def product_profit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per product over 3-second activity sessions."""
    return product_sessions(valid_sales(shop_sales(spark, data_dir)))


def product_and_store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product session profit and store 20-second profit, labelled by kind, in one results table.

    The table is written below ``spark.checkpoint.dir`` and returned as read from there.
    """
    results = join_path(new_run_dir(spark, "product_and_store_profit"), "results")
    product_and_store_totals(valid_sales(shop_sales(spark, data_dir))).write.parquet(results)
    return spark.read.parquet(results)


def store_pane_once_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pane per store and window, 10 s after its first sale; later sales are lost."""
    valid = valid_sales(shop_sales(spark, data_dir))
    return P.once_after_delay(valid, ["store_id"], "publish_ts", "profit",
                              STORE_WINDOW_S, PANE_DELAY_S)


def store_panes_early_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early panes every 10 s after a pane's first sale, then the on-time pane."""
    valid = valid_sales(shop_sales(spark, data_dir))
    return P.early_ontime_panes(valid, ["store_id"], "publish_ts", "profit",
                                STORE_WINDOW_S, PANE_DELAY_S)


def store_panes_count_or_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discarding panes every 5 sales or 10 s, whichever comes first."""
    valid = valid_sales(shop_sales(spark, data_dir))
    return P.count_or_delay(valid, ["store_id"], "publish_ts", "seq", "profit",
                            STORE_WINDOW_S, PANE_COUNT, PANE_DELAY_S)


def store_panes_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulating panes every 5 sales or 10 s: each carries the window's total so far."""
    valid = valid_sales(shop_sales(spark, data_dir))
    return P.count_or_delay(valid, ["store_id"], "publish_ts", "seq", "profit",
                            STORE_WINDOW_S, PANE_COUNT, PANE_DELAY_S, accumulate=True)


def store_panes_every_n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pane at every 5th sale of a store and window, plus the remainder."""
    valid = valid_sales(shop_sales(spark, data_dir))
    return P.every_n_rows(valid, ["store_id"], "publish_ts", "seq", "profit",
                          STORE_WINDOW_S, PANE_COUNT)


def product_store_panes_count_or_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product session profit unioned with store panes every 5 sales or 10 s."""
    valid = valid_sales(shop_sales(spark, data_dir))
    stores = P.count_or_delay(valid, ["store_id"], "publish_ts", "seq", "profit",
                              STORE_WINDOW_S, PANE_COUNT, PANE_DELAY_S)
    products = product_rows_as_panes(product_sessions(valid))
    return label_union(products, stores, ["pane_index", "timing", "n_rows", "profit"])
