"""Small row builders for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ats(seconds: float) -> dt.datetime:
    """An aware UTC time, for building rows."""
    return T0 + dt.timedelta(seconds=seconds)


def ts(seconds: float) -> dt.datetime:
    """The same time as Spark returns it under the UTC session zone (naive)."""
    return ats(seconds).replace(tzinfo=None)


def sales_rows(spark, rows):
    """rows: (seq, publish_s, store_id, location, product_id, pieces, buy, sell, unix_ts)."""
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("publish_ts", T.TimestampType()),
        T.StructField("store_id", T.StringType()), T.StructField("store_location", T.StringType()),
        T.StructField("product_id", T.StringType()), T.StructField("product_category", T.StringType()),
        T.StructField("pieces_sold", T.LongType()), T.StructField("buy_rate", T.LongType()),
        T.StructField("sell_price", T.LongType()), T.StructField("unix_timestamp", T.LongType()),
    ])
    data = [(s, ats(p), st, loc, pr, "Toys", pc, b, sp, u) for s, p, st, loc, pr, pc, b, sp, u in rows]
    return spark.createDataFrame(data, schema)


def keyed_rows(spark, rows, key="store_id"):
    """rows: (seq, publish_s, key, value) -> seq, publish_ts, <key>, profit."""
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("publish_ts", T.TimestampType()),
        T.StructField(key, T.StringType()), T.StructField("profit", T.LongType()),
    ])
    return spark.createDataFrame([(s, ats(p), k, v) for s, p, k, v in rows], schema)
