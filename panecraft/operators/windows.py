"""Tumbling and sliding windowed aggregation.

Windows are epoch-aligned and half-open ``[window_start, window_end)``. The
built-in ``window`` expression is used, so the same code runs on batch and on
streaming DataFrames, and Catalyst plans it as partial aggregation, exchange
and final aggregation (a sliding window becomes an ``Expand``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_column(ts: str, size_s: int, slide_s: int | None = None) -> Column:
    if slide_s is None or slide_s == size_s:
        return F.window(ts, f"{size_s} seconds")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def windowed_aggregate(df: DataFrame, keys: list[str], ts: str, size_s: int,
                       aggs: list[Column], slide_s: int | None = None) -> DataFrame:
    """One row per key and window holding at least one row.

    ``keys`` are grouping columns (NULL is its own group); ``aggs`` are
    aggregate expressions with aliases.
    """
    win = window_column(ts, size_s, slide_s).alias("__w")
    out = df.groupBy(*keys, win).agg(*aggs)
    names = [a for a in out.columns if a not in keys and a != "__w"]
    return out.select(*keys, F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end"), *names)
