"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that differ only in so many low bits are counted together first.
RANGE_BITS = 10


def exact_medians(df: DataFrame, key: str, value: str, range_bits: int = RANGE_BITS) -> DataFrame:
    """The lower median of the integers ``value`` for each ``key``: (``key``, ``median``).

    Of n values in ascending order it is the one at position ceil(n / 2). Rows
    are first reduced to a count for each distinct value, then to a count for
    each range of values. Running totals over the ranges show which one holds
    the median, and only that range's values are put in order. Missing values
    and keys are left out.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.shiftright("value", range_bits)))
    up_to = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    # The median lies where the running total first reaches half of all rows.
    holds = (F.col("upto") * 2 >= F.col("total")) & ((F.col("upto") - F.col("n")) * 2 < F.col("total"))
    ranges = (counts.groupBy("key", "range").agg(F.sum("n").alias("n"))
              .withColumn("upto", F.sum("n").over(up_to))
              .withColumn("total", F.sum("n").over(Window.partitionBy("key")))
              .where(holds).select("key", "range", "total", (F.col("upto") - F.col("n")).alias("below")))
    in_range = Window.partitionBy("key").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(ranges, ["key", "range"])
            .withColumn("upto", F.col("below") + F.sum("n").over(in_range))
            .where(holds).select(F.col("key").alias(key), F.col("value").alias("median")))
