"""Suffix-minimum lookups: for a query index q, the least value at index >= q.

Used to find when a window closes (the first arrival in any later window) and
the event-time watermark (the first arrival at or past a threshold). The
input is one small table derived from a single aggregate of the rows: value
rows ``(index, value)`` and query rows ``(index, NULL)``, so the rows are
read once.

The scan is blocked so that no single task sees the whole table: a running
minimum inside each block of ``block_size`` consecutive indices (one window
partition per block), plus the minimum of all later blocks from a table with
one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE, QUERY = 0, 1


def suffix_min(items: DataFrame, block_size: int = 4096) -> DataFrame:
    """Answer the query rows of ``items``.

    ``items`` has ``__i`` (long index), ``__v`` (value, NULL on query rows),
    ``__m`` (:data:`VALUE` or :data:`QUERY`) and any payload columns. Returns
    the query rows with ``__res``: the least ``__v`` over value rows whose
    index is at least the query's (NULL when there is none).
    """
    both = items.withColumn("__blk", F.floor(F.col("__i") / block_size))
    # Descending index; at equal index value rows come before query rows.
    in_block = Window.partitionBy("__blk").orderBy(F.col("__i").desc(), F.col("__m"))
    running = both.withColumn(
        "__in", F.min("__v").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = both.groupBy("__blk").agg(F.min("__v").alias("__bv"))
    later = Window.orderBy(F.col("__blk").desc())
    blocks = blocks.withColumn(
        "__later", F.min("__bv").over(later.rowsBetween(Window.unboundedPreceding, -1)))
    hits = running.where(F.col("__m") == QUERY).join(blocks.select("__blk", "__later"), "__blk")
    return hits.withColumn("__res", F.least("__in", "__later")).drop("__in", "__later", "__blk")


def item(index, value, kind: int, **payload):
    """One entry of an items array: index, value (or NULL), kind, payload columns."""
    return F.struct(index.cast("long").alias("__i"), value.alias("__v"), F.lit(kind).alias("__m"),
                    *[c.alias(name) for name, c in payload.items()])
