"""Exported till files read as text, one row per line with its number.

Spark reads a large file in blocks, each by another task. Lines are counted per block,
and the lines of the blocks before it are added to a line's place in its own block, so
numbers are exact whatever a file's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every file under ``path``.

    Lines are split at LF; a CR before it stays in the line. A final empty
    line after the last LF is not a line. An empty file has none.
    """
    scan = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__at"), F.col("value").alias("line"))
    # Written once: a second scan could cut the files elsewhere.
    lines = cut_lineage(scan)
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
              .select("file_name", "__block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    return lines.join(blocks, ["file_name", "__block"]).select(
        "file_name", (F.col("__before") + F.col("__at") - F.col("__first") + 1).alias("line_no"), "line")
