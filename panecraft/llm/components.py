"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (``node``, ``root``).

    ``links`` has the long columns ``a`` and ``b``; order, repeats and loops
    don't matter. Every round hangs each node's larger and then its smaller
    neighbours under the smallest one, which halves paths, so a few rounds do
    even for long chains. Each round's links are written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, turn = None, 0
    while True:
        path = join_path(folder, f"round={turn}")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        edges = (wide.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
    roots = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct().toDF("node", "root").join(roots.select("node"), "node", "left_anti"))
