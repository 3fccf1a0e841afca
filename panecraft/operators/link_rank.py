"""PageRank of a weighted graph, to a stated relative accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_path, new_run_dir


def link_rank(links: DataFrame, damping: float = 0.85, accuracy: float = 5e-4) -> DataFrame:
    """The rank of every node: (``node``, ``rank``); ranks add up to 1.

    ``links`` has ``source``, ``target`` and ``n``, the number of links between
    the two, one row for each pair. A node passes ``damping`` of its rank on, in
    proportion to its links, and a node without outgoing links to all nodes alike.

    Rounds end when no rank changes by more than ``accuracy`` of the share that
    every node gets regardless of links. What all further rounds could add is
    then below ``accuracy`` times the rank itself, for every node. Each round is
    written to the shared folder, so lost executors cost one round at most; the
    driver sees two numbers a round.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "link_rank")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = kept(links.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share")),
                  "shares")
    ends = F.inline(F.array(F.struct(F.col("source").alias("node"), F.lit(False).alias("is_end")),
                            F.struct(F.col("target").alias("node"), F.lit(True).alias("is_end"))))
    nodes = kept(shares.select(ends).groupBy("node").agg(F.min("is_end").alias("is_end")), "nodes")
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks, turn = nodes.withColumn("rank", F.lit(1.0 / n_nodes)), 0
    at_ends = F.sum(F.when(F.col("is_end"), F.col("rank")).otherwise(0.0)).alias("at_ends")
    held = ranks.agg(at_ends).first()["at_ends"]
    while True:
        flows = (shares.join(ranks.select(F.col("node").alias("source"), "rank"), "source")
                 .select(F.col("target").alias("node"), (F.col("share") * F.col("rank")).alias("flow"),
                         F.lit(0.0).alias("before"), F.lit(False).alias("is_end")))
        own = ranks.select("node", F.lit(0.0).alias("flow"), F.col("rank").alias("before"), "is_end")
        base = (1 - damping + damping * held) / n_nodes
        ranks = (flows.union(own).groupBy("node")
                 .agg((F.lit(base) + damping * F.sum("flow")).alias("rank"), F.sum("before").alias("before"),
                      F.max("is_end").alias("is_end")))
        ranks, turn = kept(ranks, f"round={turn}"), turn + 1
        state = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before"))).alias("change"), at_ends).first()
        held = state["at_ends"]
        if state["change"] <= accuracy * (1 - damping) / n_nodes:
            return ranks.select("node", "rank")
