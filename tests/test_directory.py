"""The players table is the same for any order of messages, any batches and after a restart."""

import os
import tempfile

import pandas as pd

from panecraft.sources.bucketed import BucketedTable
from panecraft.streaming.directory import  player_directory_feed

from .compare import data_dir, rows_of


def _rows(df):
    return rows_of(df.toPandas())


def test_a_merge_rewrites_only_touched_buckets(spark):
    folder = tempfile.mkdtemp()
    table = BucketedTable(spark, folder, "k", "k string, n long",
                          lambda df: df.groupBy("bucket", "k").agg({"n": "max"}).withColumnRenamed("max(n)", "n"), 8)
    assert table.read().count() == 0

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k string, n long")

    table.merge(rows(*((f"k{i}", i) for i in range(50))), 0)
    table.merge(rows(("k3", 100), ("k3", 7), ("k4", 1)), 1)
    table.merge(rows(("k3", 100), ("k3", 7), ("k4", 1)), 1)
    table.merge(rows(), 2)
    assert dict(map(tuple, table.read().collect())) == {f"k{i}": 100 if i == 3 else i for i in range(50)}
    assert len([n for n in os.listdir(os.path.join(folder, "data", "batch=1")) if n.startswith("bucket=")]) <= 2
