"""Values at the edges: integer range, unfinished streams, late messages and small distinct counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panecraft.functions.text import INTEGER_FIELD
from panecraft.schemas import MESSAGE_SCHEMA


def test_integers_up_to_the_bigint_limits(spark):
    good = ["9223372036854775807", "-9223372036854775808", "1700000000000000000", "+0009223372036854775807", " 7 ", "-0"]
    bad = ["9223372036854775808", "-9223372036854775809", "10000000000000000000", "3.0", "", "-"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = {r.v: r.ok for r in rows.select("v", F.col("v").rlike(f"^{INTEGER_FIELD}$").alias("ok")).collect()}
    assert got == {v: v in good for v in good + bad}


def _message(spark, folder, name, msg_id, hour):
    spark.createDataFrame([(msg_id, dt.datetime(2026, 1, 9, hour, tzinfo=dt.timezone.utc), 1, b"x")], MESSAGE_SCHEMA).coalesce(
        1).write.parquet(f"{folder}/{name}")


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(20_000 * 19).select((F.col("id") % 20_000).alias("k"), F.col("id").cast("string").alias("v"))
    counts = rows.groupBy("k").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14)).alias("n"))
    assert counts.where("n <> 19").count() == 0
