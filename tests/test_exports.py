"""Exported text files: line numbers across blocks, and the comparison with delivered messages. All sales are made up."""

import os

import pytest

from panecraft.plans.exports import reconcile_exports
from panecraft.sources.text_files import read_text_lines

HEADER = "store_id,store_location,product_id,product_category,pieces_sold,buy_rate,sell_price,unix_timestamp\n"


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "4096")
    yield
    spark.conf.set(name, before)


def test_one_large_file_is_numbered_by_many_tasks(spark, tmp_path, small_blocks):
    lines = [f"{k}" + "x" * (k * 37 % 90) if k % 11 else "" for k in range(5000)]
    lines[700] = "long " * 3000
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_text("only line")
    (tmp_path / "c.csv").write_text("")
    assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 8
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in read_text_lines(spark, str(tmp_path)).collect()}
    assert got == {("a.csv", k + 1): line for k, line in enumerate(lines)} | {("b.csv", 1): "only line"}


def test_missing_sales_per_store_and_day(spark, tmp_path):
    def sale(store, clock, pieces=1):
        return f"{store},Pune,P1,Toys,{pieces},1,3,{clock}"
    day = 86400
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(HEADER + "\n".join(
        [sale("S", 5), sale("S", 5), sale("S", day), sale("", 7), sale("S", "soon"), sale("S", 10 ** 15), "no sale"]) + "\n")
    values = [sale("S", 5), sale("S", 5), sale("T", 9, -2), sale("S", ""), "broken,line"]
    messages = spark.createDataFrame([(f"m{max(k, 1)}", 0, k, v.encode()) for k, v in enumerate(values)],
                                     "msg_id string, p long, seq long, value binary").selectExpr(
        "msg_id", "timestamp_seconds(p) AS publish_ts", "seq", "value")
    got = reconcile_exports(spark, str(tmp_path / "files"), messages, str(tmp_path / "run"))
    # The first two messages share an id: copies of one sale.
    assert sorted((r.store_id, str(r.day), *r[2:]) for r in got.collect()) == [
        ("", "1970-01-01", 1, 0, 1, 2, 0, 2), ("S", "1970-01-01", 2, 1, 1, 4, 2, 2),
        ("S", "1970-01-02", 1, 0, 1, 2, 0, 2), ("T", "1970-01-01", 0, 1, -1, 0, -4, 4)]
    reasons = {side: sorted(r.reason for r in spark.read.parquet(str(tmp_path / "run" / side / "rejects")).collect())
               for side in ("export", "feed")}
    assert reasons == {"export": ["clock_out_of_range", "field_count", "no_clock"], "feed": ["field_count", "no_clock"]}
