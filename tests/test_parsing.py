"""Line rules on small made-up inputs, and the raw text-file reader."""

import os
import tempfile

from pyspark.sql import functions as F

from panecraft.functions.parsing import parse_profit_sales
from panecraft.functions.sales import profit
from panecraft.functions.text import decode_line
from panecraft.plans.feeds import export_lines
from panecraft.sources.text_files import read_text_lines

# made-up sales lines covering each rule; expected: profit, or the status
CASES = [
    (b"S9,Mumbai,P1,Toys,3,10,14,100\r\n", 12),
    (b"S9,Mumbai,P1,Toys,3,14,10,100", -12),
    (b"S9,mumbai,P1,Toys,3,10,14,100", "ignored"),
    (b"S9, Mumbai,P1,Toys,3,10,14,100", "ignored"),
    (b"Store_id, Store_location, Product_id, Product_category, number_of_pieces_sold, buy_rate, sell_price,unix_timestamp",
     "ignored"),
    (b"S9,Pune,P1,Toys,x,10,14,100", "ignored"),
    (b"S9,Mumbai,P1,Toys,3.0,10,14,100", "not_integer"),
    (b"S9,Mumbai,P1,Toys,3,10,14", "field_count"),
    (b"S9,Mumbai,P1,Toys,3,10,14,100,9", "field_count"),
    (b"", "field_count"),
    (b"S9,Mumbai,P1,Toys,\xff,10,14,100", "bad_utf8"),
    (b"S9,Bangalore,P1,Toys, +3 ,10,14,NA", 12),
]


def test_profit_line_rules(spark):
    df = spark.createDataFrame([(i, bytearray(v)) for i, (v, _) in enumerate(CASES)], "i int, value binary")
    parsed = parse_profit_sales(df.withColumn("line", decode_line("value")))
    got = {r.i: (r.p if r["__reason"] is None else r["__reason"])
           for r in parsed.select("i", "__reason", profit().alias("p")).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(CASES)}


def test_read_text_lines_and_export_rules(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    # made-up till export files: one with a header line and CRLF ends, one without a header
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write(b"store_id,store_location,product_id,product_category,pieces_sold,buy_rate,sell_price,unix_timestamp\r\n"
                 b"S1,Mumbai,P1,Toys,2,10,15,100\r\n\r\nS1,Mumbai,P1,Toys,2,x,15,100\r\n")
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write(b"S2,Pune,P2,Toys,1,1,2,5\nS2,Pune,P2,Toys,1,1,2\n")
    with open(os.path.join(folder, "c.csv"), "wb") as fh:
        fh.write(b"h\nS3,Pune,P3,Toys,1,1,2,5\n\n")
    lines = read_text_lines(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "store_id,store_location,product_id,product_category,pieces_sold,buy_rate,sell_price,unix_timestamp\r"),
        ("a.csv", 2, "S1,Mumbai,P1,Toys,2,10,15,100\r"), ("a.csv", 3, "\r"),
        ("a.csv", 4, "S1,Mumbai,P1,Toys,2,x,15,100\r"),
        ("b.csv", 1, "S2,Pune,P2,Toys,1,1,2,5"), ("b.csv", 2, "S2,Pune,P2,Toys,1,1,2"),
        ("c.csv", 1, "h"), ("c.csv", 2, "S3,Pune,P3,Toys,1,1,2,5"), ("c.csv", 3, "")]
    parsed = export_lines(lines).withColumn("f", F.element_at(F.split("file_name", "/"), -1))
    result = sorted((r.f, r.line_no, r["__reason"]) for r in parsed.select("f", "line_no", "__reason").collect())
    assert result == [("a.csv", 2, None), ("a.csv", 3, "field_count"), ("a.csv", 4, "not_integer"),
                      ("b.csv", 2, "field_count"), ("c.csv", 2, None), ("c.csv", 3, "field_count")]
