from pyspark.sql import functions as F
from pyspark.sql import types as T
from panecraft.functions.scoring import battle_points
from panecraft.functions.text import decode_line, is_integer_text, split_fields, to_long
from panecraft.functions.timecols import utc_text


def test_decode_and_strip(spark):
    raw = [b"STR_9,Mumbai\r\n", "　 a b  \t".encode(), b"\xff\xfe", b"", b" \r\n",
           b"\xed\xa0\x80", b"caf\xc3\xa9 "]
    df = spark.createDataFrame([(bytearray(v),) for v in raw], "value binary")
    got = [r[0] for r in df.select(decode_line("value")).collect()]
    assert got == ["STR_9,Mumbai", "a b", None, "", "", None, "café"]


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",)], "s string")
    got = [r[0] for r in df.select(split_fields("s")).collect()]
    assert got == [["a", "", "b", ""], [""]]


def test_integer_rule(spark):
    cases = {" 7 ": 7, "+3": 3, "-12": -12, "3.0": None, "": None, "NA": None, "1e2": None,
             "-": None, "1_0": None, " 7　": 7, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: (r[1], r[2]) for r in df.select("s", is_integer_text("s"), to_long("s")).collect()}
    for text, value in cases.items():
        assert got[text] == (value is not None, value), text


def test_battle_points_hand_cases(spark):
    # rank difference, battle time, maps differ -> score (None = unscored)
    cases = [(7, 10, True, 10), (6, 20, False, 6), (4, 21, False, 5), (3, 30, True, 7),
             (0, 31, False, 3), (0, 40, False, 3), (-8, 41, False, 2), (7, 9, True, None),
             (7, None, True, None)]
    rows = [(d + 1, 1, t, "A", "B" if differ else "A") for d, t, differ, _ in cases]
    df = spark.createDataFrame(rows, "winner_weapon_rank long, loser_weapon_rank long, battle_time long, "
                                     "winner_map string, loser_map string")
    got = [r[0] for r in df.select(battle_points()).collect()]
    assert got == [c[3] for c in cases]


def test_map_points_null_rule(spark):
    df = spark.createDataFrame([(None, None), (None, "X")], "winner_map string, loser_map string")
    df = df.select(F.lit(5).cast("long").alias("winner_weapon_rank"), F.lit(1).cast("long").alias("loser_weapon_rank"),
                   F.lit(15).cast("long").alias("battle_time"), "winner_map", "loser_map")
    assert [r[0] for r in df.select(battle_points()).collect()] == [2 + 4, 2 + 4 + 3]


def test_utc_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark.range(1).select(utc_text(F.timestamp_micros(F.lit(1_769_850_300_000_250))), utc_text(
            F.lit(None).cast("timestamp"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2026-01-31 09:05:00.000250", None)
