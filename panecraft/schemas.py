"""Declared schemas of the message feeds and typed tables.

Nothing is ever inferred: the sales header line has stray spaces and the
battle feed has no header at all, so every reader takes one of these.
"""

from pyspark.sql import types as T

# One broker message: id, publish time, publisher sequence number, raw bytes.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Sales line fields, in wire order.
SALES_FIELDS = [
    "store_id", "store_location", "product_id", "product_category",
    "pieces_sold", "buy_rate", "sell_price", "unix_timestamp",
]
SALES_INT_FIELDS = ["pieces_sold", "buy_rate", "sell_price"]

SALES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_location", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("pieces_sold", T.LongType()),
    T.StructField("buy_rate", T.LongType()),
    T.StructField("sell_price", T.LongType()),
    T.StructField("unix_timestamp", T.LongType()),
])

# Battle line fields, in wire order (16; further fields are ignored).
BATTLE_FIELDS = [
    "game_id", "winner_id", "winner_name", "winner_team_id", "winner_team_name",
    "winner_weapon", "winner_weapon_rank", "winner_map", "loser_id", "loser_name",
    "loser_team_id", "loser_team_name", "loser_weapon", "loser_weapon_rank",
    "loser_map", "battle_time",
]
BATTLE_INT_FIELDS = ["winner_weapon_rank", "loser_weapon_rank", "battle_time"]

BATTLE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("publish_ts", T.TimestampType())]
    + [T.StructField(name, T.LongType() if name in BATTLE_INT_FIELDS else T.StringType())
       for name in BATTLE_FIELDS]
)

# Exported till files, one row per text line.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Reasons a line is quarantined, in the order the checks run.
REASON_BAD_UTF8 = "bad_utf8"
REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"
REASON_BATTLE_TIME = "battle_time_under_10"
