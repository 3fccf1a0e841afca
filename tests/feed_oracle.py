"""Plain-Python oracle for message decoding and line validation.

It applies the rules literally, one row at a time: Python's strict UTF-8
decode, ``str.strip()``, ``str.split(',')`` and an integer test of optional
sign plus ASCII digits with surrounding whitespace.
"""

from __future__ import annotations

import re

SALES_FIELDS = ["store_id", "store_location", "product_id", "product_category",
                "pieces_sold", "buy_rate", "sell_price", "unix_timestamp"]
BATTLE_FIELDS = ["game_id", "winner_id", "winner_name", "winner_team_id", "winner_team_name",
                 "winner_weapon", "winner_weapon_rank", "winner_map", "loser_id", "loser_name",
                 "loser_team_id", "loser_team_name", "loser_weapon", "loser_weapon_rank",
                 "loser_map", "battle_time"]
_INT = re.compile(r"[+-]?[0-9]+")


def decode(value: bytes):
    try:
        return bytes(value).decode("utf-8").strip()
    except UnicodeDecodeError:
        return None


def as_int(text):
    if text is None:
        return None
    t = text.strip()
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def sales_reason(line):
    if line is None:
        return None, "bad_utf8"
    f = line.split(",")
    if len(f) != 8:
        return f, "field_count"
    if any(as_int(f[i]) is None for i in (4, 5, 6)):
        return f, "not_integer"
    return f, None


def battle_reason(line):
    if line is None:
        return None, "bad_utf8"
    f = line.split(",")
    if len(f) < 16:
        return f, "field_count"
    if any(as_int(f[i]) is None for i in (6, 13, 15)):
        return f, "not_integer"
    return f, None


def sales_row(f):
    out = {}
    for i, name in enumerate(SALES_FIELDS):
        out[name] = as_int(f[i]) if name in ("pieces_sold", "buy_rate", "sell_price", "unix_timestamp") else f[i]
    return out


def battle_row(f):
    out = {}
    for i, name in enumerate(BATTLE_FIELDS):
        out[name] = as_int(f[i]) if name in ("winner_weapon_rank", "loser_weapon_rank", "battle_time") else f[i]
    return out
