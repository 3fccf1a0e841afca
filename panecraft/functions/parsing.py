"""Validation and typing of sales and battle lines.

A line is split on every comma with no quoting and no per-field trim. Each
parser adds ``__reason``: NULL for a valid line, else the first failed check
(``bad_utf8``, ``field_count``, ``not_integer``). The checks count commas and
match one anchored pattern per line; typed columns split the line and are
only meaningful on valid lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import (BATTLE_FIELDS, BATTLE_INT_FIELDS, REASON_BAD_UTF8, REASON_BATTLE_TIME,
                       REASON_FIELD_COUNT, REASON_NOT_INTEGER, SALES_FIELDS, SALES_INT_FIELDS)
from .sales import in_cities
from .text import field, field_count, fields_pattern, split_fields, to_long

IGNORED = "ignored"
SALES_INT_POS = [SALES_FIELDS.index(n) for n in SALES_INT_FIELDS]
BATTLE_INT_POS = [BATTLE_FIELDS.index(n) for n in BATTLE_INT_FIELDS]
CLOCK_POS = SALES_FIELDS.index("unix_timestamp")


def _typed(fields: Column, names: list[str], int_names: list[str]) -> list[Column]:
    out = []
    for i, name in enumerate(names):
        f = field(fields, i)
        out.append((to_long(f) if name in int_names else f).alias(name))
    return out


def parse_sales(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed sales columns and ``__reason`` for every line, all cities.

    Valid: exactly 8 fields and pieces, buy rate and sell price integers; the
    till clock is typed when it is an integer and NULL otherwise.
    """
    c = F.col(line)
    reason = (F.when(c.isNull(), F.lit(REASON_BAD_UTF8))
               .when(field_count(c) != len(SALES_FIELDS), F.lit(REASON_FIELD_COUNT))
               .when(~c.rlike(fields_pattern(len(SALES_FIELDS), SALES_INT_POS)), F.lit(REASON_NOT_INTEGER)))
    return df.select("*", *_typed(split_fields(line), SALES_FIELDS, SALES_INT_FIELDS + ["unix_timestamp"]),
                     reason.alias("__reason"))


def parse_profit_sales(df: DataFrame, line: str = "line", require_timestamp: bool = False,
                       cities=None) -> DataFrame:
    """Sales lines for the profit jobs: city filter first, then validation.

    Lines with fewer than two fields are rejected; lines of other cities are
    marked ``ignored`` and never validated; the rest need 8 fields, integer
    pieces, buy rate and sell price (and an integer till clock when
    ``require_timestamp``).
    """
    c = F.col(line)
    ints = SALES_INT_POS + ([CLOCK_POS] if require_timestamp else [])
    location = F.regexp_extract(c, "^[^,]*,([^,]*)", 1)
    city = in_cities(location) if cities is None else in_cities(location, cities)
    n = field_count(c)
    reason = (F.when(c.isNull(), F.lit(REASON_BAD_UTF8))
               .when(n < 2, F.lit(REASON_FIELD_COUNT))
               .when(~city, F.lit(IGNORED))
               .when(n != len(SALES_FIELDS), F.lit(REASON_FIELD_COUNT))
               .when(~c.rlike(fields_pattern(len(SALES_FIELDS), ints)), F.lit(REASON_NOT_INTEGER)))
    return df.select("*", *_typed(split_fields(line), SALES_FIELDS, SALES_INT_FIELDS + ["unix_timestamp"]),
                     reason.alias("__reason"))


def parse_battles(df: DataFrame, line: str = "line", reject_short_battles: bool = False) -> DataFrame:
    """Typed battle columns and ``__reason``.

    Valid: at least 16 fields (the rest ignored) and integer ranks and battle
    time. With ``reject_short_battles`` a battle under 10 s is rejected too,
    since it cannot be scored.
    """
    c = F.col(line)
    reason = (F.when(c.isNull(), F.lit(REASON_BAD_UTF8))
               .when(field_count(c) < len(BATTLE_FIELDS), F.lit(REASON_FIELD_COUNT))
               .when(~c.rlike(fields_pattern(len(BATTLE_FIELDS), BATTLE_INT_POS, more_allowed=True)),
                     F.lit(REASON_NOT_INTEGER)))
    if reject_short_battles:
        t = to_long(field(split_fields(line), BATTLE_FIELDS.index("battle_time")))
        reason = reason.when(t < 10, F.lit(REASON_BATTLE_TIME))
    return df.select("*", *_typed(split_fields(line), BATTLE_FIELDS, BATTLE_INT_FIELDS), reason.alias("__reason"))
