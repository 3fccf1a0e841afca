"""Every message of the given feeds is read as the rules say, one row at a time in plain Python."""

import pytest

from panecraft.plans import feeds
from panecraft.schemas import BATTLE_FIELDS, SALES_FIELDS
from panecraft.sources.tables import read_table

from . import feed_oracle as rules
from .compare import data_dir


@pytest.mark.parametrize("feed, parse, fields, reason, row", [
    ("shop_feed", feeds.parsed_sales_messages, SALES_FIELDS, rules.sales_reason, rules.sales_row),
    ("game_feed", feeds.parsed_battle_messages, BATTLE_FIELDS, rules.battle_reason, rules.battle_row)])
def test_reasons_and_fields(spark, feed, parse, fields, reason, row):
    got = parse(read_table(spark, data_dir("odd"), feed)).select("value", "__reason", *fields).collect()
    assert got
    for r in got:
        found, why = reason(rules.decode(r.value))
        assert r["__reason"] == why
        if why is None:
            assert {f: r[f] for f in fields} == row(found)
