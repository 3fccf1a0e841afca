"""Store-sales expressions: the city filter and profit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two cities whose stores the profit jobs report on (exact, case-sensitive).
PROFIT_CITIES = ("Bangalore", "Mumbai")


def in_cities(location: Column | str, cities=PROFIT_CITIES) -> Column:
    """Exact text match; NULL and differently cased or padded names fail."""
    c = F.col(location) if isinstance(location, str) else location
    return F.coalesce(c.isin(*cities), F.lit(False))


def profit(sell_price="sell_price", buy_rate="buy_rate", pieces_sold="pieces_sold") -> Column:
    """(sell price - buy rate) x pieces; losses and zero pieces are kept."""
    return ((F.col(sell_price) - F.col(buy_rate)) * F.col(pieces_sold)).cast("long")


def has_numbers(*cols: str) -> Column:
    """All the given measure columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
