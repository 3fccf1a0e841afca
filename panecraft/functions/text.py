"""Decoding, trimming, splitting and integer checks as Column expressions.

All of it runs in the JVM: strict UTF-8 validation, a strip of surrounding
Unicode whitespace and a comma split that keeps empty trailing fields, like
Python's ``str.split(',')``. Validation is written so that one row costs one
anchored pattern match: a line is not split just to be checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: Unicode White_Space plus the
# four ASCII information separators 0x1C-0x1F.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regular-expression class.
WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

def _digits_up_to(limit: str) -> str:
    """Pattern of the numbers with as many digits as ``limit`` that don't exceed it."""
    lower = [f"{limit[:k]}[0-{int(d) - 1}][0-9]{{{len(limit) - k - 1}}}" for k, d in enumerate(limit) if d != "0"]
    return "|".join([*lower, limit])


# An integer that fits a BIGINT: optional sign and ASCII digits, surrounding whitespace allowed.
INTEGER_BODY = (rf"(?:[+-]?0*(?:[0-9]{{1,18}}|{_digits_up_to(str(2**63 - 1))})"
                rf"|-0*{2**63})")
INTEGER_FIELD = WS_CLASS + "*" + INTEGER_BODY + WS_CLASS + "*"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8_strict(value: Column | str) -> Column:
    """Bytes to text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col_of(value).cast("string"))


def strip_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (CR, LF, U+00A0, U+3000...)."""
    return F.btrim(col_of(text), F.lit(WHITESPACE))


def decode_line(value: Column | str) -> Column:
    """Strict decode followed by the strip: the text line a message carries."""
    return strip_unicode(decode_utf8_strict(value))


def split_fields(line: Column | str) -> Column:
    """Split on every comma, no quoting, keeping empty fields (limit -1)."""
    return F.split(col_of(line), ",", -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when it is missing."""
    return F.get(col_of(fields), index)


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields (an empty line has one)."""
    c = col_of(line)
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))) + 1


def fields_pattern(n_fields: int, integer_fields: list[int], more_allowed: bool = False) -> str:
    """An anchored pattern for a line of ``n_fields`` fields with integers at the given positions."""
    parts = [INTEGER_FIELD if i in integer_fields else "[^,]*" for i in range(n_fields)]
    tail = "(,.*)?" if more_allowed else ""
    return "(?s)^" + ",".join(parts) + tail + "$"


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an integer: sign, ASCII digits, padding allowed."""
    return col_of(text).rlike("(?s)^" + INTEGER_FIELD + "$")


def to_long(text: Column | str) -> Column:
    """The integer a text holds, or NULL when it holds none."""
    c = col_of(text)
    return F.when(is_integer_text(c), strip_unicode(c).cast("long"))
