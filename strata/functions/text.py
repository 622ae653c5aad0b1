"""Text functions as native Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when reading numbers from
# text: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Decimal or exponent notation, optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinities, compared in lower case.
SPECIAL_FLOAT_PATTERN = r"^(nan|[+-]?(inf|infinity))$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_whitespace(c) -> Column:
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))



def clean_craft(c) -> Column:
    """Craft code as silver keys it: spaces trimmed, then upper-cased."""
    return F.upper(F.trim(_col(c)))


def is_float_text(c) -> Column:
    """True when text is a decimal, exponent, NaN or infinity literal after trimming."""
    s = strip_ascii_whitespace(c)
    return s.rlike(DECIMAL_PATTERN) | F.lower(s).rlike(SPECIAL_FLOAT_PATTERN)



def parse_double(c) -> Column:
    """Text to double: surrounding ASCII white space ignored, anything else null."""
    s = strip_ascii_whitespace(c)
    return F.when(is_float_text(c), s.try_cast("double"))


def parse_integer(c, type_name: str = "bigint") -> Column:
    s = strip_ascii_whitespace(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))


def utf8_text(c) -> Column:
    """Binary to text as UTF-8; invalid byte sequences never fail the job."""
    return _col(c).cast("string")
