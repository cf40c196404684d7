"""Column parsers for raw period and value text (JVM-side, whole-stage codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly YYYY-MM with a month 01-12, or exactly YYYY-MM-DD (validated by the date cast).
YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An optionally signed decimal number with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space trimmed from both ends of a value: the Unicode White_Space characters
# (tab, line feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
LARGEST_DOUBLE = 1.7976931348623157e308


def parse_period(raw: Column) -> Column:
    """First day of the month named by ``raw``; NULL unless exactly YYYY-MM or a real YYYY-MM-DD."""
    month_start = F.concat(raw, F.lit("-01")).try_cast("date")
    day = raw.try_cast("date")
    return (F.when(raw.rlike(YEAR_MONTH), month_start)
            .when(raw.rlike(YEAR_MONTH_DAY), F.trunc(day, "month"))
            .otherwise(F.lit(None).cast("date")))


def parse_number(raw: Column) -> Column:
    """DOUBLE of ``raw`` after removing every comma and trimming white space; NULL otherwise.

    Accepts optionally signed decimals with an optional exponent; rejects non-finite
    results (``1e999``), ``NaN``, ``inf``, type suffixes like ``1d`` and anything else.
    """
    text = F.trim(F.replace(raw, F.lit(","), F.lit("")), F.lit(WHITE_SPACE))
    number = text.try_cast("double")
    # The pattern already excludes NaN and Infinity spelled out; only overflow remains.
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) <= F.lit(LARGEST_DOUBLE)), number)
