"""Period and number parsers: exact formats only, finite numbers only."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodica.functions.parsing import parse_number, parse_period

PERIODS = [
    ("2020-07", dt.date(2020, 7, 1)),
    ("2020-07-01", dt.date(2020, 7, 1)),
    ("2020-07-31", dt.date(2020, 7, 1)),
    ("2020-13", None), ("2020-02-30", None), ("2020-Q1", None), ("2020", None),
    ("2020-7", None), ("2020-07-15 junk", None), (" 2020-07", None), ("", None), (None, None),
]

NUMBERS = [
    ("1,234.50", 1234.5), ("1,2,3", 123.0), ("-3.5", -3.5), ("1e3", 1000.0), ("0", 0.0),
    (" 12 ", 12.0), ("\t7\n", 7.0), ("+5", 5.0), (".5", 0.5), ("5.", 5.0),
    ("\u00a012\u3000", 12.0), ("1,234\r\n", 1234.0),
    ("-", None), ("n.a.", None), ("(5)", None), ("1d", None), ("NaN", None), ("inf", None),
    ("1e999", None), ("", None), (None, None), ("0x1p3", None), ("1 000", None),
]


def test_parse_period(spark):
    df = spark.createDataFrame(PERIODS, "raw string, expected date")
    got = df.select("expected", parse_period(F.col("raw")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["expected"]


@pytest.mark.parametrize("raw,expected", NUMBERS)
def test_parse_number(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse_number(F.col("raw"))).first()[0] == expected
