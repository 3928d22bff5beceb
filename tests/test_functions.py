"""Column functions: missing-value tokens and strict conversions, on odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feedload.functions import normalize, to_decimal, to_int, to_timestamp
from feedload.functions.missing import DEFAULT_MISSING_TOKENS


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_whole_field_and_case_sensitive(spark):
    values = ["", "NA", "N/A", "null", "None", "nan", "#N/A", " NA", "Na", " ", "na ", "04120", None]
    out = _one(spark, values, normalize)
    assert out == [None, None, None, None, None, None, None, " NA", "Na", " ", "na ", "04120", None]


def test_every_default_token_is_missing(spark):
    assert all(v is None for v in _one(spark, list(DEFAULT_MISSING_TOKENS), normalize))


def test_token_list_is_a_parameter(spark):
    out = _one(spark, ["NA", "x"], lambda c: normalize(c, tokens=["x"]))
    assert out == ["NA", None]


def test_decimal_conversion(spark):
    values = ["2.5", "2.50", "-3", "+4.1", "1.23455", "2,5", "abc", "€15", "1e3", " 1", "12345678901234", "123456789012345", ".5", "5."]
    out = _one(spark, values, to_decimal)
    assert out[:5] == [Decimal("2.5000"), Decimal("2.5000"), Decimal("-3.0000"), Decimal("4.1000"), Decimal("1.2346")]
    assert out[5:10] == [None] * 5
    assert out[10] == Decimal("12345678901234.0000")
    assert out[11:] == [None, None, None]


def test_int_conversion(spark):
    values = ["3", "+3", "-2", "2147483647", "2147483648", "3.0", "2,5", "x", "deux", " 3"]
    assert _one(spark, values, to_int) == [3, 3, -2, 2147483647, None, None, None, None, None, None]


def test_timestamp_conversion(spark):
    values = ["2024-03-03 15:37:04", "2024-02-30 10:00:00", "05/03/2024 14:10", "2024-03-03 24:00:00",
              "2024-03-03 15:37", "2024-03-03T15:37:04", "2024-02-29 00:00:00", "2023-02-29 00:00:00"]
    out = _one(spark, values, to_timestamp)
    assert out == [dt.datetime(2024, 3, 3, 15, 37, 4), None, None, None, None, None, dt.datetime(2024, 2, 29), None]
