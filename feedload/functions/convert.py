"""Strict text-to-type conversion of feed values, as built-in Spark expressions.

ANSI casts raise on bad input and lenient ones accept too much (a cast to int takes ``'3.0'``
on some paths, a timestamp parse accepts a missing seconds field), so each conversion first
checks the exact text shape with a regular expression and only then converts. A value that
fails is returned as null, and ``*_is_bad`` says whether a present value failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.spec import DECIMAL, INTEGER, TEXT, TIMESTAMP, Field

# Optional sign, at most 14 integer digits (decimal(18,4)), optionally '.' and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]{1,14}(\.[0-9]+)?\z"
# Optional sign and digits; the range check is the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# yyyy-MM-dd HH:mm:ss with a plausible clock; the calendar check is make_timestamp_ntz.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# Optional sign, digits, optional fraction, optional exponent: what a double parser accepts here.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: str | Column) -> Column:
    """decimal(18,4) of the text, rounded half up past 4 decimals; null when it does not convert."""
    v = _col(c)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("decimal(18,4)"))


def to_int(c: str | Column) -> Column:
    """32-bit integer of the text; null when it is not a sign and digits in range."""
    v = _col(c)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("int"))


def to_timestamp(c: str | Column) -> Column:
    """timestamp_ntz of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else null."""
    v = _col(c)
    # Once the shape is checked, every part sits at a fixed position.
    part = [F.substring(v, pos, length).cast("int") for pos, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(v.rlike(TIMESTAMP_PATTERN), made)


CONVERTERS = {DECIMAL: to_decimal, INTEGER: to_int, TIMESTAMP: to_timestamp}


def convert(field: Field, c: str | Column | None = None) -> Column:
    """The typed value of a field's text (text fields are returned unchanged)."""
    src = _col(c if c is not None else field.name)
    if field.kind == TEXT:
        return src
    return CONVERTERS[field.kind](src)


def is_bad(field: Field, text: str | Column, typed: str | Column) -> Column:
    """True when a present value failed to convert."""
    if field.kind == TEXT:
        return F.lit(False)
    return _col(text).isNotNull() & _col(typed).isNull()


def is_too_long(field: Field, c: str | Column | None = None) -> Column:
    """True when a text value has more characters than the field's width."""
    if field.kind != TEXT or field.width is None:
        return F.lit(False)
    v = _col(c if c is not None else field.name)
    return F.coalesce(F.char_length(v) > field.width, F.lit(False))


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: null equals null, and null differs from any value."""
    return ~a.eqNullSafe(b)


def batch_time(day: str | Column) -> Column:
    """The batch time of a batch day: that day at 00:00, as timestamp_ntz."""
    return _col(day).cast("date").cast("timestamp_ntz")
