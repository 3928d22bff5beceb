"""Column expressions shared by the operators: missing values, strict conversion, comparison."""

from feedload.functions.convert import (
    batch_time,
    convert,
    differs,
    is_bad,
    is_too_long,
    to_decimal,
    to_int,
    to_timestamp,
)
from feedload.functions.missing import (
    DEFAULT_MISSING_TOKENS,
    any_missing,
    count_missing,
    missing_tokens,
    normalize,
    normalize_columns,
)

__all__ = [
    "DEFAULT_MISSING_TOKENS",
    "any_missing",
    "batch_time",
    "convert",
    "count_missing",
    "differs",
    "is_bad",
    "is_too_long",
    "missing_tokens",
    "normalize",
    "normalize_columns",
    "to_decimal",
    "to_int",
    "to_timestamp",
]
