"""Missing-value normalisation of raw feed text.

Feeds spell a missing value in many ways. A field is missing when it is null, empty, or exactly
one of the tokens below; the match is whole-field and case-sensitive, with no trimming, so a
lone space or ``' NA'`` stays a value. Spark's CSV ``nullValue`` accepts a single token, so the
list is applied as one ``isin`` per column instead, which stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default missing-value tokens of the pandas CSV reader, besides the empty field.
DEFAULT_MISSING_TOKENS: tuple[str, ...] = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def missing_tokens(tokens: Iterable[str] | None = None) -> list[str]:
    """The token list to use: the given one, or the default; the empty field always counts."""
    chosen = DEFAULT_MISSING_TOKENS if tokens is None else tuple(tokens)
    return sorted(set(chosen) | {""})


def normalize(column: str | Column, tokens: Iterable[str] | None = None) -> Column:
    """The column's text, or null when it is null, empty or a missing-value token."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~c.isin(missing_tokens(tokens)), c)


def normalize_columns(df: DataFrame, columns: Sequence[str], tokens: Iterable[str] | None = None) -> DataFrame:
    """Normalise the named columns in place, leaving every other column as it is."""
    tok = missing_tokens(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(tok), F.col(c)) for c in columns})


def count_missing(columns: Sequence[str]) -> Column:
    """Number of null columns among ``columns`` in a row, as an int."""
    if not columns:
        return F.lit(0)
    total = None
    for c in columns:
        term = F.col(c).isNull().cast("int")
        total = term if total is None else total + term
    return total


def any_missing(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
