"""Checks shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows with their largest component near one, so that squares stay within range.

    Scaling by powers of two changes no digit, and no cosine.
    """
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    rows = scaled(rows)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
