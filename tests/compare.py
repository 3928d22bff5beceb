"""Compare a Spark result with a DuckDB reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb

JSON_COLUMNS = {"lb_ligne_rejet"}


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v, column: str = ""):
    """A comparable form of a value: decimals and floats by value, times as text, JSON parsed."""
    if v is None:
        return None
    if column in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(json.loads(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(cols, rows):
    return Counter(tuple(canon(v, c) for v, c in zip(r, cols)) for r in rows)


def compare(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and a reference query; empty when equal."""
    s_cols = spark_df.columns
    s_rows = rows_of(s_cols, [tuple(r) for r in spark_df.collect()])
    d_cols, d_rows_raw = duck(folder, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark {s_cols} reference {d_cols}")
        return problems
    d_rows = rows_of(s_cols, d_rows_raw)
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    if only_s or only_d:
        problems.append(
            f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in reference "
            f"(spark {sum(s_rows.values())}, reference {sum(d_rows.values())})"
        )
        for r in list(only_s)[:limit]:
            problems.append(f"  spark only: {r}")
        for r in list(only_d)[:limit]:
            problems.append(f"  ref only:   {r}")
    return problems
