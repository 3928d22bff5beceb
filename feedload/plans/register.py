"""Loading a set of related tables once, by rules that the user declares.

Each table is described by a ``TableSpec``; the load order follows from the foreign keys. Every row
gets one outcome: the first rule it breaks, or LOADED. Rows have no order, so where different rows
share a primary key, none of them can be trusted and all are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.spec import DUPLICATE, KEY_CONFLICT, NULL_VALUE, ORPHAN, TOO_LONG, ForeignKey, parents_first

LOADED = "LOADED"


@dataclass(frozen=True)
class TableSpec:
    """A table: its primary key, columns that may not be null, longest texts, and parents."""

    name: str
    key: str
    required: tuple[str, ...]
    widths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


def judge(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with their outcome. ``parents`` holds the loaded tables that foreign keys name."""
    any_of = lambda conditions: F.coalesce(F.greatest(F.lit(False), F.lit(False), *conditions), F.lit(False))
    missing = any_of([F.col(c).isNull() for c in spec.required])
    too_long = any_of([F.length(c) > n for c, n in spec.widths.items()])
    fails = F.when(missing, F.lit(NULL_VALUE)).when(too_long, F.lit(TOO_LONG))
    # Copies become one row that knows how many there were, so none is moved twice.
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("__copies")).withColumn("outcome", fails)
    for i, fk in enumerate(spec.foreign_keys):
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(f"__pk{i}"), F.xxhash64(fk.parent_column).alias("__h"))
        once = once.join(keys, (F.col(fk.column) == F.col(f"__pk{i}")) & (F.xxhash64(fk.column) == F.col("__h")), "left").drop("__h")
        lost = F.col(fk.column).isNotNull() & F.col(f"__pk{i}").isNull()
        once = once.withColumn("outcome", F.coalesce("outcome", F.when(lost, F.lit(ORPHAN)))).drop(f"__pk{i}")
    left = F.col("outcome").isNull()
    shared = F.count_if(left).over(Window.partitionBy(spec.key, left)) > 1
    once = once.withColumn("outcome", F.coalesce("outcome", F.when(shared, F.lit(KEY_CONFLICT)), F.lit(LOADED)))
    # All copies of a row that breaks a rule of its own break it; of others, all but one are surplus.
    alone = F.col("outcome").isin(NULL_VALUE, TOO_LONG)
    counts = F.when(alone, F.array(F.struct("outcome", F.col("__copies").alias("n")))).otherwise(
        F.array(F.struct("outcome", F.lit(1).cast("long").alias("n")), F.struct(F.lit(DUPLICATE).alias("outcome"), (F.col("__copies") - 1).alias("n")))
    )
    return once.select(*rows.columns, F.explode(counts).alias("__o")).select(*rows.columns, "__o.outcome", F.col("__o.n").alias("n_rows")).where("n_rows > 0")


def load_tables(read: Callable[[str], DataFrame], specs: Iterable[TableSpec], root: str) -> dict[str, DataFrame]:
    """Load tables, parents first: each row's outcome by table name.

    ``read`` gives the rows of a table by name. Accepted rows are written to ``root``/<table>, rejected
    ones with their outcome and n_rows, the number of copies, to ``root``/rejected/<table>.
    """
    judged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for spec in parents_first(specs):
        rows = read(spec.name)
        found = judge(rows, spec, loaded)
        found.write.parquet(f"{root}/judged/{spec.name}")
        judged[spec.name] = found = rows.sparkSession.read.parquet(f"{root}/judged/{spec.name}")
        found.where(F.col("outcome") == LOADED).select(*rows.columns).write.parquet(f"{root}/{spec.name}")
        found.where(F.col("outcome") != LOADED).write.parquet(f"{root}/rejected/{spec.name}")
        loaded[spec.name] = rows.sparkSession.read.parquet(f"{root}/{spec.name}")
    return judged
