"""Referential checks: foreign keys of feed records, key conflicts, and audits of stored tables.

A record's foreign key is valid on batch day *d* when its parent key has an active row after
that day's parent load. Keys are never deleted and a changed key always keeps one active row,
so a parent key is active on *d* exactly when its first stored version was inserted on or
before *d*. That turns the check into an equi-join against one row per parent key, which
never multiplies children and works for one day or a whole replay of many days at once. The
key's hash is a second join key for the reason given at ``quality.first_in_group``: children of
one hot parent, or without any, are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.operators.quality import REASON, first_in_group, is_kept
from feedload.spec import BATCH_DAY, DT_INSERTION, FILE_NAME, KEY_CONFLICT, LINE_NO, ORPHAN, FeedSpec, ForeignKey

ORPHAN_COLUMN = "orphan_column"
ORPHAN_PARENT = "orphan_parent"
ORPHAN_VALUE = "orphan_value"


def parent_first_days(parent_rows: DataFrame, parent_column: str) -> DataFrame:
    """One row per parent key with the day its first version was stored (``first_day``)."""
    return (
        parent_rows.groupBy(F.col(parent_column).alias("__pk"))
        .agg(F.min(F.to_date(F.col(DT_INSERTION))).alias("__first_day"))
    )


def missing_parents(records: DataFrame, column: str, first_days: DataFrame) -> DataFrame:
    """Values of ``column`` that no parent has on the first day they are used, one row each
    (``__pk``), with the day their parent comes, if it does (``__first_day``)."""
    used = records.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__value")).agg(F.min(BATCH_DAY).alias("__used"))
    found = used.join(first_days, F.col("__value") == F.col("__pk"), "left")
    late = F.col("__first_day").isNull() | (F.col("__first_day") > F.col("__used"))
    return found.where(late).select(F.col("__value").alias("__pk"), "__first_day")


def check_foreign_keys(
    checked: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parent_days: Mapping[str, DataFrame],
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Set reason ORPHAN on surviving records whose foreign key has no active parent that day.

    Keys are checked in order and a record fails once, on the first. ``parent_days`` maps a
    parent feed name to the output of ``parent_first_days``. Adds ``orphan_column``,
    ``orphan_parent`` and ``orphan_value`` naming the failed key.

    With ``keep``, which stores a frame and returns it as read back, the records only meet the
    values that lack a parent. These are few as a rule, and then no record is shuffled. The
    records are read once more for each key.
    """
    out = checked
    fails = []
    for i, fk in enumerate(foreign_keys):
        days = parent_days[fk.parent]
        if keep:
            days = keep(missing_parents(checked.where(F.col(REASON).isNull()), fk.column, days))
        first = days.select(
            F.col("__pk").alias(f"__pk{i}"), F.col("__first_day").alias(f"__first{i}"), F.xxhash64("__pk").alias(f"__hash{i}")
        )
        same = (out[fk.column] == first[f"__pk{i}"]) & (F.xxhash64(out[fk.column]) == first[f"__hash{i}"])
        out = out.join(first, same, "left")
        ok = F.col(f"__first{i}").isNotNull() & (F.col(f"__first{i}") <= F.col(BATCH_DAY))
        if keep:
            ok = (F.col(fk.column).isNotNull() & F.col(f"__pk{i}").isNull()) | ok
        fails.append((fk, ~ok))
    col_expr = F.lit(None).cast("string")
    parent_expr = F.lit(None).cast("string")
    value_expr = F.lit(None).cast("string")
    for fk, failed in reversed(fails):
        col_expr = F.when(failed, F.lit(fk.column)).otherwise(col_expr)
        parent_expr = F.when(failed, F.lit(fk.parent)).otherwise(parent_expr)
        value_expr = F.when(failed, F.col(fk.column)).otherwise(value_expr)
    candidate = F.col(REASON).isNull()
    out = out.withColumns(
        {
            ORPHAN_COLUMN: F.when(candidate, col_expr),
            ORPHAN_PARENT: F.when(candidate, parent_expr),
            ORPHAN_VALUE: F.when(candidate, value_expr),
        }
    )
    out = out.withColumn(REASON, F.coalesce(F.col(REASON), F.when(F.col(ORPHAN_COLUMN).isNotNull(), F.lit(ORPHAN))))
    return out.drop(*[f"__{name}{i}" for name in ("pk", "first", "hash") for i in range(len(foreign_keys))])


def mark_key_conflicts(
    checked: DataFrame,
    spec: FeedSpec,
    order: Sequence[str] = (FILE_NAME, LINE_NO),
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Among the surviving records of one batch day sharing a key, the last in ``order`` wins;
    the others get reason KEY_CONFLICT. Adds ``winner_file_name`` and ``winner_line_no``.
    For ``keep`` see ``first_in_group``."""
    flagged = checked.withColumn("__candidate", F.col(REASON).isNull())
    marked = first_in_group(flagged, ["__candidate", BATCH_DAY, *spec.key], order, last=True, prefix="winner_", keep=keep)
    lost = F.col("__candidate") & ~is_kept(order, prefix="winner_")
    return marked.withColumn(REASON, F.coalesce(F.col(REASON), F.when(lost, F.lit(KEY_CONFLICT)))).drop(
        "__candidate"
    )


def active_uniqueness(table: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """One row: stored rows, distinct keys, active rows, and keys without exactly one active row."""
    per_key = table.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bl_ligne_active").cast("long")).alias("a")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_active"),
        F.count_if(F.coalesce(F.col("a"), F.lit(0)) != 1).cast("bigint").alias("n_bad"),
    )


# ---------------------------------------------------------------------------- table audits


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def primary_key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(F.col(key))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("PRIMARY_KEY").alias("rule"),
            F.lit(key).alias("column_name"),
            _text(key).alias("value"),
            F.col("n_rows").cast("bigint"),
        )
    )


def not_null_violations(table: DataFrame, table_name: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in a NOT NULL column, grouped by column and primary-key value.

    One pass: each row emits the names of its null columns, which are then counted per key.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    exploded = (
        table.select(_text(key).alias("value"), F.explode(F.array_compact(names)).alias("column_name"))
    )
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.lit("NOT_NULL").alias("rule"),
        "column_name",
        "value",
        "n_rows",
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent key (any parent row counts)."""
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__pk"), "left_anti")


def foreign_key_violations(
    child: DataFrame, table_name: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Missing parent values with the number of child rows holding each."""
    return (
        orphan_values(child, column, parent, parent_key)
        .groupBy(F.col(column))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("FOREIGN_KEY").alias("rule"),
            F.lit(column).alias("column_name"),
            _text(column).alias("value"),
            "n_rows",
        )
    )


def foreign_key_summary(
    child: DataFrame, table_name: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """One row: children with a value, orphans, distinct missing values, and null values."""
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    labelled = child.select(F.col(column).alias("__v")).join(keys, F.col("__v") == F.col("__pk"), "left")
    orphan = F.col("__v").isNotNull() & F.col("__pk").isNull()
    return labelled.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count("__v").cast("bigint").alias("n_children"),
        F.count_if(orphan).cast("bigint").alias("n_orphans"),
        F.count_distinct(F.when(orphan, F.col("__v"))).cast("bigint").alias("n_missing_values"),
        F.count_if(F.col("__v").isNull()).cast("bigint").alias("n_null"),
    )
