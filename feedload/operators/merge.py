"""Merging checked records into stored tables.

Dimensions keep history (slowly changing dimension, type 2): a record whose key has no active
row is inserted active; one that differs from the active row in a tracked field deactivates
every stored row of its key and is inserted active; an equal one changes nothing. The fact is
insert-only: a record whose key is already stored is skipped.

``classify_versions`` does the dimension rule for any number of batch days at once. After a
day's merge the active row of a key always carries the values of the key's latest surviving
record, so a record is NEW when its key has no earlier version and CHANGED when it differs from
the version just before it: a ``lag`` over the key ordered by day. One day is the daily load;
many days replay history in one pass instead of one merge per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.convert import batch_time, differs
from feedload.operators.quality import value_columns
from feedload.sources.store import stored_columns
from feedload.spec import (
    BATCH_DAY,
    BL_LIGNE_ACTIVE,
    CHANGED,
    DT_INSERTION,
    FILE_NAME,
    LB_JOB_NAME,
    LB_NOM_FICHIER,
    LINE_NO,
    NEW,
    SKIPPED,
    UNCHANGED,
    FeedSpec,
)

OUTCOME = "outcome"


# ---------------------------------------------------------------------------- audit columns


def add_audit_columns(records: DataFrame, spec: FeedSpec, kept: Sequence[str] = ()) -> DataFrame:
    """Stored-row shape of clean records: typed fields, file name, batch time, active flag
    (dimensions only) and job name. The batch time is the record's batch day at 00:00, one
    value per batch, never the wall clock. ``kept`` names columns of the records to keep besides."""
    cols = [F.col(c).alias(f.name) for c, f in zip(value_columns(spec), spec.fields)]
    cols += [F.col(FILE_NAME).alias(LB_NOM_FICHIER), batch_time(BATCH_DAY).alias(DT_INSERTION)]
    if spec.is_dimension:
        cols.append(F.lit(1).alias(BL_LIGNE_ACTIVE))
    cols.append(F.lit(spec.job).alias(LB_JOB_NAME))
    return records.select(*cols, *kept)


# ---------------------------------------------------------------------------- comparison


def changed_fields(record: str, stored: str, fields: Sequence[str]) -> Column:
    """Names of the fields whose values differ null-safe between two aliased frames, in order."""
    names = [F.when(differs(F.col(f"{record}.{c}"), F.col(f"{stored}.{c}")), F.lit(c)) for c in fields]
    return F.array_compact(F.array(*names))


def change_predicate(record: str, stored: str, fields: Sequence[str]) -> Column:
    """True when any field differs null-safe; fields compare one by one, never concatenated."""
    cond = F.lit(False)
    for c in fields:
        cond = cond | differs(F.col(f"{record}.{c}"), F.col(f"{stored}.{c}"))
    return cond


def key_match(batch: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a batch to a table on a key of any length, aliased ``b`` and ``t``."""
    cond = [F.col(f"b.{k}") == F.col(f"t.{k}") for k in key]
    return batch.alias("b").join(table.alias("t"), on=cond, how=how)


def compare_side_by_side(batch: DataFrame, active: DataFrame, spec: FeedSpec, fields: Sequence[str] | None = None):
    """Pair each batch record with the active stored row of its key; every compared field F
    appears as ``F_fichier`` (the record) and ``F_table`` (the stored row)."""
    fields = list(fields or spec.tracked)
    pairs = key_match(batch, active.where(F.col(BL_LIGNE_ACTIVE) == 1), spec.key)
    cols = [F.col(f"b.{c}") for c in (FILE_NAME, LINE_NO)] + [F.col(f"b.{k}") for k in spec.key]
    for c in fields:
        cols += [F.col(f"b.{c}").alias(f"{c}_fichier"), F.col(f"t.{c}").alias(f"{c}_table")]
    return pairs.select(*cols)


def moved_condition(fields: Sequence[str] = ("ville_client", "cd_postal_client")) -> Column:
    """Condition over a side-by-side pair: any of ``fields`` differs null-safe."""
    cond = F.lit(False)
    for c in fields:
        cond = cond | differs(F.col(f"{c}_fichier"), F.col(f"{c}_table"))
    return cond


def changed_rows_custom(
    batch: DataFrame, active: DataFrame, spec: FeedSpec, condition: Column | Callable[[], Column]
) -> DataFrame:
    """Batch records whose side-by-side pair with the active row satisfies ``condition``."""
    cond = condition() if callable(condition) else condition
    pairs = compare_side_by_side(batch, active, spec).where(cond).select(FILE_NAME, LINE_NO)
    return batch.join(pairs, [FILE_NAME, LINE_NO], "left_semi")


# ---------------------------------------------------------------------------- dimensions


def new_dimension_rows(batch: DataFrame, table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Batch records whose key has no active stored row (keys with only inactive rows are new)."""
    active_keys = table.where(F.col(BL_LIGNE_ACTIVE) == 1).select(*spec.key)
    return batch.join(active_keys, list(spec.key), "left_anti")


def changed_rows(batch: DataFrame, table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Batch records whose active stored row differs in a tracked field."""
    active = table.where(F.col(BL_LIGNE_ACTIVE) == 1)
    cond = [F.col(f"b.{k}") == F.col(f"t.{k}") for k in spec.key]
    cond.append(change_predicate("b", "t", spec.tracked))
    return batch.alias("b").join(active.alias("t"), on=cond, how="left_semi")


def expire_versions(table: DataFrame, changed_keys: DataFrame, spec: FeedSpec) -> DataFrame:
    """Set the active flag to 0 on every stored row of a changed key; nothing else changes.

    ``changed_keys`` is reduced to distinct keys first so that no stored row is multiplied.
    """
    keys = changed_keys.select(*spec.key).distinct().withColumn("__hit", F.lit(True))
    out = table.join(keys, list(spec.key), "left")
    flag = F.when(F.col("__hit"), F.lit(0)).otherwise(F.col(BL_LIGNE_ACTIVE)).cast("int")
    return out.withColumn(BL_LIGNE_ACTIVE, flag).select(*table.columns)


def append_new_versions(expired_table: DataFrame, changed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add each changed record, already in stored-row shape, as the active version of its key."""
    return expired_table.unionByName(changed.select(*expired_table.columns))


def classify_versions(winners: DataFrame, prior_active: DataFrame, spec: FeedSpec) -> DataFrame:
    """Label each winning record NEW, CHANGED or UNCHANGED against the versions before it.

    ``winners`` holds at most one record per key and batch day (after key conflicts), with its
    typed values; ``prior_active`` the active stored rows before the first day. Both are
    partitioned by key for one window; a key has at most one row per day, so no window
    partition grows with the data.
    """
    value_of = dict(zip(spec.field_names, value_columns(spec)))
    # Stored rows take the shape of records, so that no value travels twice.
    stored = {value_of[n]: F.col(n) for n in (*spec.key, *spec.tracked)} | {BATCH_DAY: F.to_date(F.col(DT_INSERTION))}
    prior = prior_active.select(*[stored.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in winners.schema])
    w = Window.partitionBy(*[value_of[k] for k in spec.key]).orderBy(BATCH_DAY, "__src")
    has_prev = F.lag("__src").over(w).isNotNull()
    differs_prev = F.lit(False)
    for t in spec.tracked:
        differs_prev = differs_prev | differs(F.lag(value_of[t]).over(w), F.col(value_of[t]))
    labelled = prior.withColumn("__src", F.lit(0)).unionByName(winners.withColumn("__src", F.lit(1))).withColumn(
        OUTCOME,
        F.when(~has_prev, F.lit(NEW)).when(differs_prev, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED)),
    )
    return labelled.where(F.col("__src") == 1).drop("__src")


def next_versions(prior_active: DataFrame, inserted: DataFrame, spec: FeedSpec) -> DataFrame:
    """The dimension's rows that a merge writes: its active rows and newly deactivated rows.

    Among the prior active rows and the inserted rows (stored-row shape), the latest version of
    each key is active (``kind`` = current); every other one is deactivated on the day of the
    version that follows it (``kind`` = expired, column ``expired_on``).
    """
    cols = stored_columns(spec)
    both = prior_active.select(*cols).unionByName(inserted.select(*cols))
    w = Window.partitionBy(*spec.key).orderBy(F.col(DT_INSERTION))
    nxt = F.to_date(F.lead(DT_INSERTION).over(w))
    out = both.withColumn("expired_on", nxt)
    active = F.col("expired_on").isNull()
    return out.withColumns(
        {
            BL_LIGNE_ACTIVE: F.when(active, F.lit(1)).otherwise(F.lit(0)),
            "kind": F.when(active, F.lit("current")).otherwise(F.lit("expired")),
        }
    )


# ---------------------------------------------------------------------------- fact


def repeated_fact_keys(survivors: DataFrame, stored_keys: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keys of surviving fact records that are already stored (``__first`` is null) or come on
    several days, with the first of these days.

    The stored keys grow with the whole fact, so they only meet the batch's distinct keys, in a
    left-semi join: the batch side is small, which lets Spark's runtime bloom filter prune the
    stored-key scan before its shuffle, and the result is bounded by the batch.
    """
    key = list(spec.key)
    days = survivors.groupBy(*key).agg(F.min(BATCH_DAY).alias("__first"), F.max(BATCH_DAY).alias("__last"))
    known = days.select(*key).join(stored_keys.select(*key), key, "left_semi").withColumn("__known", F.lit(True))
    found = days.join(known, key, "left").where(F.col("__known") | (F.col("__first") < F.col("__last")))
    return found.select(*key, F.when(F.col("__known").isNull(), F.col("__first")).alias("__first"), F.lit(True).alias("__repeated"))


def classify_fact(survivors: DataFrame, repeated: DataFrame, spec: FeedSpec) -> DataFrame:
    """Label each surviving fact record NEW or SKIPPED, given ``repeated_fact_keys``.

    A record is SKIPPED when its key is already stored, even if other values differ, or when
    its key first appears on an earlier day of the same run; all records of a new key on its
    first day are NEW.
    """
    new = F.col("__repeated").isNull() | F.coalesce(F.col(BATCH_DAY) == F.col("__first"), F.lit(False))
    out = survivors.join(repeated, list(spec.key), "left")
    return out.withColumn(OUTCOME, F.when(new, F.lit(NEW)).otherwise(F.lit(SKIPPED))).drop("__first", "__repeated")


# ---------------------------------------------------------------------------- as-of lookup


def with_version_of(
    rows: DataFrame,
    versions: DataFrame,
    key: dict[str, str],
    when: str,
    valid_from: str,
    fields: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``rows`` with ``fields`` of the version that was valid at each row's time ``when``.

    ``key`` maps columns of ``rows`` to those of ``versions``; the valid version is the last with
    ``valid_from`` at or before the time, and its fields are null if there is none. Versions are
    first gathered into one row per key, so the join never multiplies rows by versions. A key has
    one version per load at most. The key's hash lets adaptive execution split the rows of a hot key.
    ``keep`` may store the keys' versions and return them as read back; ``rows`` needn't be shuffled to few.
    """
    names = {f"__k{i}": theirs for i, theirs in enumerate(key.values())}
    one = F.struct(F.col(valid_from).alias("__from"), *[F.col(f).alias(f"__{f}") for f in fields])
    gathered = versions.groupBy(*[F.col(c).alias(k) for k, c in names.items()]).agg(F.array_sort(F.collect_list(one)).alias("__versions"))
    gathered = (keep(gathered) if keep else gathered).withColumn("__hash", F.xxhash64(*names))
    same = [F.col(ours) == F.col(k) for ours, k in zip(key, names)] + [F.xxhash64(*key) == F.col("__hash")]
    valid = F.try_element_at(F.filter("__versions", lambda v: v["__from"] <= F.col(when)), F.lit(-1))
    found = rows.join(gathered, same, "left").withColumn("__valid", valid)
    return found.select(*rows.columns, *[F.col(f"__valid.__{f}").alias(f) for f in fields])
