"""Record-level quality checks of a feed batch.

Each check adds information to the records instead of splitting the frame, and the first check
a record fails becomes its one ``reason``. Checks run in this order: MALFORMED (more fields
than the schema), NULL_VALUE (a required field missing), BAD_TYPE (a value that does not
convert), TOO_LONG (text wider than the target column), DUPLICATE (equal to an earlier record
of the same batch day). Foreign keys and key conflicts follow in ``integrity``.

Everything is built-in column expressions except duplicate detection, which needs one
grouping; see ``first_in_group`` for why it is an aggregate and a join, not a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.functions.convert import convert, is_bad, is_too_long
from feedload.functions.missing import count_missing, missing_tokens
from feedload.spec import (
    BAD_TYPE,
    BATCH_DAY,
    DUPLICATE,
    EXTRA_FIELDS,
    FILE_NAME,
    LINE_NO,
    MALFORMED,
    NULL_VALUE,
    TEXT,
    TOO_LONG,
    FeedSpec,
)

REASON = "reason"


def typed_name(name: str) -> str:
    """Column holding the typed value of a typed field, next to its normalised text."""
    return f"{name}__typed"


def value_columns(spec: FeedSpec) -> list[str]:
    """Columns that hold each field's comparable value: typed where typed, else the text."""
    return [f.name if f.kind == TEXT else typed_name(f.name) for f in spec.fields]


def normalize_missing(
    records: DataFrame, spec: FeedSpec, tokens: Iterable[str] | Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """Turn empty fields and missing-value tokens into nulls in every business field.

    ``tokens`` replace the usual ones, in all fields or, by name, in some."""
    of = (lambda n: tokens.get(n)) if isinstance(tokens, Mapping) else (lambda n: tokens)
    return records.withColumns({n: F.when(~F.col(n).isin(missing_tokens(of(n))), F.col(n)) for n in spec.field_names})


def with_typed_values(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add the typed value of every typed field (null where missing or not convertible)."""
    return records.withColumns({typed_name(f.name): convert(f) for f in spec.typed_fields})


def conform_status(spec: FeedSpec) -> Column:
    """BAD_TYPE when a present value fails its type, else TOO_LONG when a text is too wide."""
    bad = F.lit(False)
    for f in spec.typed_fields:
        bad = bad | is_bad(f, f.name, typed_name(f.name))
    long_ = F.lit(False)
    for f in spec.text_fields:
        long_ = long_ | is_too_long(f)
    return F.when(bad, F.lit(BAD_TYPE)).when(long_, F.lit(TOO_LONG))


def conform_to_schema(normalized: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed values plus a ``status`` of BAD_TYPE, TOO_LONG or null; missing fields pass."""
    return with_typed_values(normalized, spec).withColumn("status", conform_status(spec))


def record_checks(normalized: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add typed values and the first failing reason among MALFORMED, NULL_VALUE, BAD_TYPE, TOO_LONG."""
    typed = with_typed_values(normalized, spec)
    incomplete = F.lit(False)
    for n in spec.required_fields:
        incomplete = incomplete | F.col(n).isNull()
    reason = (
        F.when(F.col(EXTRA_FIELDS).isNotNull(), F.lit(MALFORMED))
        .when(incomplete, F.lit(NULL_VALUE))
        .otherwise(conform_status(spec))
    )
    return typed.withColumn(REASON, reason)


def split_nulls(normalized: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``n_missing`` (nulls among ``fields``) and ``complete`` (none missing)."""
    n = count_missing(fields)
    return normalized.withColumn("n_missing", n.cast("int")).withColumn("complete", F.col("n_missing") == 0)


def row_hashes(cols: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of ``cols``, taken in opposite orders. Which values are missing is hashed
    too, since a null alone leaves a hash as it was."""
    parts = [part for c in cols for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(len(parts)), *reversed(parts)).alias("b")]


def first_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str] = (FILE_NAME, LINE_NO),
    last: bool = False,
    prefix: str = "kept_",
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add, to every row, the ``order_cols`` of the first (or last) row of its group.

    Groups compare null-safe, so missing equals missing. The group's first row comes from an
    aggregate of ``min(struct(order_cols))``, which is combined map-side before the shuffle; a
    ``row_number`` window would sort each group instead. Only groups of several rows are joined
    back, and these are few as a rule. Rows are grouped and joined by 128 bits of hash, so that the
    values travel once, with the rows, and not again with each group and each join key.
    The aggregate groups by the hashes as one struct and the join takes them one by one. So both
    sides shuffle for the join itself, and only then can adaptive execution split a hot group's
    rows over several tasks.
    ``keep`` may store the groups of several rows and return them as read back. Spark then knows
    their size before it starts the join, and while they are few the rows aren't shuffled at all.
    """
    pick = F.max if last else F.min
    groups = df.groupBy(F.struct(*row_hashes(group_cols)).alias("__g"))
    firsts = groups.agg(pick(F.struct(*[F.col(c) for c in order_cols])).alias("__kept"), F.count("*").alias("__n"))
    firsts = firsts.where("__n > 1").select(F.col("__g.a").alias("__a"), F.col("__g.b").alias("__b"), "__kept")
    firsts = keep(firsts) if keep else firsts
    a, b = row_hashes(group_cols)
    joined = df.join(firsts, (a == F.col("__a")) & (b == F.col("__b")), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"__kept.{c}"), F.col(c)).alias(f"{prefix}{c}") for c in order_cols],
    )


def is_kept(order_cols: Sequence[str] = (FILE_NAME, LINE_NO), prefix: str = "kept_") -> Column:
    """True for the row that ``first_in_group`` chose for its group."""
    cond = F.lit(True)
    for c in order_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def split_duplicates(records: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Mark every record equal to an earlier one of the same batch day on ``value_cols``.

    Adds ``kept_file_name``, ``kept_line_no`` (the first record of the group in file order)
    and ``is_duplicate``.
    """
    out = first_in_group(records, [BATCH_DAY, *value_cols])
    return out.withColumn("is_duplicate", ~is_kept())


def mark_duplicates(checked: DataFrame, spec: FeedSpec, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Set reason DUPLICATE on records whose typed values repeat an earlier surviving record
    of the same batch day; the first of each group survives. For ``keep`` see ``first_in_group``."""
    # Already-rejected records group apart from the candidates, so one aggregate and one join
    # serve the whole batch instead of splitting it and scanning it twice.
    flagged = checked.withColumn("__candidate", F.col(REASON).isNull())
    marked = first_in_group(flagged, ["__candidate", BATCH_DAY, *value_columns(spec)], keep=keep)
    reason = F.coalesce(F.col(REASON), F.when(~is_kept(), F.lit(DUPLICATE)))
    return marked.withColumn(REASON, reason).drop("__candidate", "kept_file_name", "kept_line_no")


def clean_feed(
    records: DataFrame,
    spec: FeedSpec,
    tokens: Iterable[str] | Mapping[str, Iterable[str]] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Normalise, type and check every record of a feed; one row per record.

    Columns: file_name, line_no, batch_day, the normalised text of every field, the typed value
    of every typed field (``<field>__typed``), extra_fields and ``reason`` (null when clean).
    For ``keep`` see ``first_in_group``.
    """
    normalized = normalize_missing(records, spec, tokens)
    return mark_duplicates(record_checks(normalized, spec), spec, keep)


def typed_output(cleaned: DataFrame, spec: FeedSpec) -> list[Column]:
    """The fields as typed values under their own names, in spec order."""
    return [F.col(c).alias(f.name) for c, f in zip(value_columns(spec), spec.fields)]
