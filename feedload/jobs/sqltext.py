"""Fragments of the DuckDB reference SQL kept beside the jobs.

Each job with a reference states what it returns as one SQL query over the landed tables. The
fragments below spell the rules every query shares (missing-value tokens, strict conversions,
widths) once, so the queries stay readable.
"""

from __future__ import annotations

from feedload.functions.missing import missing_tokens
from feedload.spec import DECIMAL, INTEGER, TEXT, TIMESTAMP, FeedSpec

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in missing_tokens()) + ")"

DECIMAL_RE = r"[+-]?[0-9]{1,14}(\.[0-9]+)?"
INTEGER_RE = r"[+-]?[0-9]+"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def norm(c: str) -> str:
    """A field's normalised text: null when empty or a missing-value token."""
    return f"CASE WHEN {c} IN {TOKENS} THEN NULL ELSE {c} END"


def normalized(table: str, spec: FeedSpec) -> str:
    """SELECT of a landed table with every business field normalised."""
    cols = ", ".join(f"{norm(f)} AS {f}" for f in spec.field_names)
    return f"SELECT file_name, line_no, batch_day, {cols}, extra_fields FROM {table}"


def typed(f) -> str:
    """The typed value of a field of a normalised row (text fields unchanged)."""
    c = f.name
    if f.kind == TEXT:
        return c
    if f.kind == DECIMAL:
        return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DECIMAL(18,4)) END"
    if f.kind == INTEGER:
        return f"CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') THEN TRY_CAST({c} AS INTEGER) END"
    if f.kind == TIMESTAMP:
        return f"CASE WHEN regexp_full_match({c}, '{TIMESTAMP_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    raise ValueError(f.kind)


def typed_select(spec: FeedSpec) -> str:
    """Typed value of every field as ``t_<field>``."""
    return ", ".join(f"{typed(f)} AS t_{f.name}" for f in spec.fields)


def reason(spec: FeedSpec) -> str:
    """First failing record check: MALFORMED, NULL_VALUE, BAD_TYPE, TOO_LONG (or null)."""
    missing = " OR ".join(f"{n} IS NULL" for n in spec.required_fields)
    bad = " OR ".join(f"({f.name} IS NOT NULL AND t_{f.name} IS NULL)" for f in spec.typed_fields) or "FALSE"
    long_ = " OR ".join(f"length({f.name}) > {f.width}" for f in spec.text_fields if f.width) or "FALSE"
    return (
        "CASE WHEN extra_fields IS NOT NULL THEN 'MALFORMED' "
        f"WHEN {missing} THEN 'NULL_VALUE' WHEN {bad} THEN 'BAD_TYPE' WHEN {long_} THEN 'TOO_LONG' END"
    )


def value_list(spec: FeedSpec) -> str:
    """The comparable value of every field: typed where typed, else text."""
    return ", ".join(f.name if f.kind == TEXT else f"t_{f.name}" for f in spec.fields)


def cleaned(table: str, spec: FeedSpec) -> str:
    """Every record with its normalised text, typed values and cleaning reason ``reason``."""
    return f"""
    WITH n AS ({normalized(table, spec)}),
    t AS (SELECT *, {typed_select(spec)} FROM n),
    c AS (SELECT *, {reason(spec)} AS r0 FROM t),
    d AS (
      SELECT *, CASE WHEN r0 IS NULL AND ROW_NUMBER() OVER (
          PARTITION BY r0 IS NULL, batch_day, {value_list(spec)} ORDER BY file_name, line_no) > 1
        THEN 'DUPLICATE' END AS r1
      FROM c)
    SELECT *, COALESCE(r0, r1) AS reason FROM d
    """


# ---------------------------------------------------------------------------- the full load
# The replay of every batch day, stated as one chain of CTEs per feed (parents first):
#   <f>_k    every record with its reason (null when it survives every check)
#   <f>_rec  every record with its outcome: its reason, or NEW / CHANGED / UNCHANGED / SKIPPED
#   <f>_rows the stored table after the last day (dimensions with their active flag)
#   <f>_first  for a dimension, the first day each key was stored
# and `rejects` (the reject log) and `report` (batch_day, feed, outcome, n).


def _cte(spec: FeedSpec) -> str:
    return spec.name.lower()


def _text_cols(spec: FeedSpec) -> str:
    return ", ".join(spec.field_names)


def _typed_as_names(spec: FeedSpec, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{f.name} AS {f.name}" if f.kind == TEXT else f"{prefix}t_{f.name} AS {f.name}" for f in spec.fields)


def _feed_ctes(spec: FeedSpec, messages: dict[str, str]) -> list[str]:
    f = _cte(spec)
    values = value_list(spec)
    key = ", ".join(spec.key)
    ctes = [
        f"{f}_n AS ({normalized(spec.source_table, spec)})",
        f"{f}_t AS (SELECT *, {typed_select(spec)} FROM {f}_n)",
        f"{f}_c AS (SELECT *, {reason(spec)} AS r0 FROM {f}_t)",
        f"""{f}_d AS (SELECT *, COALESCE(r0, CASE WHEN r0 IS NULL AND ROW_NUMBER() OVER (
              PARTITION BY r0 IS NULL, batch_day, {values} ORDER BY file_name, line_no) > 1 THEN 'DUPLICATE' END) AS r1
            FROM {f}_c)""",
    ]
    joins, fails = [], []
    for i, fk in enumerate(spec.foreign_keys):
        joins.append(f"LEFT JOIN {_cte_by_name(fk.parent)}_first p{i} ON d.{fk.column} = p{i}.k")
        fails.append((fk, f"(p{i}.first_day IS NULL OR p{i}.first_day > d.batch_day)"))
    if fails:
        col = "CASE " + " ".join(f"WHEN {c} THEN '{fk.column}'" for fk, c in fails) + " END"
        parent = "CASE " + " ".join(f"WHEN {c} THEN '{fk.parent}'" for fk, c in fails) + " END"
        value = "CASE " + " ".join(f"WHEN {c} THEN d.{fk.column}" for fk, c in fails) + " END"
    else:
        col = parent = value = "CAST(NULL AS VARCHAR)"
    ctes.append(
        f"""{f}_e AS (SELECT d.*, CASE WHEN d.r1 IS NULL THEN {col} END AS orphan_column,
              CASE WHEN d.r1 IS NULL THEN {parent} END AS orphan_parent,
              CASE WHEN d.r1 IS NULL THEN {value} END AS orphan_value
            FROM {f}_d d {' '.join(joins)})"""
    )
    ctes.append(f"{f}_o AS (SELECT *, COALESCE(r1, CASE WHEN orphan_column IS NOT NULL THEN 'ORPHAN' END) AS r2 FROM {f}_e)")
    common = f"file_name, line_no, batch_day, {_text_cols(spec)}, {', '.join('t_' + x.name for x in spec.fields)}, orphan_column, orphan_parent, orphan_value"
    if spec.is_dimension:
        ctes.append(
            f"""{f}_k AS (SELECT *, COALESCE(r2, CASE WHEN r2 IS NULL AND ROW_NUMBER() OVER (
                  PARTITION BY r2 IS NULL, batch_day, {key} ORDER BY file_name DESC, line_no DESC) > 1
                  THEN 'KEY_CONFLICT' END) AS reason FROM {f}_o)"""
        )
        tracked = [x if spec.field_by_name(x).kind == TEXT else f"t_{x}" for x in spec.tracked]
        lags = ", ".join(f"LAG({t}) OVER w AS p_{t}" for t in tracked)
        differs = " OR ".join(f"p_{t} IS DISTINCT FROM {t}" for t in tracked)
        ctes.append(
            f"""{f}_w AS (SELECT *, LAG(batch_day) OVER w AS prev_day, {lags} FROM {f}_k WHERE reason IS NULL
                WINDOW w AS (PARTITION BY {key} ORDER BY batch_day))"""
        )
        ctes.append(
            f"""{f}_rec AS (
              SELECT {common}, reason AS outcome FROM {f}_k WHERE reason IS NOT NULL
              UNION ALL
              SELECT {common}, CASE WHEN prev_day IS NULL THEN 'NEW' WHEN {differs} THEN 'CHANGED' ELSE 'UNCHANGED' END
              FROM {f}_w)"""
        )
        ctes.append(
            f"""{f}_rows AS (SELECT {_typed_as_names(spec)}, file_name AS lb_nom_fichier,
                CAST(batch_day AS TIMESTAMP) AS dt_insertion,
                CASE WHEN LEAD(batch_day) OVER (PARTITION BY {key} ORDER BY batch_day) IS NULL THEN 1 ELSE 0 END
                  AS bl_ligne_active,
                '{spec.job}' AS lb_job_name
              FROM {f}_rec WHERE outcome IN ('NEW', 'CHANGED'))"""
        )
        ctes.append(
            f"{f}_first AS (SELECT {spec.key[0]} AS k, min(batch_day) AS first_day FROM {f}_rec "
            f"WHERE outcome IN ('NEW', 'CHANGED') GROUP BY {spec.key[0]})"
        )
    else:
        ctes.append(f"{f}_k AS (SELECT *, r2 AS reason FROM {f}_o)")
        ctes.append(
            f"""{f}_w AS (SELECT *, MIN(batch_day) OVER (PARTITION BY {key}) AS first_day FROM {f}_k WHERE reason IS NULL)"""
        )
        ctes.append(
            f"""{f}_rec AS (
              SELECT {common}, reason AS outcome FROM {f}_k WHERE reason IS NOT NULL
              UNION ALL
              SELECT {common}, CASE WHEN batch_day = first_day THEN 'NEW' ELSE 'SKIPPED' END FROM {f}_w)"""
        )
        ctes.append(
            f"""{f}_rows AS (SELECT {_typed_as_names(spec)}, file_name AS lb_nom_fichier,
                CAST(batch_day AS TIMESTAMP) AS dt_insertion, '{spec.job}' AS lb_job_name
              FROM {f}_rec WHERE outcome = 'NEW')"""
        )
    return ctes


def _cte_by_name(name: str) -> str:
    return name.lower()


def load_with(feeds, messages: dict[str, str]) -> str:
    """``WITH`` clause of the full replay of ``feeds`` (parent-first order), ending with the
    ``rejects`` and ``report`` CTEs; ``messages`` maps a reason to its reject message (the
    orphan message is a template with three ``%s``)."""
    ctes = []
    for spec in feeds:
        ctes += _feed_ctes(spec, messages)
    orphan = messages["ORPHAN"].replace("'", "''").split("%s")
    parts = []
    for spec in feeds:
        f = _cte(spec)
        case = " ".join(
            f"WHEN '{r}' THEN '{m.replace(chr(39), chr(39) * 2)}'" for r, m in messages.items() if r != "ORPHAN"
        )
        msg = (
            f"CASE outcome {case} WHEN 'ORPHAN' THEN '{orphan[0]}' || orphan_value || '{orphan[1]}' || "
            f"upper(orphan_column) || '{orphan[2]}' || orphan_parent || '{orphan[3]}' END"
        )
        parts.append(
            f"""SELECT 'data/' || strftime(batch_day, '%Y%m%d') || '/' || file_name AS lb_chemin_fichier,
              file_name AS lb_nom_fichier, line_no AS num_ligne_rejet, to_json([{_text_cols(spec)}]) AS lb_ligne_rejet,
              {msg} AS lb_message_rejet, '{spec.name}' AS lb_nom_flux, CAST(batch_day AS TIMESTAMP) AS dt_rejet,
              '{spec.job}' AS lb_job_name, outcome AS cd_motif_rejet
            FROM {f}_rec WHERE outcome NOT IN ('NEW', 'CHANGED', 'UNCHANGED', 'SKIPPED')"""
        )
    ctes.append("rejects AS (" + "\nUNION ALL\n".join(parts) + ")")
    ctes.append(
        "report AS ("
        + "\nUNION ALL\n".join(
            f"SELECT batch_day, '{s.name}' AS feed, outcome, count(*) AS n FROM {_cte(s)}_rec GROUP BY batch_day, outcome"
            for s in feeds
        )
        + ")"
    )
    return "WITH " + ",\n".join(ctes) + "\n"
