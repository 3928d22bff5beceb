"""Reject-log records: one per rejected feed record, saying where it came from and why.

The record text is a JSON array of the business fields as normalised text (missing as null),
which is exact, unambiguous and readable by any JSON parser. Messages for missing values,
duplicates and orphans use the wording of the existing log; the others explain the check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.functions.convert import batch_time
from feedload.operators.integrity import ORPHAN_COLUMN, ORPHAN_PARENT, ORPHAN_VALUE
from feedload.operators.quality import REASON
from feedload.sources.store import REJECT_COLUMNS
from feedload.spec import (
    BAD_TYPE,
    BATCH_DAY,
    DUPLICATE,
    FILE_NAME,
    KEY_CONFLICT,
    LINE_NO,
    MALFORMED,
    NULL_VALUE,
    ORPHAN,
    TOO_LONG,
    FeedSpec,
)

# Messages of the reject log, by reason code. The orphan message is a template filled with the
# value, the column name in upper case and the parent feed.
MESSAGE_NULL_VALUE = "Données qui contiennent des valeurs nulles"
MESSAGE_DUPLICATE = "Données qui contiennent des doublons"
MESSAGE_ORPHAN = "La valeur %s du champs %s n'est pas présent dans la table d'origine %s."
MESSAGE_MALFORMED = "Données qui contiennent plus de champs que le schéma"
MESSAGE_BAD_TYPE = "Données dont une valeur ne respecte pas son type"
MESSAGE_TOO_LONG = "Données dont une valeur dépasse la longueur autorisée"
MESSAGE_KEY_CONFLICT = "Données en conflit avec un enregistrement plus récent de même clé"
REJECT_MESSAGES = {
    MALFORMED: MESSAGE_MALFORMED,
    NULL_VALUE: MESSAGE_NULL_VALUE,
    BAD_TYPE: MESSAGE_BAD_TYPE,
    TOO_LONG: MESSAGE_TOO_LONG,
    DUPLICATE: MESSAGE_DUPLICATE,
    ORPHAN: MESSAGE_ORPHAN,
    KEY_CONFLICT: MESSAGE_KEY_CONFLICT,
}


def file_path(day: str | Column, file_name: str | Column) -> Column:
    """Where the file was delivered: ``data/<yyyyMMdd>/<file name>``."""
    d = F.col(day) if isinstance(day, str) else day
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.concat(F.lit("data/"), F.date_format(d, "yyyyMMdd"), F.lit("/"), f)


def row_text(spec: FeedSpec) -> Column:
    """JSON array of the record's business fields as normalised text, nulls kept."""
    return F.to_json(F.array(*[F.col(n).cast("string") for n in spec.field_names]))


def message() -> Column:
    orphan = F.format_string(MESSAGE_ORPHAN, F.col(ORPHAN_VALUE), F.upper(F.col(ORPHAN_COLUMN)), F.col(ORPHAN_PARENT))
    r = F.col(REASON)
    return (
        F.when(r == NULL_VALUE, F.lit(MESSAGE_NULL_VALUE))
        .when(r == DUPLICATE, F.lit(MESSAGE_DUPLICATE))
        .when(r == ORPHAN, orphan)
        .when(r == MALFORMED, F.lit(MESSAGE_MALFORMED))
        .when(r == BAD_TYPE, F.lit(MESSAGE_BAD_TYPE))
        .when(r == TOO_LONG, F.lit(MESSAGE_TOO_LONG))
        .when(r == KEY_CONFLICT, F.lit(MESSAGE_KEY_CONFLICT))
    )


def reject_records(classified: DataFrame, spec: FeedSpec, keep_day: bool = True) -> DataFrame:
    """The reject-log rows of every record with a reason.

    ``classified`` needs file_name, line_no, batch_day, the normalised text fields and
    ``reason``; orphans also need the columns set by ``check_foreign_keys``.
    """
    df = classified.where(F.col(REASON).isNotNull())
    for c in (ORPHAN_COLUMN, ORPHAN_PARENT, ORPHAN_VALUE):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    cols = [
        file_path(BATCH_DAY, FILE_NAME).alias("lb_chemin_fichier"),
        F.col(FILE_NAME).alias("lb_nom_fichier"),
        F.col(LINE_NO).cast("bigint").alias("num_ligne_rejet"),
        row_text(spec).alias("lb_ligne_rejet"),
        message().alias("lb_message_rejet"),
        F.lit(spec.name).alias("lb_nom_flux"),
        batch_time(BATCH_DAY).alias("dt_rejet"),
        F.lit(spec.job).alias("lb_job_name"),
        F.col(REASON).alias("cd_motif_rejet"),
    ]
    if keep_day:
        cols.append(F.col(BATCH_DAY))
    out = df.select(*cols)
    assert [c for c in out.columns if c != BATCH_DAY] == REJECT_COLUMNS
    return out


def union_rejects(*parts: DataFrame) -> DataFrame:
    """Concatenate reject sets by column name (a bag union: nothing is removed)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
