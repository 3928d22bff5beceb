"""Declarative description of a delimited feed and of the table it loads.

A feed is described once, as data: its fields with their types and widths, its business key,
the fields compared for change, and its foreign keys. Every operator takes a ``FeedSpec`` and
never branches on a feed's name, so adding a feed means adding a spec.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import types as T

TEXT = "text"
DECIMAL = "decimal"
INTEGER = "int"
TIMESTAMP = "timestamp"

DIMENSION = "dimension"
FACT = "fact"

# Spark type of a typed field once converted.
SPARK_TYPES = {
    TEXT: "string",
    DECIMAL: "decimal(18,4)",
    INTEGER: "int",
    TIMESTAMP: "timestamp_ntz",
}
DATA_TYPES = {
    TEXT: T.StringType(),
    DECIMAL: T.DecimalType(18, 4),
    INTEGER: T.IntegerType(),
    TIMESTAMP: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    """One business field of a feed record.

    ``width`` is the longest accepted text in characters (text fields only); ``required`` fields
    make a record incomplete when missing.
    """

    name: str
    kind: str = TEXT
    width: int | None = None
    required: bool = True

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]

    @property
    def data_type(self) -> T.DataType:
        return DATA_TYPES[self.kind]


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child must equal ``parent_column`` of an active row of feed ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class FeedSpec:
    """A feed, the table it loads and the rules that decide what loads.

    ``kind`` is ``dimension`` (history kept behind an active flag) or ``fact`` (insert-only).
    ``tracked`` lists the fields compared for change; by default every non-key field.
    ``foreign_keys`` are checked in order, and a record fails on the first.
    """

    name: str
    source_table: str
    target_table: str
    kind: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    tracked_fields: tuple[str, ...] | None = None
    job_name: str | None = None
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required_fields(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def typed_fields(self) -> list[Field]:
        return [f for f in self.fields if f.kind != TEXT]

    @property
    def text_fields(self) -> list[Field]:
        return [f for f in self.fields if f.kind == TEXT]

    @property
    def tracked(self) -> list[str]:
        if self.tracked_fields is not None:
            return list(self.tracked_fields)
        return [f.name for f in self.fields if f.name not in self.key]

    @property
    def job(self) -> str:
        return self.job_name or self.name

    @property
    def is_dimension(self) -> bool:
        return self.kind == DIMENSION

    def field_by_name(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"feed {self.name} has no field {name}")


def parents_first(specs: Iterable) -> list:
    """The given specs, each after those its foreign keys name; otherwise in the order given."""
    waiting, ordered = list(specs), []
    while waiting:
        names = {s.name for s in waiting}
        ready = [s for s in waiting if not names & {fk.parent for fk in s.foreign_keys} - {s.name}]
        if not ready:
            raise ValueError(f"foreign keys form a circle among {sorted(names)}")
        ordered.append(ready[0])
        waiting.remove(ready[0])
    return ordered


# Columns every landed feed record carries besides its business fields.
FILE_NAME = "file_name"
LINE_NO = "line_no"
BATCH_DAY = "batch_day"
EXTRA_FIELDS = "extra_fields"

# Audit columns of the stored tables.
LB_NOM_FICHIER = "lb_nom_fichier"
DT_INSERTION = "dt_insertion"
BL_LIGNE_ACTIVE = "bl_ligne_active"
LB_JOB_NAME = "lb_job_name"

# Reject reason codes, in order of precedence: a record gets the first it fails.
MALFORMED = "MALFORMED"
NULL_VALUE = "NULL_VALUE"
BAD_TYPE = "BAD_TYPE"
TOO_LONG = "TOO_LONG"
DUPLICATE = "DUPLICATE"
ORPHAN = "ORPHAN"
KEY_CONFLICT = "KEY_CONFLICT"
REJECT_REASONS = (MALFORMED, NULL_VALUE, BAD_TYPE, TOO_LONG, DUPLICATE, ORPHAN, KEY_CONFLICT)

# Outcomes of records that pass every check.
NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"
SKIPPED = "SKIPPED"
LOAD_OUTCOMES = (NEW, CHANGED, UNCHANGED, SKIPPED)
