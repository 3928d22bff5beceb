"""A plain-Python reference of the daily load, for tests: one day, one feed, one record at a time.

It follows the load rules literally with dictionaries and lists (no Spark), so the set-based
Spark load can be checked against it on small tables: every stored table, the reject log and
the report must be equal as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from feedload.functions.missing import missing_tokens
from feedload.retail import FEEDS, FEEDS_BY_NAME

TOKENS = set(missing_tokens())
DECIMAL_RE = re.compile(r"[+-]?[0-9]{1,14}(\.[0-9]+)?")
INT_RE = re.compile(r"[+-]?[0-9]+")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")

MESSAGES = {
    "NULL_VALUE": "Données qui contiennent des valeurs nulles",
    "DUPLICATE": "Données qui contiennent des doublons",
}


def norm(v):
    return None if v is None or v in TOKENS else v


def convert(kind, v):
    """(ok, typed value) of a normalised text."""
    if v is None or kind == "text":
        return True, v
    if kind == "decimal":
        if not DECIMAL_RE.fullmatch(v):
            return False, None
        return True, Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if kind == "int":
        if not INT_RE.fullmatch(v):
            return False, None
        n = int(v)
        return (True, n) if -(2**31) <= n < 2**31 else (False, None)
    if kind == "timestamp":
        if not TS_RE.fullmatch(v):
            return False, None
        try:
            return True, dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    raise ValueError(kind)


def read_records(folder: str, spec) -> list[dict]:
    t = pq.read_table(f"{folder}/{spec.source_table}.parquet").to_pylist()
    return t


class ReferenceLoad:
    """Loads the feeds of ``folder`` day by day; results in ``tables``, ``rejects``, ``report``."""

    def __init__(self, folder: str, feeds=FEEDS):
        self.folder = folder
        self.feeds = feeds
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.rejects: list[dict] = []
        self.report: Counter = Counter()
        self.fact_keys: set = set()

    def active_keys(self, feed: str, column: str) -> set:
        spec = FEEDS_BY_NAME[feed]
        return {r[column] for r in self.tables[spec.target_table] if r["bl_ligne_active"] == 1}

    def run(self) -> "ReferenceLoad":
        by_feed = {s.name: read_records(self.folder, s) for s in self.feeds}
        days = sorted({r["batch_day"] for recs in by_feed.values() for r in recs})
        for day in days:
            for spec in self.feeds:
                recs = sorted(
                    (r for r in by_feed[spec.name] if r["batch_day"] == day), key=lambda r: (r["file_name"], r["line_no"])
                )
                self.load_batch(spec, day, recs)
        return self

    def load_batch(self, spec, day, recs):
        parents = {fk.parent: self.active_keys(fk.parent, fk.parent_column) for fk in spec.foreign_keys}
        seen = set()
        survivors = []
        for r in recs:
            text = {f.name: norm(r[f.name]) for f in spec.fields}
            typed, bad = {}, False
            for f in spec.fields:
                ok, v = convert(f.kind, text[f.name])
                typed[f.name] = v
                bad = bad or not ok
            reason, orphan = None, None
            if r["extra_fields"] is not None:
                reason = "MALFORMED"
            elif any(text[f] is None for f in spec.required_fields):
                reason = "NULL_VALUE"
            elif bad:
                reason = "BAD_TYPE"
            elif any(f.kind == "text" and f.width and text[f.name] is not None and len(text[f.name]) > f.width for f in spec.fields):
                reason = "TOO_LONG"
            else:
                values = tuple(typed[f] for f in spec.field_names)
                if values in seen:
                    reason = "DUPLICATE"
                else:
                    seen.add(values)
                    for fk in spec.foreign_keys:
                        if text[fk.column] not in parents[fk.parent]:
                            reason, orphan = "ORPHAN", fk
                            break
            rec = {"file_name": r["file_name"], "line_no": r["line_no"], "text": text, "typed": typed}
            if reason is None:
                survivors.append(rec)
            else:
                self.reject(spec, day, rec, reason, orphan)
        if spec.is_dimension:
            last = {}
            for rec in survivors:
                last[tuple(rec["typed"][k] for k in spec.key)] = rec
            winners = []
            for rec in survivors:
                if last[tuple(rec["typed"][k] for k in spec.key)] is rec:
                    winners.append(rec)
                else:
                    self.reject(spec, day, rec, "KEY_CONFLICT", None)
            self.merge_dimension(spec, day, winners)
        else:
            self.merge_fact(spec, day, survivors)

    def reject(self, spec, day, rec, reason, fk):
        self.report[(day, spec.name, reason)] += 1
        if reason in MESSAGES:
            msg = MESSAGES[reason]
        elif reason == "ORPHAN":
            msg = (
                f"La valeur {rec['text'][fk.column]} du champs {fk.column.upper()} "
                f"n'est pas présent dans la table d'origine {fk.parent}."
            )
        else:
            msg = None
        self.rejects.append(
            {
                "lb_chemin_fichier": f"data/{day:%Y%m%d}/{rec['file_name']}",
                "lb_nom_fichier": rec["file_name"],
                "num_ligne_rejet": rec["line_no"],
                "lb_ligne_rejet": json.dumps([rec["text"][f] for f in spec.field_names]),
                "lb_message_rejet": msg,
                "lb_nom_flux": spec.name,
                "dt_rejet": dt.datetime.combine(day, dt.time()),
                "lb_job_name": spec.name,
                "cd_motif_rejet": reason,
            }
        )

    def stored_row(self, spec, day, rec, active=True):
        row = {f: rec["typed"][f] for f in spec.field_names}
        row["lb_nom_fichier"] = rec["file_name"]
        row["dt_insertion"] = dt.datetime.combine(day, dt.time())
        if spec.is_dimension:
            row["bl_ligne_active"] = 1
        row["lb_job_name"] = spec.name
        return row

    def merge_dimension(self, spec, day, winners):
        table = self.tables[spec.target_table]
        active = {tuple(r[k] for k in spec.key): r for r in table if r["bl_ligne_active"] == 1}
        for rec in winners:
            key = tuple(rec["typed"][k] for k in spec.key)
            current = active.get(key)
            if current is None:
                self.report[(day, spec.name, "NEW")] += 1
                table.append(self.stored_row(spec, day, rec))
            elif any(current[t] != rec["typed"][t] for t in spec.tracked):
                self.report[(day, spec.name, "CHANGED")] += 1
                for r in table:
                    if tuple(r[k] for k in spec.key) == key:
                        r["bl_ligne_active"] = 0
                table.append(self.stored_row(spec, day, rec))
            else:
                self.report[(day, spec.name, "UNCHANGED")] += 1

    def merge_fact(self, spec, day, survivors):
        before = set(self.fact_keys)
        for rec in survivors:
            key = tuple(rec["typed"][k] for k in spec.key)
            if key in before:
                self.report[(day, spec.name, "SKIPPED")] += 1
            else:
                self.report[(day, spec.name, "NEW")] += 1
                self.tables[spec.target_table].append(self.stored_row(spec, day, rec))
                self.fact_keys.add(key)
