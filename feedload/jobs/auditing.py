"""Audits of the property register: declared keys and NOT NULL rules that storage never enforced.

Primary keys, NOT NULL columns and foreign keys are declared as data below and checked with
aggregates and anti joins; a null foreign key passes, as in SQL's MATCH SIMPLE.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.jobs.common import store_root
from feedload.operators.integrity import (
    foreign_key_summary,
    foreign_key_violations,
    not_null_violations,
    primary_key_violations,
)
from feedload.plans.register import TableSpec, load_tables
from feedload.sources.feeds import read_table
from feedload.spec import ForeignKey

# Declared rules of the property register: table -> (primary key, NOT NULL columns).
PROPERTY_TABLES = {
    "departement_ref": ("id_departement", ["id_departement", "nom_departement", "id_region"]),
    "commune_ref": ("id_commune", ["id_commune", "nom_commune", "id_departement"]),
    "property_unit": (
        "id_bien",
        ["id_bien", "id_commune", "voie", "nombre_piece", "surface_carrez", "surface_reelle_bati", "type_local"],
    ),
    "property_deed": ("id_vente", ["id_vente", "id_bien", "date_vente"]),
}
# Declared foreign keys: (child table, column, parent table, parent key).
PROPERTY_FOREIGN_KEYS = [
    ("commune_ref", "id_departement", "departement_ref", "id_departement"),
    ("property_unit", "id_commune", "commune_ref", "id_commune"),
    ("property_deed", "id_bien", "property_unit", "id_bien"),
]


# Longest texts; all others have at most 50 characters.
PROPERTY_WIDTHS = {"id_departement": 3, "id_region": 2, "id_commune": 6, "type_voie": 4, "indice_repetition": 5}


def property_specs(spark: SparkSession, folder: str) -> list[TableSpec]:
    """The property register as tables to load, children before parents."""
    specs = []
    for name, (key, required) in reversed(PROPERTY_TABLES.items()):
        texts = [c for c, kind in read_table(spark, folder, name).dtypes if kind == "string"]
        parents = tuple(ForeignKey(column, parent, theirs) for child, column, parent, theirs in PROPERTY_FOREIGN_KEYS if child == name)
        specs.append(TableSpec(name, key, tuple(required), {c: PROPERTY_WIDTHS.get(c, 50) for c in texts}, parents))
    return specs


def _load_register(spark: SparkSession, folder: str) -> tuple[str, dict[str, DataFrame]]:
    root = store_root(spark, f"register-{uuid.uuid4().hex[:12]}")
    return root, load_tables(lambda name: read_table(spark, folder, name), property_specs(spark, folder), root)


def load_register(spark: SparkSession, folder: str) -> DataFrame:
    """Load the property register; rows per table, primary key and outcome."""
    parts = []
    for name, rows in _load_register(spark, folder)[1].items():
        counts = rows.groupBy(F.col(PROPERTY_TABLES[name][0]).cast("string").alias("key_value"), "outcome").agg(F.sum("n_rows").alias("n_rows"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "key_value", "outcome", "n_rows"))
    return reduce(DataFrame.union, parts)


def property_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The median price per square metre by department and year, from the valid part of the register."""
    root = _load_register(spark, folder)[0]
    departements, communes, units, deeds = (spark.read.parquet(f"{root}/{name}") for name in PROPERTY_TABLES)
    finite = lambda c: F.abs(c) < float("inf")  # NaN is larger than any number
    surface = F.col("surface_carrez").cast("double")
    sold = deeds.where(finite("valeur_fonciere")).join(units.where(finite("surface_carrez") & (surface > 0)), "id_bien")
    sold = sold.join(communes.select("id_commune", "id_departement"), "id_commune").select(
        "id_departement", F.year("date_vente").alias("year"), (F.col("valeur_fonciere") / surface).alias("price")
    )
    prices = sold.groupBy("id_departement", "year").agg(F.count("*").alias("n_sales"), F.median("price").alias("median_price_m2"))
    return prices.join(departements, "id_departement").select("id_departement", "nom_departement", "year", "n_sales", "median_price_m2")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per violation group: table, rule, column, value and rows involved."""
    tables = {t: read_table(spark, folder, t) for t in PROPERTY_TABLES}
    parts = []
    for name, (pk, not_null) in PROPERTY_TABLES.items():
        parts.append(primary_key_violations(tables[name], name, pk))
        parts.append(not_null_violations(tables[name], name, pk, not_null))
    for child, col, parent, key in PROPERTY_FOREIGN_KEYS:
        parts.append(foreign_key_violations(tables[child], child, col, tables[parent], key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared foreign key: children with a value, orphans, distinct missing values, nulls."""
    tables = {t: read_table(spark, folder, t) for t in PROPERTY_TABLES}
    out = None
    for child, col, parent, key in PROPERTY_FOREIGN_KEYS:
        part = foreign_key_summary(tables[child], child, col, tables[parent], key)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each job returns, over the landed tables as views of their names.

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, 'PRIMARY_KEY' AS rule, '{pk}' AS column_name, CAST({pk} AS VARCHAR) AS value,
  count(*) AS n_rows FROM {t} WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1"""
        for t, (pk, _) in PROPERTY_TABLES.items()
    ]
    + [
        f"""SELECT '{t}' AS table_name, 'NOT_NULL' AS rule, '{c}' AS column_name, CAST({pk} AS VARCHAR) AS value,
  count(*) AS n_rows FROM {t} WHERE {c} IS NULL GROUP BY {pk}"""
        for t, (pk, cols) in PROPERTY_TABLES.items()
        for c in cols
    ]
    + [
        f"""SELECT '{child}' AS table_name, 'FOREIGN_KEY' AS rule, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value,
  count(*) AS n_rows FROM {child}
  WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)
  GROUP BY {col}"""
        for child, col, parent, key in PROPERTY_FOREIGN_KEYS
    ]
)

FOREIGN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS table_name, '{col}' AS column_name, count({col}) AS n_children,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphans,
  count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL
                                  AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_missing_values,
  count(*) FILTER (WHERE {col} IS NULL) AS n_null
FROM {child}"""
    for child, col, parent, key in PROPERTY_FOREIGN_KEYS
)

_LONG = {
    name: " OR ".join(f"length({c}) > {PROPERTY_WIDTHS.get(c, 50)}" for c in columns)
    for name, columns in {
        "departement_ref": ["id_departement", "nom_departement", "id_region"],
        "commune_ref": ["id_commune", "nom_commune", "id_departement"],
        "property_unit": ["id_commune", "type_voie", "indice_repetition", "voie", "type_local"],
        "property_deed": ["''"],
    }.items()
}


def _judged(name: str) -> str:
    key, required = PROPERTY_TABLES[name]
    orphan = next((f"{c} NOT IN (SELECT {k} FROM {p}_judged WHERE outcome = 'LOADED')" for t, c, p, k in PROPERTY_FOREIGN_KEYS if t == name), "false")
    return f"""{name}_own AS (SELECT *, CASE WHEN {' OR '.join(f'{c} IS NULL' for c in required)} THEN 'NULL_VALUE' WHEN {_LONG[name]} THEN 'TOO_LONG'
    WHEN row_number() OVER (PARTITION BY t) > 1 THEN 'DUPLICATE' END AS own FROM (SELECT *, CAST({name} AS VARCHAR) AS t FROM {name})),
  {name}_parent AS (SELECT *, coalesce(own, CASE WHEN {orphan} THEN 'ORPHAN' END) AS fails FROM {name}_own),
  {name}_judged AS (SELECT *, coalesce(fails, CASE WHEN count(*) FILTER (WHERE fails IS NULL) OVER (PARTITION BY {key}) > 1 THEN 'KEY_CONFLICT' ELSE 'LOADED' END) AS outcome FROM {name}_parent)"""


REGISTER_WITH = "WITH " + ",\n  ".join(_judged(name) for name in PROPERTY_TABLES) + "\n"

LOAD_REGISTER_SQL = REGISTER_WITH + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, outcome, count(*) AS n_rows FROM {name}_judged GROUP BY ALL"
    for name, (key, _) in PROPERTY_TABLES.items()
)

PROPERTY_PRICES_SQL = REGISTER_WITH + """
SELECT d.id_departement, d.nom_departement, year(s.date_vente) AS year, count(*) AS n_sales,
  median(s.valeur_fonciere / CAST(u.surface_carrez AS DOUBLE)) AS median_price_m2
FROM property_deed_judged s JOIN property_unit_judged u USING (id_bien) JOIN commune_ref_judged c USING (id_commune)
  JOIN departement_ref_judged d USING (id_departement)
WHERE s.outcome = 'LOADED' AND u.outcome = 'LOADED' AND c.outcome = 'LOADED' AND d.outcome = 'LOADED'
  AND isfinite(s.valeur_fonciere) AND isfinite(u.surface_carrez) AND u.surface_carrez > 0
GROUP BY ALL
"""
