"""The six retail feeds of the operational data store, in load order.

Parents come before their children, so that on any batch day a child is checked against the
parents as they stand after that same day's load.
"""

from __future__ import annotations

from collections.abc import Iterable

from feedload.spec import DECIMAL, DIMENSION, FACT, INTEGER, TIMESTAMP, FeedSpec, Field, ForeignKey

CATEGORIE = FeedSpec(
    name="CATEGORIE",
    source_table="feed_category",
    target_table="ods_categorie",
    kind=DIMENSION,
    fields=(
        Field("cd_categorie", width=50),
        Field("lb_categorie", width=100),
    ),
    key=("cd_categorie",),
)

SOUS_CATEGORIE = FeedSpec(
    name="SOUS_CATEGORIE",
    source_table="feed_subcategory",
    target_table="ods_sous_categorie",
    kind=DIMENSION,
    fields=(
        Field("cd_sous_categorie", width=50),
        Field("lb_sous_categorie", width=100),
        Field("cd_categorie", width=100),
    ),
    key=("cd_sous_categorie",),
    foreign_keys=(ForeignKey("cd_categorie", "CATEGORIE", "cd_categorie"),),
)

TYPE_CLIENT = FeedSpec(
    name="TYPE_CLIENT",
    source_table="feed_client_type",
    target_table="ods_type_client",
    kind=DIMENSION,
    fields=(
        Field("cd_type_client", width=50),
        Field("lb_type_client", width=100),
    ),
    key=("cd_type_client",),
)

CLIENT = FeedSpec(
    name="CLIENT",
    source_table="feed_client",
    target_table="ods_client",
    kind=DIMENSION,
    fields=(
        Field("id_client", width=50),
        Field("nom_client", width=100),
        Field("pren_client", width=100),
        Field("cd_postal_client", width=100, required=False),
        Field("ville_client", width=100),
        Field("pays_client", width=100),
        Field("region_client", width=100),
        Field("cd_type_client", width=50),
    ),
    key=("id_client",),
    foreign_keys=(ForeignKey("cd_type_client", "TYPE_CLIENT", "cd_type_client"),),
)

PRODUIT = FeedSpec(
    name="PRODUIT",
    source_table="feed_product",
    target_table="ods_produit",
    kind=DIMENSION,
    fields=(
        Field("cd_produit", width=50),
        Field("nom_produit", width=200),
        Field("prix_achat_produit", kind=DECIMAL),
        Field("prix_vente_produit", kind=DECIMAL),
        Field("cd_sous_categorie", width=50),
    ),
    key=("cd_produit",),
    foreign_keys=(ForeignKey("cd_sous_categorie", "SOUS_CATEGORIE", "cd_sous_categorie"),),
)

VENTE = FeedSpec(
    name="VENTE",
    source_table="feed_sale",
    target_table="ods_vente",
    kind=FACT,
    fields=(
        Field("id_vente", width=50),
        Field("cd_produit", width=50),
        Field("dt_vente", kind=TIMESTAMP),
        Field("id_client", width=50),
        Field("qte_vente", kind=INTEGER),
        Field("prix_achat", kind=DECIMAL),
        Field("prix_vente", kind=DECIMAL),
    ),
    key=("id_vente", "cd_produit"),
    foreign_keys=(
        ForeignKey("cd_produit", "PRODUIT", "cd_produit"),
        ForeignKey("id_client", "CLIENT", "id_client"),
    ),
)

# Load order within a batch day: every parent precedes its children.
FEEDS: tuple[FeedSpec, ...] = (CATEGORIE, SOUS_CATEGORIE, TYPE_CLIENT, CLIENT, PRODUIT, VENTE)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
DIMENSIONS = tuple(f for f in FEEDS if f.is_dimension)


def with_parents(specs: Iterable[FeedSpec]) -> list[FeedSpec]:
    """The given feeds and every feed they depend on, in load order."""
    needed, new = set(), {s.name for s in specs}
    while new:
        needed |= new
        new = {fk.parent for name in new for fk in FEEDS_BY_NAME[name].foreign_keys} - needed
    return [s for s in FEEDS if s.name in needed]


REJECT_TABLE = "ods_rejet"
STORED_TABLES = tuple(f.target_table for f in FEEDS) + (REJECT_TABLE,)


def spec(name: str) -> FeedSpec:
    """The spec of a feed by its upper-case name; an unknown name is an error."""
    try:
        return FEEDS_BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS_BY_NAME)}") from None
