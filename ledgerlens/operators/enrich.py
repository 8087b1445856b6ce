"""Star join of the transactions to their client, product, branch and day.

Every report over a user's selection starts here. The three small dimensions
(products, branches, calendar days) are broadcast after a size check, so the
fact table is filtered and widened map-side without a shuffle; the client
dimension is broadcast while small and otherwise shuffle-joined with hot
clients salted (see :mod:`ledgerlens.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, gather_clients, lookup_join, small_dimension_join
from ledgerlens.operators.selection import EVERYTHING, Selection
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources.tables import StarSchema

ENRICHED_COLUMNS = TRANSACTION_COLUMNS + (
    "segment_client",
    "score_credit_client",
    "produit_categorie",
    "categorie_risque",
    "annee",
    "mois",
    "trimestre",
    "jour_semaine",
)

# Enriched rows for the selection "everything", as DuckDB SQL over the tables.
ENRICHED_TRANSACTIONS_SQL = f"""
SELECT {", ".join(ENRICHED_COLUMNS)}
FROM transactions
NATURAL JOIN client_profiles
NATURAL JOIN (SELECT produit, categorie AS produit_categorie, categorie_risque FROM produits)
NATURAL JOIN agences
NATURAL JOIN temps
WHERE segment_client IS NOT NULL
"""


def _placed_transactions(star: StarSchema, selection: Selection, policy: JoinPolicy) -> DataFrame:
    """Selected transactions joined to their day, product and branch, three
    small dimensions that are broadcast."""
    fact = star.transactions.where(selection.branch_filter() & selection.product_filter())
    products = star.produits.select(
        "produit", F.col("categorie").alias("produit_categorie"), "categorie_risque"
    ).where(selection.product_filter())
    branches = star.agences.select("agence").where(selection.branch_filter())
    days = star.temps.where(selection.year_filter())

    limit = policy.broadcast_max_rows
    out = small_dimension_join(fact, days, "date_transaction", policy, star.fits_broadcast("temps", limit))
    out = small_dimension_join(out, products, "produit", policy, star.fits_broadcast("produits", limit))
    return small_dimension_join(out, branches, "agence", policy, star.fits_broadcast("agences", limit))


def enrich_transactions(
    star: StarSchema,
    selection: Selection = EVERYTHING,
    policy: JoinPolicy = DEFAULT_POLICY,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Selected transactions joined to their four dimensions, 21 columns.

    A row is kept when its client, product, branch and date each match a
    dimension key exactly (NULL never matches), its branch, product and
    segment are selected, its segment is not NULL and its calendar year is in
    range. Repeated fact rows stay repeated. ``columns`` narrows the output
    to what a report needs, so the scan reads only those columns.
    """
    clients_fit = star.fits_broadcast("clients", policy.broadcast_max_rows)
    out = lookup_join(
        _placed_transactions(star, selection, policy),
        star.clients.where(selection.segment_filter()),
        "client_id",
        policy,
        salt_columns=("transaction_id", "date_transaction", "montant_eur"),
        dim_fits_broadcast=clients_fit,
        hot=None if clients_fit else star.hot_clients(policy),
    )
    return out.select(*(columns or ENRICHED_COLUMNS))


def _measures() -> dict[str, Column]:
    """What a transaction adds to each total of a report."""
    amount, one = F.col("montant_eur"), F.lit(1).cast("bigint")
    count = lambda condition: F.when(condition, one).otherwise(0)
    return {
        "nb": one,
        "montant": amount,
        "nb_montants": count(amount.isNotNull()),
        "credits": X.credit_amount(),
        "debits": X.debit_amount(),
        "nb_credits": count(amount > 0),
        "nb_debits": count(amount < 0),
        "nb_anomalies": count(X.is_anomaly()),
        "nb_signales": count(F.col("is_anomaly").isNotNull()),
        "nb_rejets": count(X.is_rejected()),
        "nb_defauts": count(X.is_default()),
    }


def client_activity(
    star: StarSchema,
    keys: tuple[str, ...] = (),
    selection: Selection = EVERYTHING,
    policy: JoinPolicy = DEFAULT_POLICY,
    one_row_per_key: bool = False,
) -> DataFrame:
    """Totals of the selected transactions by client and ``keys``, with the
    client's segment and credit score; every report adds these up further.

    ``keys`` are columns of the enriched transactions other than the client's.
    The rows are those of :func:`enrich_transactions`. A client table that is
    too large to broadcast is joined after the transactions are added up, so
    only totals cross the network and no client is hot. A broadcast one is
    joined at once, which leaves several rows per client and key, unless
    ``one_row_per_key`` asks for their sums. ``nb`` counts
    transactions, ``nb_montants`` those with an amount, ``nb_signales`` those
    with an anomaly flag; amounts are exact and NULL where nothing adds to them.
    """
    values = _measures()
    rows = _placed_transactions(star, selection, policy).where(F.col("client_id").isNotNull())
    fits = star.fits_broadcast("clients", policy.broadcast_max_rows)
    added_up = one_row_per_key or not fits
    rows = gather_clients(rows) if added_up else rows
    rows = rows.select("client_id", *keys, *[value.alias(name) for name, value in values.items()])
    if added_up:
        rows = rows.groupBy("client_id", *keys).agg(*[F.sum(name).alias(name) for name in values])
    return lookup_join(rows, star.clients.where(selection.segment_filter()), "client_id", policy, dim_fits_broadcast=fits, salt=False)
