"""Declared schemas of the input tables.

Every table is read with its declared schema, never an inferred one, so that
decimals keep their precision and scale and identifiers keep their width.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "client_id",
    "produit",
    "agence",
    "date_transaction",
    "montant",
    "devise",
    "taux_change_eur",
    "montant_eur",
    "montant_eur_verifie",
    "type_operation",
    "statut",
    "is_anomaly",
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("produit", T.StringType()),
        T.StructField("agence", T.StringType()),
        T.StructField("date_transaction", T.DateType()),
        T.StructField("montant", AMOUNT),
        T.StructField("devise", T.StringType()),
        T.StructField("taux_change_eur", RATE),
        T.StructField("montant_eur", AMOUNT),
        T.StructField("montant_eur_verifie", AMOUNT),
        T.StructField("type_operation", T.StringType()),
        T.StructField("statut", T.StringType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)

CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("segment_client", T.StringType()),
        T.StructField("score_credit_client", T.IntegerType()),
    ]
)

PRODUITS = T.StructType(
    [
        T.StructField("produit", T.StringType()),
        T.StructField("categorie", T.StringType()),
        T.StructField("categorie_risque", T.StringType()),
    ]
)

AGENCES = T.StructType([T.StructField("agence", T.StringType())])

TEMPS = T.StructType(
    [
        T.StructField("date_transaction", T.DateType()),
        T.StructField("annee", T.IntegerType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("jour_semaine", T.IntegerType()),
    ]
)

# The landing feed: file and line coordinates, then the thirteen transaction
# fields as raw text, exactly as delivered.
FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in TRANSACTION_COLUMNS]
)

# Table name -> declared schema, as stored.
TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "client_profiles": CLIENTS,
    "produits": PRODUITS,
    "agences": AGENCES,
    "temps": TEMPS,
    "transaction_feed": FEED,
}

# Valid feed lines as loaded: the typed transaction columns plus the line's
# coordinates in the landing feed.
LOADED_FEED = T.StructType(
    list(TRANSACTIONS.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Feed lines that fail validation, with the first rule they break.
QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_transaction_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Enriched transactions: the fact columns, then client, product and calendar
# attributes.
ENRICHED = T.StructType(
    list(TRANSACTIONS.fields)
    + [
        T.StructField("segment_client", T.StringType()),
        T.StructField("score_credit_client", T.IntegerType()),
        T.StructField("produit_categorie", T.StringType()),
        T.StructField("categorie_risque", T.StringType()),
        T.StructField("annee", T.IntegerType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("jour_semaine", T.IntegerType()),
    ]
)

# The per-client risk mart.
CLIENT_RISK = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("segment_client", T.StringType()),
        T.StructField("score_credit_client", T.IntegerType()),
        T.StructField("flux_net_eur", T.DoubleType()),
        T.StructField("nb_transactions", T.LongType()),
        T.StructField("nb_defauts", T.LongType()),
        T.StructField("taux_defaut_client_pct", T.DoubleType()),
        T.StructField("profil_flux", T.StringType()),
    ]
)
