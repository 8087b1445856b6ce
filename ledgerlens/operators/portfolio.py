"""Reports over the selected transactions.

Each function takes the output of
:func:`ledgerlens.operators.enrich.client_activity`, totals by client and by the
keys that the function names (repeated transactions count each time), and adds
them up further. All of them are single ``groupBy``/``agg`` plans: Spark
aggregates partially on the map side, so a hot client or branch collapses to one
partial row per task before the shuffle, and distinct client counts are exact.

Beside each function, a ``*_SQL`` constant states the same result in plain SQL
over the tables, for the selection "everything".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.sqltext import DEFAULT_SQL, REJECTED_SQL, credits_sql, debits_sql, mean_sql, pct_sql, rnd_sql
from ledgerlens.operators.enrich import ENRICHED_TRANSACTIONS_SQL

_TX = f"WITH tx AS ({ENRICHED_TRANSACTIONS_SQL})\n"


def _count(name: str) -> Column:
    """A summed count, 0 over no rows."""
    return F.coalesce(F.sum(name), F.lit(0).cast("bigint"))


def _share(part: str, whole: str, digits: int) -> Column:
    return X.pct(_count(part), _count(whole), digits)


def _mean_amount() -> Column:
    return F.try_divide(F.sum("montant").cast("double"), F.sum("nb_montants"))


def kpi_summary(tx: DataFrame) -> DataFrame:
    """One row of headline KPIs: transactions, credit revenue, distinct
    clients, signed mean amount, anomalies and anomaly rate (percent)."""
    return tx.agg(
        _count("nb").alias("nb_transactions"),
        X.rnd(X.exact_sum(F.col("credits")), 2).alias("ca_total"),
        F.count_distinct("client_id").alias("nb_clients"),
        X.rnd(_mean_amount(), 2).alias("montant_moyen"),
        _count("nb_anomalies").alias("nb_anomalies"),
        _share("nb_anomalies", "nb_signales", 2).alias("taux_anomalie"),
    )


KPI_SUMMARY_SQL = _TX + f"""
SELECT COUNT(*) AS nb_transactions,
       {rnd_sql(credits_sql(), 2)} AS ca_total,
       COUNT(DISTINCT client_id) AS nb_clients,
       {rnd_sql(mean_sql(), 2)} AS montant_moyen,
       COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 2)} AS taux_anomalie
FROM tx
"""


def _revenue_by(tx: DataFrame, key: str) -> DataFrame:
    return (
        tx.groupBy(key)
        .agg(X.money(F.sum("credits")).alias("montant_eur"))
        .where(F.col("montant_eur").isNotNull())
        .orderBy(F.col("montant_eur").asc(), F.col(key).asc())
    )


def revenue_by_branch(tx: DataFrame) -> DataFrame:
    """Credit revenue per branch, smallest first; branches without credits
    are absent."""
    return _revenue_by(tx, "agence")


def revenue_by_product(tx: DataFrame) -> DataFrame:
    """Credit revenue per product, smallest first; products without credits
    are absent."""
    return _revenue_by(tx, "produit")


def _revenue_sql(key: str) -> str:
    return _TX + f"""
SELECT {key}, CAST(SUM(montant_eur) AS DOUBLE) AS montant_eur
FROM tx WHERE montant_eur > 0
GROUP BY {key}
ORDER BY montant_eur, {key}
"""


REVENUE_BY_BRANCH_SQL = _revenue_sql("agence")
REVENUE_BY_PRODUCT_SQL = _revenue_sql("produit")


def clients_by_segment(tx: DataFrame) -> DataFrame:
    """Distinct active clients per segment (segment text compared exactly)."""
    return tx.groupBy("segment_client").agg(F.count_distinct("client_id").alias("nb_clients"))


CLIENTS_BY_SEGMENT_SQL = _TX + """
SELECT segment_client, COUNT(DISTINCT client_id) AS nb_clients
FROM tx GROUP BY segment_client
"""


def segment_share(tx: DataFrame) -> DataFrame:
    """Each segment's percentage of the selection's active clients.

    The total is a one-row aggregate of the per-segment counts, broadcast
    back to them, rather than a window over all rows.
    """
    counts = clients_by_segment(tx)
    total = counts.agg(F.sum("nb_clients").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "segment_client",
        "nb_clients",
        F.try_divide(F.lit(100.0) * F.col("nb_clients").cast("double"), F.col("_total")).alias("share_pct"),
    )


SEGMENT_SHARE_SQL = _TX + """
, counts AS (SELECT segment_client, COUNT(DISTINCT client_id) AS nb_clients FROM tx GROUP BY segment_client)
SELECT segment_client, nb_clients,
       CAST(100 AS DOUBLE) * CAST(nb_clients AS DOUBLE) / (SELECT SUM(nb_clients) FROM counts) AS share_pct
FROM counts
"""


def segment_detail(tx: DataFrame) -> DataFrame:
    """Per segment: clients, transactions, credit revenue (rounded to units),
    transaction-weighted mean credit score and anomaly percentage."""
    score = F.col("score_credit_client")
    weight = F.when(score.isNotNull(), F.col("nb"))
    return tx.groupBy("segment_client").agg(
        F.count_distinct("client_id").alias("nb_clients"),
        _count("nb").alias("nb_transactions"),
        X.rnd(X.exact_sum(F.col("credits")), 0).alias("ca_eur"),
        X.rnd(F.try_divide(F.sum(score * weight).cast("double"), F.sum(weight)), 0).cast("int").alias("score_moyen"),
        _share("nb_anomalies", "nb_signales", 1).alias("anomalies_pct"),
    )


SEGMENT_DETAIL_SQL = _TX + f"""
SELECT segment_client,
       COUNT(DISTINCT client_id) AS nb_clients,
       COUNT(*) AS nb_transactions,
       {rnd_sql(credits_sql(), 0)} AS ca_eur,
       CAST({rnd_sql("CAST(SUM(score_credit_client) AS DOUBLE) / NULLIF(COUNT(score_credit_client), 0)", 0)} AS INTEGER) AS score_moyen,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 1)} AS anomalies_pct
FROM tx GROUP BY segment_client
"""


def risk_counts(tx: DataFrame) -> DataFrame:
    """Transactions, anomalies and exact-status rejections (may overlap)."""
    return tx.agg(
        _count("nb").alias("nb_transactions"),
        _count("nb_anomalies").alias("nb_anomalies"),
        _count("nb_rejets").alias("nb_rejets"),
    )


RISK_COUNTS_SQL = _TX + f"""
SELECT COUNT(*) AS nb_transactions, COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies, COUNT_IF({REJECTED_SQL}) AS nb_rejets
FROM tx
"""


EXPOSURE_KEYS = ("client_id", "segment_client", "score_credit_client", "categorie_risque")


def client_exposure(tx: DataFrame) -> DataFrame:
    """Per client and product risk class: unrounded mean amount,
    transactions, anomalies and rejection rate. Rows with a NULL key are
    dropped first."""
    return (
        tx.dropna(subset=list(EXPOSURE_KEYS))
        .groupBy(*EXPOSURE_KEYS)
        .agg(
            _mean_amount().alias("montant_moyen"),
            _count("nb").alias("nb_transactions"),
            _count("nb_anomalies").alias("nb_anomalies"),
            _share("nb_rejets", "nb", 1).alias("taux_rejet"),
        )
    )


CLIENT_EXPOSURE_SQL = _TX + f"""
SELECT client_id, segment_client, score_credit_client, categorie_risque,
       {mean_sql()} AS montant_moyen,
       COUNT(*) AS nb_transactions,
       COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql(f"COUNT_IF({REJECTED_SQL})", "COUNT(*)", 1)} AS taux_rejet
FROM tx
WHERE client_id IS NOT NULL AND segment_client IS NOT NULL
  AND score_credit_client IS NOT NULL AND categorie_risque IS NOT NULL
GROUP BY client_id, segment_client, score_credit_client, categorie_risque
"""


def default_rates_by_branch(tx: DataFrame) -> DataFrame:
    """Default count and rate per branch (default = anomaly or rejection)."""
    return (
        tx.groupBy("agence")
        .agg(
            _count("nb").alias("nb_transactions"),
            _count("nb_defauts").alias("nb_defauts"),
        )
        .withColumn("taux_defaut_pct", X.pct("nb_defauts", "nb_transactions", 2))
    )


DEFAULT_RATES_BY_BRANCH_SQL = _TX + f"""
SELECT agence, COUNT(*) AS nb_transactions, COUNT_IF({DEFAULT_SQL}) AS nb_defauts,
       {pct_sql(f"COUNT_IF({DEFAULT_SQL})", "COUNT(*)", 2)} AS taux_defaut_pct
FROM tx GROUP BY agence
"""


def monthly_risk_rates(tx: DataFrame) -> DataFrame:
    """Per calendar month: anomaly, rejection and default counts and rates."""
    return (
        tx.groupBy("annee", "mois")
        .agg(
            _count("nb").alias("nb_transactions"),
            _count("nb_anomalies").alias("nb_anomalies"),
            _count("nb_signales").alias("_flagged"),
            _count("nb_rejets").alias("nb_rejets"),
            _count("nb_defauts").alias("nb_defauts"),
        )
        .select(
            "annee",
            "mois",
            "nb_transactions",
            "nb_anomalies",
            X.pct("nb_anomalies", "_flagged", 2).alias("taux_anomalie_pct"),
            "nb_rejets",
            "nb_defauts",
            X.pct("nb_defauts", "nb_transactions", 2).alias("taux_defaut_pct"),
        )
    )


MONTHLY_RISK_RATES_SQL = _TX + f"""
SELECT annee, mois, COUNT(*) AS nb_transactions, COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 2)} AS taux_anomalie_pct,
       COUNT_IF({REJECTED_SQL}) AS nb_rejets,
       COUNT_IF({DEFAULT_SQL}) AS nb_defauts,
       {pct_sql(f"COUNT_IF({DEFAULT_SQL})", "COUNT(*)", 2)} AS taux_defaut_pct
FROM tx GROUP BY annee, mois
"""


def revenue_by_segment_and_year(tx: DataFrame) -> DataFrame:
    """Credit revenue, transactions and distinct clients per segment and year."""
    return tx.groupBy("segment_client", "annee").agg(
        X.money(X.exact_sum(F.col("credits"))).alias("ca_eur"),
        _count("nb").alias("nb_transactions"),
        F.count_distinct("client_id").alias("nb_clients"),
    )


REVENUE_BY_SEGMENT_AND_YEAR_SQL = _TX + f"""
SELECT segment_client, annee, CAST({credits_sql()} AS DOUBLE) AS ca_eur,
       COUNT(*) AS nb_transactions, COUNT(DISTINCT client_id) AS nb_clients
FROM tx GROUP BY segment_client, annee
"""


def branch_monthly_flows(tx: DataFrame) -> DataFrame:
    """Per branch and month: credits, positive debits, net flow, transactions."""
    return (
        tx.groupBy("agence", "annee", "mois")
        .agg(
            X.exact_sum(F.col("credits")).alias("_c"),
            X.exact_sum(F.col("debits")).alias("_d"),
            _count("nb").alias("nb_transactions"),
        )
        .select(
            "agence",
            "annee",
            "mois",
            X.money(F.col("_c")).alias("credits_eur"),
            X.money(F.col("_d")).alias("debits_eur"),
            X.money(F.col("_c") - F.col("_d")).alias("net_eur"),
            "nb_transactions",
        )
    )


BRANCH_MONTHLY_FLOWS_SQL = _TX + f"""
SELECT agence, annee, mois,
       CAST({credits_sql()} AS DOUBLE) AS credits_eur,
       CAST({debits_sql()} AS DOUBLE) AS debits_eur,
       CAST({credits_sql()} - {debits_sql()} AS DOUBLE) AS net_eur,
       COUNT(*) AS nb_transactions
FROM tx GROUP BY agence, annee, mois
"""


def operation_type_breakdown(tx: DataFrame) -> DataFrame:
    """Per operation type: transactions, credits, debits and signed total.

    Credit or debit is decided by the sign of the amount, not the type.
    """
    return tx.groupBy("type_operation").agg(
        _count("nb").alias("nb_transactions"),
        _count("nb_credits").alias("nb_credits"),
        _count("nb_debits").alias("nb_debits"),
        X.money(X.exact_sum(F.col("montant"))).alias("total_eur"),
    )


OPERATION_TYPE_BREAKDOWN_SQL = _TX + """
SELECT type_operation, COUNT(*) AS nb_transactions,
       COUNT_IF(COALESCE(montant_eur > 0, false)) AS nb_credits, COUNT_IF(COALESCE(montant_eur < 0, false)) AS nb_debits,
       CAST(COALESCE(SUM(montant_eur), 0) AS DOUBLE) AS total_eur
FROM tx GROUP BY type_operation
"""


def anomalies_by_risk_class(tx: DataFrame) -> DataFrame:
    """Anomaly counts and percentage per product risk class (NULL is a class)."""
    return tx.groupBy("categorie_risque").agg(
        _count("nb").alias("nb_transactions"),
        _count("nb_anomalies").alias("nb_anomalies"),
        _share("nb_anomalies", "nb_signales", 1).alias("anomalies_pct"),
    )


ANOMALIES_BY_RISK_CLASS_SQL = _TX + f"""
SELECT categorie_risque, COUNT(*) AS nb_transactions, COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 1)} AS anomalies_pct
FROM tx GROUP BY categorie_risque
"""


def branch_kpis(tx: DataFrame) -> DataFrame:
    """Headline KPIs per branch, plus exact-status rejections."""
    return tx.groupBy("agence").agg(
        _count("nb").alias("nb_transactions"),
        X.rnd(X.exact_sum(F.col("credits")), 2).alias("ca_total"),
        F.count_distinct("client_id").alias("nb_clients"),
        X.rnd(_mean_amount(), 2).alias("montant_moyen"),
        _count("nb_anomalies").alias("nb_anomalies"),
        _share("nb_anomalies", "nb_signales", 2).alias("taux_anomalie"),
        _count("nb_rejets").alias("nb_rejets"),
    )


BRANCH_KPIS_SQL = _TX + f"""
SELECT agence, COUNT(*) AS nb_transactions,
       {rnd_sql(credits_sql(), 2)} AS ca_total,
       COUNT(DISTINCT client_id) AS nb_clients,
       {rnd_sql(mean_sql(), 2)} AS montant_moyen,
       COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 2)} AS taux_anomalie,
       COUNT_IF({REJECTED_SQL}) AS nb_rejets
FROM tx GROUP BY agence
"""


def approx_clients_by_segment(tx: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct clients per segment (HyperLogLog++).

    The sketch is merged map-side, so its cost does not grow with a hot
    client; the set of segments is exact.
    """
    return tx.groupBy("segment_client").agg(
        F.approx_count_distinct("client_id", relative_error).cast("double").alias("approx_clients")
    )


def currency_breakdown(tx: DataFrame) -> DataFrame:
    """Per original currency (NULL is its own group): transactions, EUR
    credits, positive EUR debits, signed EUR total, anomalies and anomaly
    percentage; shows how much of the activity and of the anomalies comes
    from foreign-currency transactions."""
    return tx.groupBy("devise").agg(
        _count("nb").alias("nb_transactions"),
        X.money(X.exact_sum(F.col("credits"))).alias("credits_eur"),
        X.money(X.exact_sum(F.col("debits"))).alias("debits_eur"),
        X.money(X.exact_sum(F.col("montant"))).alias("total_eur"),
        _count("nb_anomalies").alias("nb_anomalies"),
        _share("nb_anomalies", "nb_signales", 1).alias("anomalies_pct"),
    )


CURRENCY_BREAKDOWN_SQL = _TX + f"""
SELECT devise, COUNT(*) AS nb_transactions,
       CAST({credits_sql()} AS DOUBLE) AS credits_eur,
       CAST({debits_sql()} AS DOUBLE) AS debits_eur,
       CAST(COALESCE(SUM(montant_eur), 0) AS DOUBLE) AS total_eur,
       COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 1)} AS anomalies_pct
FROM tx GROUP BY devise
"""


def top_clients_by_volume(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest money volume (credits plus
    positive debits) in the selection, largest first, ties to the smaller
    client id; with their segment, transactions, credits and debits.

    Rows are first reduced to one per client (combined map-side), and the
    top ``k`` are taken with a distributed ordered limit.
    """
    per_client = tx.groupBy("client_id", "segment_client").agg(
        _count("nb").alias("nb_transactions"),
        X.exact_sum(F.col("credits")).alias("_c"),
        X.exact_sum(F.col("debits")).alias("_d"),
    )
    return (
        per_client.select(
            "client_id",
            "segment_client",
            "nb_transactions",
            X.money(F.col("_c")).alias("credits_eur"),
            X.money(F.col("_d")).alias("debits_eur"),
            X.money(F.col("_c") + F.col("_d")).alias("volume_eur"),
            (F.col("_c") + F.col("_d")).alias("_v"),
        )
        .orderBy(F.desc("_v"), F.asc("client_id"))
        .limit(k)
        .drop("_v")
    )


TOP_CLIENTS_BY_VOLUME_SQL = _TX + f"""
SELECT client_id, segment_client, COUNT(*) AS nb_transactions,
       CAST({credits_sql()} AS DOUBLE) AS credits_eur,
       CAST({debits_sql()} AS DOUBLE) AS debits_eur,
       CAST({credits_sql()} + {debits_sql()} AS DOUBLE) AS volume_eur
FROM tx GROUP BY client_id, segment_client
ORDER BY {credits_sql()} + {debits_sql()} DESC, client_id LIMIT 10
"""
