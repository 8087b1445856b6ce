"""The four aggregate marts and the views derived from them.

The marts cover the whole portfolio, with no user selection:

* ``portfolio_snapshot`` - one row of portfolio totals over the raw fact table;
* ``monthly_kpis`` - credit and debit totals per calendar month;
* ``default_rates`` - default rate per client segment x product risk class;
* ``client_risk`` - per-client net flow, defaults and default rate.

Per-client work is aggregated before it meets the client dimension: the fact
table is reduced to one partial row per client (and product or month) with
map-side combining, so the join with the client table shuffles one row per
client instead of every transaction, and a hot client never concentrates in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.sqltext import DEFAULT_SQL, REJECTED_SQL, credits_sql, debits_sql, pct_sql
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join, small_dimension_join
from ledgerlens.sources.tables import StarSchema


def portfolio_snapshot(transactions: DataFrame) -> DataFrame:
    """One row over the raw fact table (no joins, every row counts):
    distinct active clients, rows, credit and positive debit volumes,
    anomalies, anomaly rate and exact-status rejections."""
    return transactions.agg(
        F.count_distinct("client_id").alias("nb_clients_actifs"),
        F.count(F.lit(1)).alias("nb_transactions_total"),
        X.money(X.credits_total()).alias("volume_credits_eur"),
        X.money(X.debits_total()).alias("volume_debits_eur"),
        X.count_true(F.col("is_anomaly")).alias("nb_anomalies"),
        X.pct(X.count_true(F.col("is_anomaly")), F.count("is_anomaly"), 2).alias("taux_anomalie_pct"),
        X.count_true(X.is_rejected()).alias("nb_rejets"),
    )


PORTFOLIO_SNAPSHOT_SQL = f"""
SELECT COUNT(DISTINCT client_id) AS nb_clients_actifs,
       COUNT(*) AS nb_transactions_total,
       CAST({credits_sql()} AS DOUBLE) AS volume_credits_eur,
       CAST({debits_sql()} AS DOUBLE) AS volume_debits_eur,
       COUNT_IF(COALESCE(is_anomaly, false)) AS nb_anomalies,
       {pct_sql("COUNT_IF(COALESCE(is_anomaly, false))", "COUNT(is_anomaly)", 2)} AS taux_anomalie_pct,
       COUNT_IF({REJECTED_SQL}) AS nb_rejets
FROM transactions
"""


def _dated(star: StarSchema, policy: JoinPolicy) -> DataFrame:
    """Fact rows with their calendar year and month; undated rows drop."""
    days = star.temps.select("date_transaction", "annee", "mois")
    return small_dimension_join(
        star.transactions,
        days,
        "date_transaction",
        policy,
        star.fits_broadcast("temps", policy.broadcast_max_rows),
    )


def monthly_kpis(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Credit and positive debit totals per (annee, mois) with any row.

    Zero and NULL amounts count in neither total but make the month present.
    """
    return (
        _dated(star, policy)
        .groupBy("annee", "mois")
        .agg(
            X.money(X.credits_total()).alias("total_credits_eur"),
            X.money(X.debits_total()).alias("total_debits_eur"),
        )
    )


MONTHLY_KPIS_SQL = f"""
SELECT tp.annee, tp.mois,
       CAST({credits_sql("t.montant_eur")} AS DOUBLE) AS total_credits_eur,
       CAST({debits_sql("t.montant_eur")} AS DOUBLE) AS total_debits_eur
FROM transactions t JOIN temps tp ON t.date_transaction = tp.date_transaction
GROUP BY tp.annee, tp.mois
"""


def default_rates(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Default rate per (segment_client, categorie_risque), whole portfolio.

    Rows with a NULL or unknown client or product drop; NULL segments and
    classes form their own groups. The fact table is first reduced to one
    row per client and class.
    """
    products = star.produits.select("produit", "categorie_risque")
    with_product = small_dimension_join(
        star.transactions.where(F.col("client_id").isNotNull() & F.col("produit").isNotNull()),
        products, "produit", policy, star.fits_broadcast("produits", policy.broadcast_max_rows),
    )
    per_client = (
        with_product.groupBy("client_id", "categorie_risque")
        .agg(F.count(F.lit(1)).alias("_n"), X.count_true(X.is_default()).alias("_d"))
    )
    clients = star.clients.select("client_id", "segment_client")
    with_client = lookup_join(
        per_client,
        clients,
        "client_id",
        policy,
        dim_fits_broadcast=star.fits_broadcast("clients", policy.broadcast_max_rows),
        salt=False,
    )
    return (
        with_client.groupBy("segment_client", "categorie_risque")
        .agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
        .select("segment_client", "categorie_risque", X.pct("_d", "_n", 2).alias("taux_defaut_pct"))
    )


DEFAULT_RATES_SQL = f"""
SELECT c.segment_client, p.categorie_risque,
       {pct_sql(f"COUNT_IF({DEFAULT_SQL})", "COUNT(*)", 2)} AS taux_defaut_pct
FROM transactions t
JOIN client_profiles c ON t.client_id = c.client_id
JOIN produits p ON t.produit = p.produit
GROUP BY c.segment_client, p.categorie_risque
"""

CLIENT_RISK_COLUMNS = (
    "client_id",
    "segment_client",
    "score_credit_client",
    "flux_net_eur",
    "nb_transactions",
    "nb_defauts",
    "taux_defaut_client_pct",
    "profil_flux",
)


def client_totals(transactions: DataFrame) -> DataFrame:
    """Additive per-client partials: exact net flow, rows and defaults.

    The building block of :func:`client_risk`; partials of disjoint sets of
    rows add up, which incremental and streaming refreshes rely on.
    """
    return (
        transactions.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            X.exact_sum(F.col("montant_eur")).alias("flux_net"),
            F.count(F.lit(1)).alias("nb_transactions"),
            X.count_true(X.is_default()).alias("nb_defauts"),
        )
    )


def finish_client_risk(totals: DataFrame, clients: DataFrame, policy: JoinPolicy = DEFAULT_POLICY,
                       clients_fit_broadcast: bool | None = None) -> DataFrame:
    """Attach client attributes to per-client partials and derive the rate
    and the flow profile. Only clients known to ``clients`` are kept."""
    joined = lookup_join(
        totals,
        clients.select("client_id", "segment_client", "score_credit_client"),
        "client_id",
        policy,
        dim_fits_broadcast=clients_fit_broadcast,
        salt=False,
    )
    return joined.select(
        "client_id",
        "segment_client",
        "score_credit_client",
        X.money(F.col("flux_net")).alias("flux_net_eur"),
        "nb_transactions",
        "nb_defauts",
        X.pct("nb_defauts", "nb_transactions", 2).alias("taux_defaut_client_pct"),
        X.flow_profile("flux_net").alias("profil_flux"),
    )


def client_risk(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per-client risk profile over all history, for every known client with
    at least one transaction: net flow, transactions, defaults, default rate
    and flow profile; segment and score come from the client table."""
    return finish_client_risk(
        client_totals(star.transactions),
        star.clients,
        policy,
        star.fits_broadcast("clients", policy.broadcast_max_rows),
    )


def client_risk_sql(source: str = "transactions") -> str:
    """Client risk as SQL over the fact rows in ``source`` (a table or CTE)."""
    return f"""
WITH agg AS (
  SELECT client_id, COALESCE(SUM(montant_eur), 0) AS flux, COUNT(*) AS n, COUNT_IF({DEFAULT_SQL}) AS d
  FROM {source} WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT a.client_id, c.segment_client, c.score_credit_client,
       CAST(a.flux AS DOUBLE) AS flux_net_eur, a.n AS nb_transactions, a.d AS nb_defauts,
       {pct_sql("a.d", "a.n", 2)} AS taux_defaut_client_pct,
       CASE WHEN a.flux > 0 THEN 'Crediteur' WHEN a.flux < 0 THEN 'Debiteur' ELSE 'Neutre' END AS profil_flux
FROM agg a JOIN client_profiles c ON a.client_id = c.client_id
"""


CLIENT_RISK_SQL = client_risk_sql()


def monthly_flows(monthly: DataFrame, year_min: int | None = None, year_max: int | None = None) -> DataFrame:
    """Monthly KPIs in long form: two rows per month in the year range,
    'Crédits' and 'Débits', with a 'YYYY-MM' period. NULL totals are kept and
    missing months are not filled."""
    year = F.col("annee")
    cond = year.isNotNull()
    if year_min is not None:
        cond = cond & (year >= F.lit(int(year_min)))
    if year_max is not None:
        cond = cond & (year <= F.lit(int(year_max)))
    flows = F.array(
        F.struct(F.lit(X.CREDIT_FLOW_LABEL).alias("flux"), F.col("total_credits_eur").alias("montant_eur")),
        F.struct(F.lit(X.DEBIT_FLOW_LABEL).alias("flux"), F.col("total_debits_eur").alias("montant_eur")),
    )
    return (
        monthly.where(cond)
        .select("annee", "mois", F.inline(flows))
        .select(X.period_label().alias("periode"), "annee", "mois", "flux", "montant_eur")
    )


MONTHLY_FLOWS_SQL = f"""
WITH m AS ({MONTHLY_KPIS_SQL})
SELECT printf('%04d-%02d', annee, mois) AS periode, annee, mois, 'Crédits' AS flux, total_credits_eur AS montant_eur FROM m
UNION ALL
SELECT printf('%04d-%02d', annee, mois) AS periode, annee, mois, 'Débits' AS flux, total_debits_eur AS montant_eur FROM m
"""

# Product risk classes shown in the default-rate matrix, in column order.
MATRIX_CLASSES = ("Low", "Medium", "High")


def default_rate_matrix(rates: DataFrame) -> DataFrame:
    """One row per non-NULL segment, one column per risk class Low, Medium,
    High that has at least one cell, be it of the NULL segment; missing cells
    are 0.0 and other classes are ignored.

    ``rates`` is read twice (once to find which of the three classes occur,
    at most three values reach the driver), so it should be a stored or
    checkpointed table, as :func:`ledgerlens.plans.jobs` passes it.
    """
    cls = F.col("categorie_risque")
    rows = rates.where(F.col("segment_client").isNotNull())
    present = {row[0] for row in rates.where(cls.isin(list(MATRIX_CLASSES))).select(cls).distinct().collect()}
    columns = [c for c in MATRIX_CLASSES if c in present]
    return (
        rows.groupBy("segment_client")
        .agg(
            *[
                F.coalesce(F.max(F.when(cls == F.lit(c), F.col("taux_defaut_pct"))), F.lit(0.0)).alias(c)
                for c in columns
            ]
        )
    )


DEFAULT_RATE_MATRIX_SQL = f"""
WITH r AS ({DEFAULT_RATES_SQL})
SELECT segment_client,
       COALESCE(MAX(CASE WHEN categorie_risque = 'Low' THEN taux_defaut_pct END), 0.0) AS "Low",
       COALESCE(MAX(CASE WHEN categorie_risque = 'Medium' THEN taux_defaut_pct END), 0.0) AS "Medium",
       COALESCE(MAX(CASE WHEN categorie_risque = 'High' THEN taux_defaut_pct END), 0.0) AS "High"
FROM r WHERE segment_client IS NOT NULL
GROUP BY segment_client
"""


def worst_default_cell(matrix: DataFrame) -> DataFrame:
    """The highest cell of the zero-filled matrix; ties go to the segment
    first in code-point order, then Low before Medium before High. No row
    for an empty matrix."""
    columns = [c for c in MATRIX_CLASSES if c in matrix.columns]
    if not columns:
        return matrix.sparkSession.createDataFrame(
            [], "segment_client string, categorie_risque string, taux_defaut_pct double"
        )
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("categorie_risque"), F.col(c).alias("taux_defaut_pct"))
            for i, c in enumerate(columns)
        ]
    )
    return (
        matrix.select("segment_client", F.inline(cells))
        .orderBy(F.desc("taux_defaut_pct"), F.asc("segment_client"), F.asc("_pos"))
        .limit(1)
        .select("segment_client", "categorie_risque", "taux_defaut_pct")
    )


WORST_DEFAULT_CELL_SQL = f"""
WITH m AS ({DEFAULT_RATE_MATRIX_SQL}),
cells AS (
  SELECT segment_client, 0 AS pos, 'Low' AS categorie_risque, "Low" AS taux_defaut_pct FROM m
  UNION ALL SELECT segment_client, 1, 'Medium', "Medium" FROM m
  UNION ALL SELECT segment_client, 2, 'High', "High" FROM m
)
SELECT segment_client, categorie_risque, taux_defaut_pct
FROM cells ORDER BY taux_defaut_pct DESC, segment_client, pos LIMIT 1
"""


def client_monthly_flows(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per known client and calendar month: credits, positive debits, net
    flow and rows, over all history."""
    per_month = (
        _dated(star, policy)
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id", "annee", "mois")
        .agg(
            X.money(X.credits_total()).alias("credits_eur"),
            X.money(X.debits_total()).alias("debits_eur"),
            X.money(X.exact_sum(F.col("montant_eur"))).alias("net_eur"),
            F.count(F.lit(1)).alias("nb_transactions"),
        )
    )
    known = star.clients.select("client_id")
    if star.fits_broadcast("clients", policy.broadcast_max_rows):
        known = F.broadcast(known)
    return per_month.join(known, "client_id", "left_semi")


CLIENT_MONTHLY_FLOWS_SQL = f"""
SELECT t.client_id, tp.annee, tp.mois,
       CAST({credits_sql("t.montant_eur")} AS DOUBLE) AS credits_eur,
       CAST({debits_sql("t.montant_eur")} AS DOUBLE) AS debits_eur,
       CAST(COALESCE(SUM(t.montant_eur), 0) AS DOUBLE) AS net_eur,
       COUNT(*) AS nb_transactions
FROM transactions t
JOIN client_profiles c ON t.client_id = c.client_id
JOIN temps tp ON t.date_transaction = tp.date_transaction
GROUP BY t.client_id, tp.annee, tp.mois
"""


def build_calendar(transactions: DataFrame) -> DataFrame:
    """Calendar rows for every distinct transaction date: year, month,
    quarter and ISO weekday (Monday = 1 ... Sunday = 7)."""
    d = F.col("date_transaction")
    return (
        transactions.select("date_transaction")
        .where(d.isNotNull())
        .distinct()
        .select(
            "date_transaction",
            F.year(d).cast("int").alias("annee"),
            F.month(d).cast("int").alias("mois"),
            F.quarter(d).cast("int").alias("trimestre"),
            (F.weekday(d) + 1).cast("int").alias("jour_semaine"),
        )
    )


BUILD_CALENDAR_SQL = """
SELECT date_transaction,
       CAST(year(date_transaction) AS INTEGER) AS annee,
       CAST(month(date_transaction) AS INTEGER) AS mois,
       CAST(quarter(date_transaction) AS INTEGER) AS trimestre,
       CAST(isodow(date_transaction) AS INTEGER) AS jour_semaine
FROM (SELECT DISTINCT date_transaction FROM transactions WHERE date_transaction IS NOT NULL)
"""


def approx_active_clients_by_month(star: StarSchema, relative_error: float = 0.01,
                                   policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct non-NULL clients per calendar month (HyperLogLog++,
    merged map-side); a month with only NULL clients shows 0."""
    return (
        _dated(star, policy)
        .groupBy("annee", "mois")
        .agg(F.approx_count_distinct("client_id", relative_error).cast("double").alias("approx_clients"))
    )
