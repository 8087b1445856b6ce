"""The two report entry points and their CSV exports.

``executive_report`` and ``risk_report`` compute, for one selection, every
table their dashboards show. Each output is its own lazy plan reading only
the columns it needs; nothing is collected to the driver except the small
report tables a caller chooses to display. The report jobs store each output
as a table and list the tables, so that pages show them without computing
them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import expressions as X
from ledgerlens.operators import enrich, marts, portfolio, risk
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy
from ledgerlens.operators.selection import EVERYTHING, Selection
from ledgerlens.plans.loading import new_run_dir
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import store
from ledgerlens.sources.csv_export import read_csv, write_csv
from ledgerlens.sources.tables import StarSchema, load_star

ENRICHED_SCHEMA = S.ENRICHED
CLIENT_RISK_SCHEMA = S.CLIENT_RISK

# Display labels of the segment detail table, in column order.
SEGMENT_DETAIL_LABELS = {
    "segment_client": "Segment",
    "nb_clients": "Clients",
    "nb_transactions": "Transactions",
    "ca_eur": "CA (EUR)",
    "score_moyen": "Score moyen",
    "anomalies_pct": "Anomalies %",
}

# Display labels of the top-risk table, in column order.
TOP_RISK_LABELS = {
    "client_id": "Client ID",
    "segment_client": "Segment",
    "score_credit_client": "Score crédit",
    "flux_net_eur": "Flux net (EUR)",
    "nb_transactions": "Transactions",
    "nb_defauts": "Défauts",
    "taux_defaut_client_pct": "Taux défaut %",
    "profil_flux": "Profil flux",
    "risk_score": "Risk score",
}


def report_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select, order and relabel columns for display: the keys of
    ``labels`` in their order, each renamed to its label."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def year_bounds(star: StarSchema, selection: Selection) -> tuple[int, int]:
    """The selection's year range, defaulting to the calendar's full range."""
    lo, hi = selection.year_min, selection.year_max
    if lo is None or hi is None:
        row = star.temps.agg(F.min("annee"), F.max("annee")).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    return lo, hi


def export_transactions_csv(star: StarSchema, selection: Selection, out_dir: str,
                            policy: JoinPolicy = DEFAULT_POLICY) -> tuple[str, DataFrame]:
    """Write the selected enriched transactions (21 columns) as CSV under a
    name holding the year range; returns the path and the rows read back."""
    lo, hi = year_bounds(star, selection)
    path = f"{out_dir.rstrip('/')}/transactions_{lo}_{hi}.csv"
    write_csv(enrich.enrich_transactions(star, selection, policy), path)
    return path, read_csv(star.transactions.sparkSession, path, ENRICHED_SCHEMA)


def export_client_risk_csv(star: StarSchema, selection: Selection, out_dir: str,
                           policy: JoinPolicy = DEFAULT_POLICY) -> tuple[str | None, DataFrame]:
    """Write the selected clients' risk rows (no score) as CSV, only when
    there are any; returns the path (None when nothing was written) and the
    rows written, read back."""
    spark = star.transactions.sparkSession
    checkpoint_root(spark)
    rows = risk.active_client_risk(star, None, selection, policy).checkpoint(eager=True)
    if rows.isEmpty():
        return None, spark.createDataFrame([], CLIENT_RISK_SCHEMA)
    lo, hi = year_bounds(star, selection)
    path = f"{out_dir.rstrip('/')}/clients_risque_{lo}_{hi}.csv"
    write_csv(rows, path)
    return path, read_csv(spark, path, CLIENT_RISK_SCHEMA)


def run_export_transactions_csv(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING,
                                out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "export_transactions_csv")
    return export_transactions_csv(load_star(spark, base_dir), selection, out)[1]


def run_export_client_risk_csv(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING,
                               out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "export_client_risk_csv")
    return export_client_risk_csv(load_star(spark, base_dir), selection, out)[1]


# The totals that the reports read.
REPORT_MEASURES = ("nb", "montant", "nb_montants", "credits", "nb_anomalies", "nb_signales", "nb_rejets")


def report_activity(star: StarSchema, selection: Selection = EVERYTHING, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The selected transactions added up by client and risk class: all that the
    reports need of them, but for the revenue by branch and product. Checkpointed, so
    that one pass over the fact table serves these outputs.

    A task that reads transactions of many clients holds about as many totals as rows.
    So they are kept narrow: no keys or measures that these outputs don't read, and
    the client's columns are joined afterwards.
    """
    checkpoint_root(star.transactions.sparkSession)
    rows = enrich.client_activity(star, ("categorie_risque",), selection, policy, one_row_per_key=True)
    return rows.select("client_id", "segment_client", "score_credit_client", "categorie_risque", *REPORT_MEASURES).checkpoint(eager=True)


def report_revenue(star: StarSchema, selection: Selection = EVERYTHING, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The credits of the selected transactions added up by branch and product.
    Checkpointed: a few rows, which both revenue reports read."""
    checkpoint_root(star.transactions.sparkSession)
    rows = enrich.enrich_transactions(star, selection, policy, ("agence", "produit", "montant_eur"))
    return rows.groupBy("agence", "produit").agg(F.sum(X.credit_amount()).alias("credits")).checkpoint(eager=True)


def executive_report(star: StarSchema, selection: Selection = EVERYTHING, policy: JoinPolicy = DEFAULT_POLICY,
                     activity: DataFrame | None = None) -> dict[str, DataFrame]:
    """KPIs, monthly flows (year range only), revenue by branch and product,
    clients per segment, segment shares and the segment detail table.
    ``activity`` passes an earlier :func:`report_activity`."""
    activity = report_activity(star, selection, policy) if activity is None else activity
    revenue = report_revenue(star, selection, policy)
    outputs = {
        "kpi_summary": portfolio.kpi_summary(activity),
        "monthly_flows": marts.monthly_flows(marts.monthly_kpis(star, policy), selection.year_min, selection.year_max),
        "revenue_by_branch": portfolio.revenue_by_branch(revenue),
        "revenue_by_product": portfolio.revenue_by_product(revenue),
        "clients_by_segment": portfolio.clients_by_segment(activity),
        "segment_share": portfolio.segment_share(activity),
        "segment_detail": portfolio.segment_detail(activity),
    }
    outputs["segment_detail_table"] = report_columns(outputs["segment_detail"], SEGMENT_DETAIL_LABELS)
    return outputs


def risk_report(star: StarSchema, selection: Selection = EVERYTHING, policy: JoinPolicy = DEFAULT_POLICY,
                activity: DataFrame | None = None) -> dict[str, DataFrame]:
    """Risk counts, the default-rate matrix and its worst cell (whole
    portfolio), client exposure, client scores, the top ten and band counts.

    The default rates and the scored clients are each read more than once,
    so they are checkpointed to the shared checkpoint folder. ``activity``
    passes an earlier :func:`report_activity`.
    """
    activity = report_activity(star, selection, policy) if activity is None else activity
    rates = marts.default_rates(star, policy).checkpoint(eager=True)
    matrix = marts.default_rate_matrix(rates)
    scored = risk.score_clients(risk.active_client_risk(star, None, selection, policy)).checkpoint(eager=True)
    top = risk.top_risk_clients(scored)
    return {
        "risk_counts": portfolio.risk_counts(activity),
        "default_rate_matrix": matrix,
        "worst_default_cell": marts.worst_default_cell(matrix),
        "client_exposure": portfolio.client_exposure(activity),
        "client_risk_scores": scored,
        "top_risk_clients": top,
        "top_risk_table": report_columns(top, TOP_RISK_LABELS),
        "risk_band_counts": risk.risk_band_counts(scored),
    }


_STORED = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def store_outputs(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str) -> list[tuple[str, str, int]]:
    """Write each output as a new version of the table ``out_dir/<name>``;
    returns its name, the version's path and the rows stored there."""
    stored = []
    for name, df in outputs.items():
        path = store.write_version(df, f"{out_dir.rstrip('/')}/{name}")
        stored.append((name, path, spark.read.parquet(path).count()))
    return stored


def run_executive_report(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING,
                         out_dir: str | None = None) -> DataFrame:
    """Store the tables of the executive report and its CSV export; returns
    the name, path and row count of each."""
    star = load_star(spark, base_dir)
    out = out_dir or new_run_dir(spark, "executive_report")
    stored = store_outputs(spark, executive_report(star, selection), out)
    path, rows = export_transactions_csv(star, selection, out)
    return spark.createDataFrame([*stored, ("export_transactions_csv", path, rows.count())], _STORED)


def run_risk_report(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING,
                    out_dir: str | None = None) -> DataFrame:
    """Store the tables of the risk report and its CSV export; returns the
    name, path and row count of each. The export's path is null if no client
    is selected, as nothing is written then."""
    star = load_star(spark, base_dir)
    out = out_dir or new_run_dir(spark, "risk_report")
    stored = store_outputs(spark, risk_report(star, selection), out)
    path, rows = export_client_risk_csv(star, selection, out)
    return spark.createDataFrame([*stored, ("export_client_risk_csv", path, rows.count())], _STORED)
