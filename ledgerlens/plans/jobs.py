"""Ready-to-run jobs: each reads the tables stored under ``base_dir`` and
returns the report as a lazy DataFrame.

Every job takes ``(spark, base_dir)`` plus optional parameters (a
:class:`~ledgerlens.operators.selection.Selection`, a join policy), so a
scheduler can run any of them by name with the same two arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import enrich, forecast, marts, portfolio, quality, retention, risk
from ledgerlens.operators import feed as FD
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, semi_join_small
from ledgerlens.operators.selection import EVERYTHING, Selection
from ledgerlens.session import checkpoint_root, work_dir
from ledgerlens.sources.tables import load_star, read_feed


def _activity(spark: SparkSession, base_dir: str, selection: Selection, policy: JoinPolicy, *keys: str) -> DataFrame:
    return enrich.client_activity(load_star(spark, base_dir), keys, selection, policy)


# --- selection reports -------------------------------------------------------


def run_enrich_transactions(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING,
                            policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    return enrich.enrich_transactions(load_star(spark, base_dir), selection, policy)


def run_kpi_summary(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.kpi_summary(_activity(spark, base_dir, selection, policy))


def run_revenue_by_branch(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.revenue_by_branch(_activity(spark, base_dir, selection, policy, "agence"))


def run_revenue_by_product(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.revenue_by_product(_activity(spark, base_dir, selection, policy, "produit"))


def run_clients_by_segment(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.clients_by_segment(_activity(spark, base_dir, selection, policy))


def run_segment_share(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.segment_share(_activity(spark, base_dir, selection, policy))


def run_segment_detail(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.segment_detail(_activity(spark, base_dir, selection, policy))


def run_risk_counts(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.risk_counts(_activity(spark, base_dir, selection, policy))


def run_client_exposure(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.client_exposure(_activity(spark, base_dir, selection, policy, "categorie_risque"))


def run_default_rates_by_branch(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.default_rates_by_branch(_activity(spark, base_dir, selection, policy, "agence"))


def run_monthly_risk_rates(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.monthly_risk_rates(_activity(spark, base_dir, selection, policy, "annee", "mois"))


def run_revenue_by_segment_and_year(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.revenue_by_segment_and_year(_activity(spark, base_dir, selection, policy, "annee"))


def run_branch_monthly_flows(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.branch_monthly_flows(_activity(spark, base_dir, selection, policy, "agence", "annee", "mois"))


def run_operation_type_breakdown(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.operation_type_breakdown(_activity(spark, base_dir, selection, policy, "type_operation"))


def run_anomalies_by_risk_class(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.anomalies_by_risk_class(_activity(spark, base_dir, selection, policy, "categorie_risque"))


def run_branch_kpis(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.branch_kpis(_activity(spark, base_dir, selection, policy, "agence"))


def run_approx_clients_by_segment(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.approx_clients_by_segment(_activity(spark, base_dir, selection, policy))


# --- marts -------------------------------------------------------------------


def run_portfolio_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.portfolio_snapshot(load_star(spark, base_dir).transactions)


def run_monthly_kpis(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.monthly_kpis(load_star(spark, base_dir), policy)


def run_default_rates(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.default_rates(load_star(spark, base_dir), policy)


def run_client_risk(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.client_risk(load_star(spark, base_dir), policy)


def run_monthly_flows(spark, base_dir, year_min: int | None = None, year_max: int | None = None,
                      policy=DEFAULT_POLICY):
    return marts.monthly_flows(marts.monthly_kpis(load_star(spark, base_dir), policy), year_min, year_max)


def _stored_default_rates(spark: SparkSession, base_dir: str, policy: JoinPolicy) -> DataFrame:
    """The default-rate mart, checkpointed so the matrix reads it twice
    without recomputing it from the fact table."""
    checkpoint_root(spark)
    return marts.default_rates(load_star(spark, base_dir), policy).checkpoint(eager=True)


def run_default_rate_matrix(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.default_rate_matrix(_stored_default_rates(spark, base_dir, policy))


def run_worst_default_cell(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.worst_default_cell(marts.default_rate_matrix(_stored_default_rates(spark, base_dir, policy)))


def run_client_monthly_flows(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.client_monthly_flows(load_star(spark, base_dir), policy)


def run_approx_active_clients_by_month(spark, base_dir, policy=DEFAULT_POLICY):
    return marts.approx_active_clients_by_month(load_star(spark, base_dir), policy=policy)


# --- client risk ---------------------------------------------------------------


def run_client_risk_in_segments(spark, base_dir, segments: tuple[str, ...] = (), policy=DEFAULT_POLICY):
    star = load_star(spark, base_dir)
    return risk.client_risk_in_segments(
        marts.client_risk(star, policy), star.clients, segments,
        star.fits_broadcast("clients", policy.broadcast_max_rows),
    )


def run_active_client_risk(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return risk.active_client_risk(load_star(spark, base_dir), None, selection, policy)


def run_client_risk_scores(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return risk.score_clients(run_active_client_risk(spark, base_dir, selection, policy))


def run_top_risk_clients(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY, k: int = 10):
    return risk.top_risk_clients(run_client_risk_scores(spark, base_dir, selection, policy), k)


def run_risk_band_counts(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return risk.risk_band_counts(run_client_risk_scores(spark, base_dir, selection, policy))


def run_score_default_correlation(spark, base_dir, policy=DEFAULT_POLICY):
    return risk.score_default_correlation(run_client_risk(spark, base_dir, policy))


# --- data quality ----------------------------------------------------------------


def run_validate_dimensions(spark, base_dir):
    star = load_star(spark, base_dir)
    return quality.validate_dimensions(star.clients, star.produits)


def run_validate_transactions(spark, base_dir, policy=DEFAULT_POLICY):
    return quality.validate_transactions(quality.flag_lookups(load_star(spark, base_dir), policy))


def run_orphan_transactions(spark, base_dir, policy=DEFAULT_POLICY):
    return quality.orphan_transactions(quality.flag_lookups(load_star(spark, base_dir), policy))


def run_conversion_mismatches(spark, base_dir):
    return quality.conversion_mismatches(load_star(spark, base_dir).transactions)


def run_transaction_id_conflicts(spark, base_dir):
    return quality.transaction_id_conflicts(load_star(spark, base_dir).transactions)


def run_filter_options(spark, base_dir):
    return quality.filter_options(load_star(spark, base_dir))


def run_table_row_counts(spark, base_dir, tables: tuple[str, ...] = quality.DEFAULT_AUDIT_TABLES):
    return quality.table_row_counts(spark, base_dir, tables)


# --- landing feed ----------------------------------------------------------------


def _parsed_feed(spark, base_dir, with_copies: bool = False):
    return FD.parse_lines(FD.distinct_lines(read_feed(spark, base_dir), with_copies))


def run_feed_file_audit(spark, base_dir, policy=DEFAULT_POLICY):
    lines = _parsed_feed(spark, base_dir, with_copies=True)
    fed_ids = lines.where("reason IS NULL").select("transaction_id")
    known = semi_join_small(
        load_star(spark, base_dir).transactions.select("transaction_id"), fed_ids, "transaction_id", policy
    ).distinct()
    return FD.file_audit(lines, known)


def run_feed_lateness_profile(spark, base_dir):
    return FD.lateness_profile(FD.valid_lines(_parsed_feed(spark, base_dir)))


def run_currency_breakdown(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return portfolio.currency_breakdown(_activity(spark, base_dir, selection, policy, "devise"))


def run_operation_sign_mismatches(spark, base_dir):
    return quality.operation_sign_mismatches(load_star(spark, base_dir).transactions)


def run_top_clients_by_volume(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY, k: int = 10):
    return portfolio.top_clients_by_volume(_activity(spark, base_dir, selection, policy), k)


# --- clients over time ---------------------------------------------------------


def run_client_retention(spark, base_dir, selection=EVERYTHING, policy=DEFAULT_POLICY):
    return retention.client_retention(_activity(spark, base_dir, selection, policy, "annee", "trimestre"))


def run_risk_band_migration(spark, base_dir, policy=DEFAULT_POLICY):
    star = load_star(spark, base_dir)
    return risk.risk_band_migration(risk.yearly_risk_bands(star, policy), star.temps)


def run_segment_consistency(spark, base_dir, policy=DEFAULT_POLICY):
    star = load_star(spark, base_dir)
    return quality.segment_consistency(star.clients, star.transactions, policy)


def run_client_default_forecast(spark, base_dir, model_path: str | None = None, policy=DEFAULT_POLICY):
    """Fits the forecast on past years and saves the model at ``model_path``, a
    fresh folder below the checkpoint root by default."""
    path = model_path or work_dir(spark, "client-default-forecast", uuid.uuid4().hex, "model")
    return forecast.forecast_defaults(load_star(spark, base_dir), path, policy)
