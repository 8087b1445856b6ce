"""Each report equals its plain-SQL statement (run by DuckDB) exactly, on the
stored tables at small scale and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, scale_dir
from ledgerlens.operators import enrich, feed, marts, portfolio, quality, retention, risk
from ledgerlens.operators.joins import JoinPolicy
from ledgerlens.plans import jobs, loading, publish, refresh

CASES = {
    "enrich_transactions": (jobs.run_enrich_transactions, enrich.ENRICHED_TRANSACTIONS_SQL, False),
    "kpi_summary": (jobs.run_kpi_summary, portfolio.KPI_SUMMARY_SQL, False),
    "revenue_by_branch": (jobs.run_revenue_by_branch, portfolio.REVENUE_BY_BRANCH_SQL, True),
    "revenue_by_product": (jobs.run_revenue_by_product, portfolio.REVENUE_BY_PRODUCT_SQL, True),
    "clients_by_segment": (jobs.run_clients_by_segment, portfolio.CLIENTS_BY_SEGMENT_SQL, False),
    "segment_share": (jobs.run_segment_share, portfolio.SEGMENT_SHARE_SQL, False),
    "segment_detail": (jobs.run_segment_detail, portfolio.SEGMENT_DETAIL_SQL, False),
    "risk_counts": (jobs.run_risk_counts, portfolio.RISK_COUNTS_SQL, False),
    "client_exposure": (jobs.run_client_exposure, portfolio.CLIENT_EXPOSURE_SQL, False),
    "default_rates_by_branch": (jobs.run_default_rates_by_branch, portfolio.DEFAULT_RATES_BY_BRANCH_SQL, False),
    "monthly_risk_rates": (jobs.run_monthly_risk_rates, portfolio.MONTHLY_RISK_RATES_SQL, False),
    "revenue_by_segment_and_year": (
        jobs.run_revenue_by_segment_and_year, portfolio.REVENUE_BY_SEGMENT_AND_YEAR_SQL, False),
    "branch_monthly_flows": (jobs.run_branch_monthly_flows, portfolio.BRANCH_MONTHLY_FLOWS_SQL, False),
    "operation_type_breakdown": (jobs.run_operation_type_breakdown, portfolio.OPERATION_TYPE_BREAKDOWN_SQL, False),
    "anomalies_by_risk_class": (jobs.run_anomalies_by_risk_class, portfolio.ANOMALIES_BY_RISK_CLASS_SQL, False),
    "branch_kpis": (jobs.run_branch_kpis, portfolio.BRANCH_KPIS_SQL, False),
    "portfolio_snapshot": (jobs.run_portfolio_snapshot, marts.PORTFOLIO_SNAPSHOT_SQL, False),
    "monthly_kpis": (jobs.run_monthly_kpis, marts.MONTHLY_KPIS_SQL, False),
    "default_rates": (jobs.run_default_rates, marts.DEFAULT_RATES_SQL, False),
    "client_risk": (jobs.run_client_risk, marts.CLIENT_RISK_SQL, False),
    "monthly_flows": (jobs.run_monthly_flows, marts.MONTHLY_FLOWS_SQL, False),
    "default_rate_matrix": (jobs.run_default_rate_matrix, marts.DEFAULT_RATE_MATRIX_SQL, False),
    "worst_default_cell": (jobs.run_worst_default_cell, marts.WORST_DEFAULT_CELL_SQL, False),
    "client_monthly_flows": (jobs.run_client_monthly_flows, marts.CLIENT_MONTHLY_FLOWS_SQL, False),
    "client_risk_in_segments": (jobs.run_client_risk_in_segments, risk.CLIENT_RISK_IN_SEGMENTS_SQL, False),
    "active_client_risk": (jobs.run_active_client_risk, risk.ACTIVE_CLIENT_RISK_SQL, False),
    "client_risk_scores": (jobs.run_client_risk_scores, risk.CLIENT_RISK_SCORES_SQL, False),
    "top_risk_clients": (jobs.run_top_risk_clients, risk.TOP_RISK_CLIENTS_SQL, True),
    "risk_band_counts": (jobs.run_risk_band_counts, risk.RISK_BAND_COUNTS_SQL, False),
    "validate_dimensions": (jobs.run_validate_dimensions, quality.VALIDATE_DIMENSIONS_SQL, False),
    "validate_transactions": (jobs.run_validate_transactions, quality.VALIDATE_TRANSACTIONS_SQL, False),
    "orphan_transactions": (jobs.run_orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL, False),
    "conversion_mismatches": (jobs.run_conversion_mismatches, quality.CONVERSION_MISMATCHES_SQL, False),
    "transaction_id_conflicts": (jobs.run_transaction_id_conflicts, quality.TRANSACTION_ID_CONFLICTS_SQL, False),
    "filter_options": (jobs.run_filter_options, quality.FILTER_OPTIONS_SQL, False),
    "table_row_counts": (jobs.run_table_row_counts, quality.TABLE_ROW_COUNTS_SQL, False),
    "active_client_risk_from_stored_mart": (
        lambda s, b: risk.active_client_risk(jobs.load_star(s, b), marts.client_risk(jobs.load_star(s, b))),
        risk.ACTIVE_CLIENT_RISK_SQL, False),
    "top_clients_by_volume": (jobs.run_top_clients_by_volume, portfolio.TOP_CLIENTS_BY_VOLUME_SQL, True),
    "currency_breakdown": (jobs.run_currency_breakdown, portfolio.CURRENCY_BREAKDOWN_SQL, False),
    "operation_sign_mismatches": (jobs.run_operation_sign_mismatches, quality.OPERATION_SIGN_MISMATCHES_SQL, False),
    "client_retention": (jobs.run_client_retention, retention.CLIENT_RETENTION_SQL, False),
    "risk_band_migration": (jobs.run_risk_band_migration, risk.RISK_BAND_MIGRATION_SQL, False),
    "segment_consistency": (jobs.run_segment_consistency, quality.SEGMENT_CONSISTENCY_SQL, False),
    "reconcile_marts": (publish.run_reconcile_marts, publish.RECONCILE_MARTS_SQL, False),
    "build_calendar": (lambda s, b: marts.build_calendar(jobs.load_star(s, b).transactions),
                       marts.BUILD_CALENDAR_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    base = scale_dir(scale) if scale != "odd" else scale_dir("odd")
    assert_same(job(spark, base), duck(base), sql, ordered=ordered)


# Reports that add up the transactions per client before they join the clients.
ACTIVITY_REPORTS = (
    "kpi_summary", "revenue_by_branch", "revenue_by_product", "clients_by_segment", "segment_share", "segment_detail",
    "risk_counts", "client_exposure", "default_rates_by_branch", "monthly_risk_rates", "revenue_by_segment_and_year",
    "branch_monthly_flows", "operation_type_breakdown", "anomalies_by_risk_class", "branch_kpis", "currency_breakdown",
    "top_clients_by_volume", "client_retention",
)


@pytest.mark.parametrize("name", ACTIVITY_REPORTS)
def test_matches_sql_when_clients_are_too_many_to_broadcast(spark, name):
    job, sql, ordered = CASES[name]
    base, shuffled = scale_dir("odd"), JoinPolicy(broadcast_max_rows=100)
    assert_same(job(spark, base, policy=shuffled), duck(base), sql, ordered=ordered)


FEED_CASES = {
    "refresh_marts_from_feed": (refresh.run_refresh_marts_from_feed, refresh.REFRESH_MARTS_FROM_FEED_SQL),
    "transaction_version_history": (loading.run_transaction_version_history, feed.TRANSACTION_VERSION_HISTORY_SQL),
    "load_transaction_feed": (loading.run_load_transaction_feed, feed.LOAD_TRANSACTION_FEED_SQL),
    "feed_quarantine": (loading.run_feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "upsert_transactions_from_feed": (loading.run_upsert_transactions_from_feed,
                                      feed.UPSERT_TRANSACTIONS_FROM_FEED_SQL),
    "feed_file_audit": (jobs.run_feed_file_audit, feed.FEED_FILE_AUDIT_SQL),
    "feed_lateness_profile": (jobs.run_feed_lateness_profile, feed.FEED_LATENESS_PROFILE_SQL),
    "build_calendar_table": (loading.run_build_calendar, marts.BUILD_CALENDAR_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_matches_sql(spark, name, scale):
    job, sql = FEED_CASES[name]
    base = scale_dir(scale)
    assert_same(job(spark, base), duck(base), sql)
