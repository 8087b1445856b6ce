"""Golden values on a twelve-transaction fixture that exercises the NULL,
rounding, tie and empty-selection rules, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens import schema as S
from ledgerlens.operators import marts, risk
from ledgerlens.operators.selection import Selection
from ledgerlens.plans import jobs, reports
from ledgerlens.sources.csv_export import read_csv, write_csv

D = dt.date
# Made-up rows for the test: branches, products, clients and transactions.
AGENCES = ["Lille", "Lyon", "Nice", "Paris"]
PRODUITS = [("Livret", "Epargne", "Low"), ("Carte", "Paiement", "Medium"), ("Pret", "Credit", "High")]
CLIENTS = [(1, "Premium", 800), (2, "Standard", 650), (3, "Risque", 400), (4, "Standard", 600),
           (5, "Premium", 750), (6, "Risque", None)]
TX = [
    ("T01", 1, "Livret", "Paris", D(2022, 1, 10), "1000.00", "Complete", False),
    ("T02", 1, "Carte", "Paris", D(2022, 1, 20), "-200.00", "Complete", False),
    ("T03", 1, "Pret", "Lyon", D(2023, 3, 5), "500.00", "Complete", True),
    ("T04", 2, "Carte", "Lyon", D(2022, 1, 20), "-50.00", "Rejete", False),
    ("T05", 2, "Carte", "Lyon", D(2022, 11, 15), "300.50", "Complete", False),
    ("T06", 2, "Livret", "Paris", D(2023, 3, 5), "0.00", "Complete", False),
    ("T07", 3, "Pret", "Lille", D(2022, 11, 15), "-800.00", "Rejete", True),
    ("T08", 3, "Pret", "Paris", D(2023, 3, 5), "100.00", "Rejete", False),
    ("T09", 4, "Livret", "Lyon", D(2022, 1, 10), None, None, False),
    ("T10", 4, "Carte", "Lyon", D(2022, 11, 15), "-10.00", "Complete", None),
    ("T11", 6, "Carte", "Paris", D(2023, 12, 31), "40.00", "Complete", False),
    ("T12", 9, "Carte", "Paris", D(2023, 12, 31), "999.00", "Complete", False),
]


def _tx_rows(rows):
    out = []
    for tid, cid, prod, ag, day, amt, statut, anomaly in rows:
        a = Decimal(amt) if amt is not None else None
        kind = "Credit" if a is not None and a > 0 else "Debit"
        out.append((tid, cid, prod, ag, day, a, "EUR", Decimal("1.000000"), a, a, kind, statut, anomaly))
    return out


def _days(rows):
    days = sorted({r[4] for r in rows})
    return [(d, d.year, d.month, (d.month - 1) // 3 + 1, d.isoweekday()) for d in days]


def write_fixture(spark, base, tx=TX, clients=CLIENTS, agences=AGENCES, produits=PRODUITS):
    tables = {
        "transactions": (_tx_rows(tx), S.TRANSACTIONS),
        "client_profiles": (clients, S.CLIENTS),
        "produits": (produits, S.PRODUITS),
        "agences": ([(a,) for a in agences], S.AGENCES),
        "temps": (_days(tx), S.TEMPS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.fixture()
def fixture_dir(spark, scratch):
    return write_fixture(spark, os.path.join(scratch, "tables"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_enriched_rows_drop_unknown_client(spark, fixture_dir):
    ids = sorted(r[0] for r in jobs.run_enrich_transactions(spark, fixture_dir).select("transaction_id").collect())
    assert ids == [f"T{i:02d}" for i in range(1, 12)]


def test_kpi_summary(spark, fixture_dir):
    assert rows(jobs.run_kpi_summary(spark, fixture_dir)) == [(11, 1940.5, 5, 88.05, 2, 20.0)]


def test_revenue_orders(spark, fixture_dir):
    assert rows(jobs.run_revenue_by_branch(spark, fixture_dir)) == [("Lyon", 800.5), ("Paris", 1140.0)]
    assert rows(jobs.run_revenue_by_product(spark, fixture_dir)) == [
        ("Carte", 340.5), ("Pret", 600.0), ("Livret", 1000.0)]


def test_segments(spark, fixture_dir):
    assert sorted(rows(jobs.run_segment_share(spark, fixture_dir))) == [
        ("Premium", 1, 20.0), ("Risque", 2, 40.0), ("Standard", 2, 40.0)]
    assert sorted(rows(jobs.run_segment_detail(spark, fixture_dir))) == [
        ("Premium", 1, 3, 1500.0, 800, 33.3), ("Risque", 2, 3, 140.0, 400, 33.3), ("Standard", 2, 5, 300.0, 630, 0.0)]


def test_risk_counts_and_exposure(spark, fixture_dir):
    assert rows(jobs.run_risk_counts(spark, fixture_dir)) == [(11, 2, 3)]
    exposure = rows(jobs.run_client_exposure(spark, fixture_dir))
    assert len(exposure) == 8 and all(r[0] != 6 for r in exposure)
    assert (2, "Standard", 650, "Medium", 125.25, 2, 0, 50.0) in exposure
    assert (4, "Standard", 600, "Low", None, 1, 0, 0.0) in exposure


def test_marts(spark, fixture_dir):
    assert rows(jobs.run_portfolio_snapshot(spark, fixture_dir)) == [(6, 12, 2939.5, 1060.0, 2, 18.18, 3)]
    assert sorted(rows(jobs.run_monthly_kpis(spark, fixture_dir))) == [
        (2022, 1, 1000.0, 250.0), (2022, 11, 300.5, 810.0), (2023, 3, 600.0, 0.0), (2023, 12, 1039.0, 0.0)]
    rates = {(r[0], r[1]): r[2] for r in rows(jobs.run_default_rates(spark, fixture_dir))}
    assert rates == {("Premium", "Low"): 0.0, ("Premium", "Medium"): 0.0, ("Premium", "High"): 100.0,
                     ("Risque", "Medium"): 0.0, ("Risque", "High"): 100.0,
                     ("Standard", "Low"): 0.0, ("Standard", "Medium"): 33.33}
    matrix = sorted(rows(jobs.run_default_rate_matrix(spark, fixture_dir)))
    assert matrix == [("Premium", 0.0, 0.0, 100.0), ("Risque", 0.0, 0.0, 100.0), ("Standard", 0.0, 33.33, 0.0)]
    assert rows(jobs.run_worst_default_cell(spark, fixture_dir)) == [("Premium", "High", 100.0)]
    risk_rows = {r[0]: (r[3], r[4], r[5], r[6]) for r in rows(jobs.run_client_risk(spark, fixture_dir))}
    assert risk_rows == {1: (1300.0, 3, 1, 33.33), 2: (250.5, 3, 1, 33.33), 3: (-700.0, 2, 2, 100.0),
                         4: (-10.0, 2, 0, 0.0), 6: (40.0, 1, 0, 0.0)}


def test_scores_bands_and_top(spark, fixture_dir):
    scored = {r["client_id"]: (r["risk_score"], r["risk_band"]) for r in
              jobs.run_client_risk_scores(spark, fixture_dir).collect()}
    assert scored[3] == (100.0, "Critique")
    assert scored[2][1] == "Faible" and abs(scored[2][0] - 34.4) < 1e-9
    assert scored[1][1] == "Faible" and abs(scored[1][0] - 25.0) < 1e-9
    assert scored[4][1] == "Faible" and abs(scored[4][0] - 12.5) < 1e-9
    assert scored[6] == (None, "Faible")
    top = [r[0] for r in rows(jobs.run_top_risk_clients(spark, fixture_dir))]
    assert top == [3, 2, 1, 4, 6]
    assert rows(jobs.run_risk_band_counts(spark, fixture_dir)) == [("Faible", 4), ("Modéré", 0), ("Critique", 1)]


def test_active_clients_keep_all_time_totals(spark, fixture_dir):
    active = {r[0]: r[4] for r in rows(jobs.run_active_client_risk(spark, fixture_dir, Selection(year_min=2023, year_max=2023)))}
    assert active == {1: 3, 2: 3, 3: 2, 6: 1}


def test_empty_lists_mean_everything(spark, fixture_dir):
    assert rows(jobs.run_kpi_summary(spark, fixture_dir, Selection(agences=(), produits=(), segments=()))) == [
        (11, 1940.5, 5, 88.05, 2, 20.0)]


def test_null_segment_is_never_selected(spark, scratch):
    base = write_fixture(spark, os.path.join(scratch, "t"), clients=[(1, None, 800)] + CLIENTS[1:])
    assert jobs.run_enrich_transactions(spark, base).count() == 8


def test_branch_without_credits(spark, fixture_dir):
    lille = Selection(agences=("Lille",))
    assert rows(jobs.run_kpi_summary(spark, fixture_dir, lille)) == [(1, 0.0, 1, -800.0, 1, 100.0)]
    assert rows(jobs.run_revenue_by_branch(spark, fixture_dir, lille)) == []


def test_lone_client_scores_zero(spark, fixture_dir):
    scored = rows(jobs.run_client_risk_scores(spark, fixture_dir, Selection(segments=("Premium",))))
    assert [(r[0], r[8], r[9]) for r in scored] == [(1, 0.0, "Faible")]


def test_empty_year_gives_typed_empty_results(spark, fixture_dir):
    none = Selection(year_min=2030, year_max=2030)
    assert rows(jobs.run_kpi_summary(spark, fixture_dir, none)) == [(0, 0.0, 0, None, 0, None)]
    assert rows(jobs.run_risk_counts(spark, fixture_dir, none)) == [(0, 0, 0)]
    assert rows(jobs.run_segment_detail(spark, fixture_dir, none)) == []
    assert rows(jobs.run_risk_band_counts(spark, fixture_dir, none)) == [("Faible", 0), ("Modéré", 0), ("Critique", 0)]
    assert rows(jobs.run_top_risk_clients(spark, fixture_dir, none)) == []


def test_band_thresholds(spark):
    from ledgerlens.functions.expressions import risk_band

    df = spark.createDataFrame([(39.9,), (40.0,), (69.9,), (70.0,), (None,)], "s double")
    assert [r[0] for r in df.select(risk_band("s")).collect()] == ["Faible", "Modéré", "Modéré", "Critique", "Faible"]


def test_matrix_without_high_and_with_extra_class(spark):
    rates = spark.createDataFrame(
        [("Premium", "Low", 1.0), ("Premium", "Critical", 9.0), ("Risque", "Medium", 2.0), ("Standard", "Critical", 5.0),
         (None, "Low", 7.0)],
        "segment_client string, categorie_risque string, taux_defaut_pct double")
    matrix = marts.default_rate_matrix(rates)
    assert matrix.columns == ["segment_client", "Low", "Medium"]
    assert sorted(rows(matrix)) == [("Premium", 1.0, 0.0), ("Risque", 0.0, 2.0), ("Standard", 0.0, 0.0)]
    assert rows(marts.worst_default_cell(matrix)) == [("Risque", "Medium", 2.0)]


def test_matrix_keeps_the_column_of_a_class_that_only_the_null_segment_has(spark):
    rates = spark.createDataFrame(
        [("Premium", "High", 0.0), ("Standard", "Critical", 5.0), (None, "Low", 7.0)],
        "segment_client string, categorie_risque string, taux_defaut_pct double")
    matrix = marts.default_rate_matrix(rates)
    assert matrix.columns == ["segment_client", "Low", "High"]
    assert sorted(rows(matrix)) == [("Premium", 0.0, 0.0), ("Standard", 0.0, 0.0)]
    assert rows(marts.worst_default_cell(matrix)) == [("Premium", "Low", 0.0)]


def test_monthly_flows_keep_null_totals(spark):
    monthly = spark.createDataFrame([(2022, 3, 10.0, None)],
                                    "annee int, mois int, total_credits_eur double, total_debits_eur double")
    assert rows(marts.monthly_flows(monthly)) == [("2022-03", 2022, 3, "Crédits", 10.0), ("2022-03", 2022, 3, "Débits", None)]


def test_awkward_branch_names_survive_csv(spark, scratch):
    odd = ['Port-Orel, "Quai" des Marins', "  Évrelles-la-Forêt ", "Saint-Ænor d'Allières"]
    tx = [(f"X{i}", 1, "Livret", name, D(2022, 1, 10), "10.00", "Complete", i % 2 == 0) for i, name in enumerate(odd)]
    base = write_fixture(spark, os.path.join(scratch, "t"), tx=tx, agences=odd)
    back = reports.run_export_transactions_csv(spark, base, out_dir=os.path.join(scratch, "out"))
    assert sorted(rows(back)) == sorted(rows(jobs.run_enrich_transactions(spark, base)))
    path = os.path.join(scratch, "plain")
    write_csv(spark.createDataFrame([("a\nb", True)], "t string, f boolean"), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"a\nb",True' in text
    schema = spark.createDataFrame([], "t string, f boolean").schema
    assert rows(read_csv(spark, path, schema)) == [("a\nb", True)]


def test_risk_scoring_is_relative_to_selection(spark, fixture_dir):
    everyone = {r[0]: r[8] for r in rows(jobs.run_client_risk_scores(spark, fixture_dir))}
    standard = {r[0]: r[8] for r in rows(jobs.run_client_risk_scores(spark, fixture_dir, Selection(segments=("Standard",))))}
    assert set(standard) == {2, 4}
    assert standard[2] != everyone[2]
    assert risk.SCORE_WEIGHTS == (0.40, 0.35, 0.25)
