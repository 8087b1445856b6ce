"""The refresh run, version history, reconciliation, segment spellings and page
figures: laws between jobs, stopped runs and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from ledgerlens import schema as S
from ledgerlens.operators import feed
from ledgerlens.operators.joins import JoinPolicy
from ledgerlens.operators.selection import Selection
from ledgerlens.plans import figures, jobs, loading, publish, refresh
from ledgerlens.sources import store
from ledgerlens.sources.tables import load_star, read_feed
from test_golden import rows, write_fixture

D = dt.date


def write_feed(spark, base, lines):
    """Feed lines made up for the test: id, client, date, amount, status, arrival."""
    made = [("day.csv", i + 1, at, tid, client, "Livret", "Paris", day, amount, "EUR", "1.0", amount, None, "DEPOT", statut, "false")
            for i, (tid, client, day, amount, statut, at) in enumerate(lines)]
    spark.createDataFrame(made, S.FEED).write.mode("overwrite").parquet(os.path.join(base, "transaction_feed.parquet"))


@pytest.fixture()
def fed_dir(spark, scratch):
    base = write_fixture(spark, os.path.join(scratch, "tables"))
    at = lambda day: dt.datetime(2024, 1, day)
    write_feed(spark, base, [
        ("T01", "1", "2022-01-10", "900.00", "Rejete", at(2)),
        ("T01", "1", "2022-01-10", "950.00", "Complete", at(3)),
        ("N01", "2", "2024-01-01", "-70.00", "Complete", at(2)),
        ("", "2", "2024-01-01", "1.00", "Complete", at(2)),
    ])
    return base


def test_refresh_restates_corrected_months_once(spark, scratch, fed_dir):
    root = os.path.join(scratch, "out")
    first = {r[:2]: r[2:] for r in rows(refresh.run_refresh_marts_from_feed(spark, fed_dir, root))}
    assert first[2022, 1] == (1000.0, 250.0, 950.0, 250.0, True)
    assert first[2023, 3] == (600.0, 0.0, 600.0, 0.0, False)
    assert first[2024, 1] == (None, None, 0.0, 70.0, False)
    again = rows(refresh.run_refresh_marts_from_feed(spark, fed_dir, root))
    assert len(again) == len(first)
    assert all(r[2:4] == r[4:6] and r[6] is False for r in again)
    assert rows(refresh.current_table(spark, root, "quarantine").select("line_no", "reason")) == [(4, "missing_id")]
    assert refresh.current_table(spark, root, "temps").where("annee = 2024").count() == 1
    assert refresh.current_table(spark, root, "client_risk").where("client_id = 1").first()["flux_net_eur"] == 1250.0


def test_refresh_parses_the_feed_once(spark, scratch, fed_dir, monkeypatch):
    read, quarantined = [], refresh.FD.quarantined_lines
    monkeypatch.setattr(refresh.FD, "quarantined_lines", lambda parsed: read.extend(parsed.inputFiles()) or quarantined(parsed))
    refresh.run_refresh_marts_from_feed(spark, fed_dir, os.path.join(scratch, "once"))
    assert read and not any("transaction_feed" in file for file in read)


def test_a_stopped_refresh_leaves_all_earlier_tables(spark, scratch, fed_dir, monkeypatch):
    root = os.path.join(scratch, "out")
    refresh.run_refresh_marts_from_feed(spark, fed_dir, root)
    before = {name: sorted(rows(refresh.current_table(spark, root, name)), key=str) for name in ("transactions", "temps", "monthly_kpis", "client_risk")}
    write_feed(spark, fed_dir, [("T03", "1", "2023-03-05", "1.00", "Complete", dt.datetime(2024, 2, 1))])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "changed_months", stop)
        with pytest.raises(RuntimeError):
            refresh.run_refresh_marts_from_feed(spark, fed_dir, root)
    for name, kept in before.items():
        assert sorted(rows(refresh.current_table(spark, root, name)), key=str) == kept
    restated = refresh.run_refresh_marts_from_feed(spark, fed_dir, root).where("restated")
    assert rows(restated.select("annee", "mois", "credits_after")) == [(2023, 3, 101.0)]


def test_history_periods_follow_each_other(spark, fed_dir):
    history = loading.run_transaction_version_history(spark, fed_dir)
    found = rows(history.where("transaction_id = 'T01'").orderBy(F.asc_nulls_first("valid_from")).select("montant_eur", "line_no", "valid_from", "valid_to"))
    second, third = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    assert [(float(r[0]), *r[1:]) for r in found] == [(1000.0, None, None, second), (900.0, 1, second, third), (950.0, 2, third, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_are_the_merged_table(spark, scale):
    base = scale_dir(scale)
    current = loading.run_transaction_version_history(spark, base).where("valid_to IS NULL").select(*S.TRANSACTION_COLUMNS)
    merged = loading.run_upsert_transactions_from_feed(spark, base)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_reconciliation_finds_a_stale_mart(spark, scratch):
    base, warehouse = scale_dir("sf0.001"), os.path.join(scratch, "marts")
    star = load_star(spark, base)
    publish.publish_marts(star, warehouse)
    assert {r["consistent"] for r in publish.reconcile_marts(star, warehouse).collect()} == {True}
    client = star.clients.join(star.transactions, "client_id").first()["client_id"]
    store.write_version(publish.read_mart(spark, warehouse, "client_risk").where(F.col("client_id") != client), f"{warehouse}/client_risk")
    found = {r["check_name"]: r for r in publish.reconcile_marts(star, warehouse).collect()}
    assert found["credits_by_month"]["consistent"] and found["debits_by_month"]["consistent"]
    assert not found["clients_by_client"]["consistent"] and found["clients_by_client"]["gap"] - found["clients_by_client"]["explained"] == 1


def test_segment_spellings_stay_apart(spark, scratch):
    clients = [(1, "premium", 1), (2, "premium ", 1), (3, "premium", 1), (4, "Risqué", 1), (5, "", 1), (6, None, 1), (7, "Premium", 1), (8, "\tRISQUE\n", 1)]
    tx = [(f"A{i}", c, "Livret", "Paris", D(2022, 1, 1), "1.00", "Complete", False) for i, c in enumerate([1, 1, 3, 2, 7, None])]
    base = write_fixture(spark, os.path.join(scratch, "t"), tx=tx, clients=clients)
    assert sorted(rows(jobs.run_segment_consistency(spark, base))) == [
        (1, "premium", "Premium", 2, 3), (2, "premium ", "Premium", 1, 1), (3, "premium", "Premium", 1, 3),
        (4, "Risqué", None, 0, 0), (5, "", None, 0, 0), (8, "\tRISQUE\n", "Risque", 0, 0)]


def test_figures_equal_their_reports(spark, scratch):
    base, chosen = scale_dir("sf0.001"), Selection(segments=("Premium", "Risque"), year_min=2021)
    found = figures.run_report_figures(spark, base, chosen, os.path.join(scratch, "out"))
    assert found.columns == ["page", "output", "item", "detail", "measure", "value"]
    values = {tuple(r)[1:5]: r["value"] for r in found.collect()}
    assert len(values) == found.count()
    for name, value in jobs.run_kpi_summary(spark, base, chosen).first().asDict().items():
        assert values["kpi_summary", None, None, name] == value
    for row in jobs.run_client_exposure(spark, base, chosen).collect():
        assert values["client_exposure", str(row["client_id"]), row["categorie_risque"], "taux_rejet"] == row["taux_rejet"]
    for row in jobs.run_monthly_flows(spark, base, 2021).collect():
        assert values["monthly_flows", row["periode"], row["flux"], "montant_eur"] == row["montant_eur"]
    assert {key[3] for key in values if key[0] == "monthly_flows"} == {"montant_eur"}
    top = jobs.run_top_risk_clients(spark, base, chosen).first()
    assert values["top_risk_clients", str(top["client_id"]), None, "risk_score"] == top["risk_score"]
    assert store.read_version(spark, os.path.join(scratch, "out", "segment_share")).count() == 2


def test_figures_of_an_empty_selection(spark):
    found = figures.run_report_figures(spark, scale_dir("sf0.001"), Selection(agences=("Nowhere",)))
    assert {r[0] for r in found.select("page").collect()} == {"home"}


def test_new_ids_in_a_feed_do_not_shuffle_the_table(spark, fed_dir):
    policy = JoinPolicy(broadcast_max_rows=1)  # T01 is stored, N01 is new
    transactions = load_star(spark, fed_dir).transactions
    latest = feed.latest_per_id(feed.valid_lines(feed.parse_lines(read_feed(spark, fed_dir)))).checkpoint()
    replaced = feed.ids_to_replace(transactions, latest, policy)
    assert rows(replaced) == [("T01",)]
    merged = feed.replace_transactions(transactions, latest, replaced, policy)
    assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.where("transaction_id IN ('T01', 'N01')").count() == 2
