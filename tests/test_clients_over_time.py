"""Retention, band migration and the default forecast, on rows made up for the
tests and worked out by hand, and on the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import scale_dir
from ledgerlens.functions import expressions as X
from ledgerlens.operators import forecast, risk
from ledgerlens.operators.retention import client_retention
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import load_star
from test_golden import rows, write_fixture

D = dt.date


def test_retention_counts_quiet_quarters(spark):
    activity = spark.createDataFrame(
        [(1, 2022, 1), (1, 2022, 1), (2, 2022, 1), (1, 2022, 4), (3, 2022, 4)], "client_id bigint, annee int, trimestre int")
    assert sorted(rows(client_retention(activity))) == [
        (2022, 1, 0, 2, 2, 100.0), (2022, 1, 1, 2, 0, 0.0), (2022, 1, 2, 2, 0, 0.0), (2022, 1, 3, 2, 1, 50.0),
        (2022, 4, 0, 1, 1, 100.0),
    ]
    assert rows(client_retention(activity.where("client_id > 3"))) == []


def test_cohorts_add_up_to_the_active_clients(spark):
    base = scale_dir("sf0.01")
    cohorts = jobs.run_client_retention(spark, base).where("quarters_since = 0")
    assert cohorts.agg(F.sum("cohort_clients")).first()[0] == jobs.run_kpi_summary(spark, base).first()["nb_clients"]


def test_migration_between_years_that_follow_each_other(spark):
    bands = spark.createDataFrame(
        [(1, 2020, "Faible"), (1, 2021, "Critique"), (2, 2020, "Faible"), (3, 2021, "Faible"), (3, 2023, "Faible")],
        "client_id bigint, annee int, risk_band string")
    temps = spark.createDataFrame([(2020,), (2020,), (2021,), (2023,)], "annee int")
    assert sorted(rows(risk.risk_band_migration(bands, temps))) == [
        (2021, "Absent", "Faible", 1, 100.0), (2021, "Faible", "Absent", 1, 50.0), (2021, "Faible", "Critique", 1, 50.0)]


def test_migration_adds_up_to_each_years_population(spark):
    base = scale_dir("odd")
    star = load_star(spark, base)
    population = dict(risk.yearly_risk_bands(star).groupBy("annee").count().collect())
    moved = jobs.run_risk_band_migration(spark, base).where("band_to <> 'Absent'").groupBy("annee").agg(F.sum("nb_clients"))
    found = dict(moved.collect())
    assert found and found == {year: population[year] for year in found}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_ranks_clients_and_matches_shares(spark, scratch, scale):
    base, path = scale_dir(scale), os.path.join(scratch, "model")
    found = jobs.run_client_default_forecast(spark, base, path)
    star = load_star(spark, base)
    year = star.temps.agg(F.max("annee")).first()[0]
    this_year = star.transactions.where(F.year("date_transaction") == year).groupBy("client_id").agg(F.max(X.is_default()).alias("y"))
    judged = found.join(this_year, "client_id", "left").withColumn("label", F.coalesce("y", F.lit(False)).cast("double")).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability").evaluate(judged)
    mean, share = judged.agg(F.avg("default_probability"), F.avg("label")).first()
    assert auc >= 0.63
    assert abs(mean - share) <= 0.10
    known = star.transactions.where(F.year("date_transaction") < year).join(star.clients, "client_id").select("client_id").distinct()
    assert found.count() == known.count() == found.select("client_id").distinct().count()
    PipelineModel.load(path)


def test_forecast_reads_nothing_of_the_year_it_predicts(spark, scratch):
    tx = [(f"A{y}{c}", c, "Livret", "Paris", D(y, 3, 1), "5.00", "Rejete" if c % 2 else "Complete", False) for y in (2020, 2021, 2022) for c in (1, 2, 3, 4)]
    later = [(f"B{c}", c, "Livret", "Paris", D(2023, 3, 1), "5.00", "Complete" if c % 2 else "Rejete", True) for c in (1, 2, 5)]
    clients = [(c, "Premium", 700) for c in range(1, 7)]
    found = {}
    for name, extra in (("with", later), ("without", later[:1])):
        base = write_fixture(spark, os.path.join(scratch, name), tx=tx + extra, clients=clients)
        found[name] = dict(rows(jobs.run_client_default_forecast(spark, base, os.path.join(scratch, name, "model"))))
    assert found["with"] == found["without"]
    assert set(found["with"]) == {1, 2, 3, 4}
    assert found["with"][1] > 0.5 > found["with"][2]


def test_forecast_without_a_past(spark, scratch):
    base = write_fixture(spark, os.path.join(scratch, "t"), tx=[("A", 1, "Livret", "Paris", D(2022, 3, 1), "5.00", "Rejete", False)])
    assert rows(jobs.run_client_default_forecast(spark, base)) == []
    two = [("A", 1, "Livret", "Paris", D(2022, 3, 1), "5.00", "Rejete", False), ("B", 2, "Livret", "Paris", D(2023, 3, 1), "5.00", "Rejete", False)]
    base = write_fixture(spark, os.path.join(scratch, "u"), tx=two)
    assert rows(jobs.run_client_default_forecast(spark, base)) == [(1, 0.5)]
