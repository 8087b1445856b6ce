"""Held-out quality of the anomaly model, and the distinct-count estimates
and correlation checked against exact brute-force computations."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import duck, scale_dir
from ledgerlens.operators import model as M
from ledgerlens.operators import portfolio
from ledgerlens.plans import jobs


def test_anomaly_model_held_out_auc_and_scores(spark, scratch):
    base = scale_dir("sf0.01")
    path = f"{scratch}/model"
    scored = M.run_anomaly_flag_model(spark, base, model_dir=path)
    enriched = jobs.run_enrich_transactions(spark, base)
    assert scored.columns == ["transaction_id", "anomaly_score"]
    assert scored.count() == enriched.count()
    lo, hi = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert M.held_out_auc(PipelineModel.load(path), enriched) >= 0.75


def test_equal_features_get_equal_scores(spark, scratch):
    base = scale_dir("odd")
    path = f"{scratch}/model"
    M.run_anomaly_flag_model(spark, base, model_dir=path)
    feats = M.features(jobs.run_enrich_transactions(spark, base)).drop("transaction_id", "is_anomaly")
    scored = PipelineModel.load(path).transform(feats).select(
        *feats.columns, M.vector_to_array("probability")[1].alias("p"))
    spread = scored.groupBy(*feats.columns).agg(F.countDistinct("p").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert spread.count() < feats.count()


def test_approx_clients_by_segment_within_five_percent(spark):
    base = scale_dir("sf0.1")
    exact = dict(portfolio.clients_by_segment(jobs.run_enrich_transactions(spark, base)).collect())
    approx = dict(jobs.run_approx_clients_by_segment(spark, base).collect())
    assert set(approx) == set(exact)
    for seg, n in exact.items():
        assert abs(approx[seg] - n) <= 0.05 * n


def test_approx_active_clients_by_month_within_five_percent(spark):
    base = scale_dir("sf0.1")
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(base).sql(
            "SELECT annee, mois, COUNT(DISTINCT client_id) FROM transactions t "
            "JOIN temps USING (date_transaction) GROUP BY ALL").fetchall()
    }
    approx = {(r[0], r[1]): r[2] for r in jobs.run_approx_active_clients_by_month(spark, base).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * max(n, 1)


def _pearson(pairs):
    n = len(pairs)
    mx = sum(p[0] for p in pairs) / n
    my = sum(p[1] for p in pairs) / n
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    return sxy / math.sqrt(sxx * syy)


def test_score_default_correlation_matches_brute_force(spark):
    base = scale_dir("odd")
    risk_rows = jobs.run_client_risk(spark, base).where("score_credit_client IS NOT NULL").select(
        "score_credit_client", "taux_defaut_client_pct").collect()
    got = jobs.run_score_default_correlation(spark, base).first()
    assert got["n_clients"] == len(risk_rows)
    assert abs(got["pearson"] - _pearson([(float(a), float(b)) for a, b in risk_rows])) < 1e-9
    assert -1.0 <= got["pearson"] <= 1.0


def test_correlation_undefined_for_one_client(spark):
    from ledgerlens.operators.risk import score_default_correlation

    one = spark.createDataFrame([(1, 700, 10.0)], "client_id bigint, score_credit_client int, taux_defaut_client_pct double")
    row = score_default_correlation(one).first()
    assert row["n_clients"] == 1 and row["pearson"] is None


def test_training_rows_are_bounded_by_a_sample_of_the_whole_table(spark):
    feats = spark.range(20_000).selectExpr("concat('TRX-', id) AS transaction_id", "id % 7 = 0 AS is_anomaly")
    everything = feats.where(~M.held_out()).count()
    assert M.training_rows(feats, 1_000_000).count() == everything
    sample = M.training_rows(feats, 4_000)
    assert 3_600 < sample.count() < 4_400
    quarters = sample.selectExpr("int(substring(transaction_id, 5)) div 5000 AS part").groupBy("part").count().collect()
    assert len(quarters) == 4 and min(row["count"] for row in quarters) > 800
