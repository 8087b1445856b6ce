"""Learning the upstream anomaly flag from transaction attributes.

A Spark ML pipeline (string indexing, one-hot encoding, a feature vector and
gradient-boosted trees) is fitted on the enriched transactions whose id does
not end in 8 or 9 and whose flag is known, then scores every enriched row
with the probability of being flagged. Training and scoring are distributed
Spark jobs; the fitted pipeline is saved so later runs score without
refitting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Categorical attributes of a transaction used as features.
CATEGORICAL = ("devise", "type_operation", "statut", "categorie_risque", "produit_categorie", "segment_client")

# Numeric features derived from the row.
NUMERIC = (
    "log_amount",
    "is_debit",
    "rate",
    "rate_missing",
    "score",
    "score_missing",
    "conversion_gap",
    "verified_gap",
    "mois",
    "jour_semaine",
)


def held_out(transaction_id: str | Column = "transaction_id") -> Column:
    """Rows kept out of training: ids whose last character is 8 or 9."""
    c = F.col(transaction_id) if isinstance(transaction_id, str) else transaction_id
    return F.coalesce(F.substring(c, -1, 1).isin("8", "9"), F.lit(False))


def features(enriched: DataFrame) -> DataFrame:
    """Model inputs computed with built-in expressions; every column except
    the id and the flag may be used."""
    amt = F.col("montant_eur").cast("double")
    rate = F.col("taux_change_eur").cast("double")
    expected = F.round(F.col("montant") * F.col("taux_change_eur"), 2)
    cols = [
        F.col("transaction_id"),
        F.col("is_anomaly"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.log1p(F.abs(amt)), F.lit(0.0)).alias("log_amount"),
        F.coalesce((amt < 0).cast("double"), F.lit(0.0)).alias("is_debit"),
        F.coalesce(rate, F.lit(1.0)).alias("rate"),
        F.col("taux_change_eur").isNull().cast("double").alias("rate_missing"),
        F.coalesce(F.col("score_credit_client").cast("double"), F.lit(0.0)).alias("score"),
        F.col("score_credit_client").isNull().cast("double").alias("score_missing"),
        F.coalesce(F.abs(F.col("montant_eur") - expected).cast("double"), F.lit(0.0)).alias("conversion_gap"),
        F.coalesce(F.abs(F.col("montant_eur") - F.col("montant_eur_verifie")).cast("double"), F.lit(0.0)).alias(
            "verified_gap"
        ),
        F.col("mois").cast("double").alias("mois"),
        F.col("jour_semaine").cast("double").alias("jour_semaine"),
    ]
    return enriched.select(*cols)


def pipeline(max_iter: int = 15, max_depth: int = 5, seed: int = 17) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )


def training_rows(feats: DataFrame, max_rows: int) -> DataFrame:
    """Rows the model may learn from, spread round-robin over the session's
    shuffle partitions: tree boosting makes many passes over them, and an input
    read as a few large splits would otherwise train on a few cores.

    Of more than ``max_rows``, about that many are taken from the whole table,
    chosen by a hash of their transaction id."""
    rows = feats.where(~held_out() & F.col("is_anomaly").isNotNull()).withColumn(
        "label", F.col("is_anomaly").cast("double")
    )
    share = max_rows / max(rows.count(), 1)
    if share < 1:
        draw = F.pmod(F.xxhash64("transaction_id", F.lit("training")), F.lit(1 << 40))
        rows = rows.where(draw < int(share * (1 << 40)))
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fit(enriched: DataFrame, max_rows: int = 10_000_000, **params) -> PipelineModel:
    """Fit the pipeline on the training rows of the enriched transactions, or on
    a sample of about ``max_rows`` of them if there are more.

    The rows are persisted for the duration of the fit: every stage (the
    indexers, the encoder, each boosting round) reads them again, and a lost
    cached block is recomputed from the same inputs.
    """
    rows = training_rows(features(enriched), max_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline(**params).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, enriched: DataFrame) -> DataFrame:
    """(transaction_id, anomaly_score) for every enriched row, repeats
    included; the score is the predicted probability of the flag."""
    scored = model.transform(features(enriched))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("anomaly_score"))


def held_out_auc(model: PipelineModel, enriched: DataFrame) -> float:
    """Area under the ROC curve over held-out rows with a known flag."""
    rows = features(enriched).where(held_out() & F.col("is_anomaly").isNotNull()).withColumn(
        "label", F.col("is_anomaly").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(rows))


def run_anomaly_flag_model(spark, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the anomaly model on the enriched transactions stored under
    ``base_dir``, save it under ``model_dir`` (a fresh folder below the
    checkpoint root by default) and score every enriched row."""
    from ledgerlens.plans.jobs import run_enrich_transactions
    from ledgerlens.plans.loading import new_run_dir

    enriched = run_enrich_transactions(spark, base_dir)
    path = model_dir or f"{new_run_dir(spark, 'anomaly_flag_model')}/model"
    fit(enriched).write().overwrite().save(path)
    return score(PipelineModel.load(path), enriched)
