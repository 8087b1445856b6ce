"""Forecasting which clients will have a default in the coming year.

A logistic regression learns from past years: what was known of a client before a
year, and whether that year brought a default. Every year of the past gives one
example per client, so the model sees the same question that it answers for the
coming year, and its probabilities follow the shares of those years.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import StarSchema

NUMERIC = ("log_last", "log_before", "log_all", "log_defaults_last", "log_defaults", "default_share", "years_quiet", "score", "score_missing")


def client_years(star: StarSchema, first: int, forecast: int, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per client and year from ``first`` to ``forecast`` with a
    transaction before that year: counts of transactions and defaults up to then,
    and ``label``, whether the year brought a default (NULL for the forecast).

    Nothing dated in the forecast year or later is read. Transactions are added up
    per client and year; each sum then counts towards every later year, at most one
    row per year of history.
    """
    past = star.transactions.where(F.col("client_id").isNotNull() & (F.year("date_transaction") < forecast))
    yearly = past.groupBy("client_id", F.year("date_transaction").alias("_year")).agg(
        F.count(F.lit(1)).alias("_n"), X.count_true(X.is_default()).alias("_d")
    )
    start = F.greatest(F.col("_year"), F.lit(first))
    rows = yearly.withColumn("target", F.explode(F.sequence(start, F.lit(forecast)))).withColumn("_lag", F.col("target") - F.col("_year"))
    total = lambda value, condition: F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("double")
    lag = F.col("_lag")
    known = rows.groupBy("client_id", "target").agg(
        total("_n", lag == 1).alias("n_last"),
        total("_n", lag == 2).alias("n_before"),
        total("_n", lag >= 1).alias("n_all"),
        total("_d", lag == 1).alias("d_last"),
        total("_d", lag >= 1).alias("d_all"),
        F.min(F.when(lag >= 1, lag)).cast("double").alias("years_quiet"),
        (total("_d", lag == 0) > 0).cast("double").alias("label"),
    ).where("n_all > 0")
    clients = star.clients.select("client_id", "segment_client", "score_credit_client")
    fits = star.fits_broadcast("clients", policy.broadcast_max_rows)
    joined = lookup_join(known, clients, "client_id", policy, dim_fits_broadcast=fits, salt=False)
    return joined.select(
        "client_id",
        "target",
        F.when(F.col("target") < forecast, F.col("label")).alias("label"),
        F.coalesce("segment_client", F.lit("<null>")).alias("segment_client"),
        F.log1p("n_last").alias("log_last"),
        F.log1p("n_before").alias("log_before"),
        F.log1p("n_all").alias("log_all"),
        F.log1p("d_last").alias("log_defaults_last"),
        F.log1p("d_all").alias("log_defaults"),
        ((F.col("d_all") + 0.5) / (F.col("n_all") + 10)).alias("default_share"),
        "years_quiet",
        F.coalesce(F.col("score_credit_client").cast("double"), F.lit(575.0)).alias("score"),
        F.col("score_credit_client").isNull().cast("double").alias("score_missing"),
    )


def fit_forecast(examples: DataFrame, max_rows: int = 10_000_000) -> PipelineModel:
    """Fit the model to ``examples`` with a label, or to about ``max_rows`` of them
    drawn by a hash of client and year if there are more."""
    share = max_rows / max(examples.count(), 1)
    if share < 1:
        draw = F.pmod(F.xxhash64("client_id", "target"), F.lit(1 << 40))
        examples = examples.where(draw < int(share * (1 << 40)))
    steps = [
        StringIndexer(inputCol="segment_client", outputCol="_segment", handleInvalid="keep"),
        OneHotEncoder(inputCol="_segment", outputCol="_segments", handleInvalid="keep"),
        VectorAssembler(inputCols=["_segments", *NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-3, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(examples)


def forecast_defaults(star: StarSchema, model_path: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The probability that each client has a default in the last year of the
    calendar, for known clients with a transaction before it. The fitted model is
    saved at ``model_path``, which must not exist yet.

    If the past has no year to learn from, or only one kind of year, every client
    gets the same probability: the share seen so far, or a half without any.
    """
    spark = star.transactions.sparkSession
    forecast = star.temps.agg(F.max("annee")).first()[0]
    start = star.transactions.agg(F.year(F.min("date_transaction"))).first()[0]
    if forecast is None or start is None or start >= forecast:
        return spark.createDataFrame([], "client_id bigint, default_probability double")
    checkpoint_root(spark)
    rows = client_years(star, start + 1, forecast, policy).checkpoint(eager=True)
    examples, asked = rows.where("label is not null"), rows.where(F.col("target") == forecast)
    seen = examples.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if seen[0] == seen[1]:
        return asked.select("client_id", F.lit(0.5 if seen[2] is None else seen[2]).alias("default_probability"))
    fit_forecast(examples).save(model_path)
    scored = PipelineModel.load(model_path).transform(asked)
    return scored.select("client_id", vector_to_array("probability")[1].alias("default_probability"))
