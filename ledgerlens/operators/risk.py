"""Client selection, relative risk scoring and the reports built on it.

The score of a client is relative to the selected population: each input is
min-max normalised over the selected clients. The six bounds come from one
aggregate that is broadcast back as a single row, never from a window over
all clients (which would send every client to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.sqltext import DEFAULT_SQL, pct_sql
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join, small_dimension_join
from ledgerlens.operators.marts import CLIENT_RISK_COLUMNS, CLIENT_RISK_SQL, finish_client_risk
from ledgerlens.operators.selection import EVERYTHING, Selection
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import StarSchema

# Weights of the composite score: default ratio, default rate, inverse credit score.
SCORE_WEIGHTS = (0.40, 0.35, 0.25)


def client_risk_in_segments(risk: DataFrame, clients: DataFrame, segments: tuple[str, ...] = (),
                            clients_fit_broadcast: bool = False) -> DataFrame:
    """Risk rows of clients whose segment in ``clients`` is non-NULL and in
    ``segments`` (empty means every segment); values unchanged."""
    chosen = clients.where(Selection(segments=segments).segment_filter()).select("client_id")
    if clients_fit_broadcast:
        chosen = F.broadcast(chosen)
    return risk.join(chosen, "client_id", "left_semi")


CLIENT_RISK_IN_SEGMENTS_SQL = f"""
WITH r AS ({CLIENT_RISK_SQL})
SELECT r.* FROM r WHERE r.client_id IN (
  SELECT client_id FROM client_profiles WHERE segment_client IS NOT NULL)
"""


def active_client_risk(
    star: StarSchema,
    risk: DataFrame | None = None,
    selection: Selection = EVERYTHING,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Risk rows of clients in the selected segments with at least one
    transaction dated in the selected years (by the calendar table).

    The totals stay all-time; the years only choose the clients. Without a
    stored ``risk`` mart, this is one pass over the fact table: each row
    gets its calendar year from a broadcast lookup, and the per-client
    aggregate counts the in-range rows next to the all-time totals. With a
    stored mart, the active clients are found with a map-side deduplicated
    semi-join.
    """
    fits = star.fits_broadcast("clients", policy.broadcast_max_rows)
    days = star.temps.select("date_transaction", "annee")
    if star.fits_broadcast("temps", policy.broadcast_max_rows):
        days = F.broadcast(days)
    if risk is None:
        dated = star.transactions.join(days, "date_transaction", "left")
        totals = (
            dated.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(
                X.exact_sum(F.col("montant_eur")).alias("flux_net"),
                F.count(F.lit(1)).alias("nb_transactions"),
                X.count_true(X.is_default()).alias("nb_defauts"),
                X.count_true(selection.year_filter()).alias("_in_range"),
            )
            .where(F.col("_in_range") > 0)
            .drop("_in_range")
        )
        chosen = star.clients.where(Selection(segments=selection.segments).segment_filter())
        return finish_client_risk(totals, chosen, policy, fits)
    in_segments = client_risk_in_segments(risk, star.clients, selection.segments, fits)
    active = (
        star.transactions.select("client_id", "date_transaction")
        .where(F.col("client_id").isNotNull())
        .join(days.where(selection.year_filter()).select("date_transaction"), "date_transaction")
        .select("client_id")
        .distinct()
    )
    return in_segments.join(active, "client_id", "left_semi")


ACTIVE_CLIENT_RISK_SQL = f"""
WITH r AS ({CLIENT_RISK_SQL})
SELECT r.* FROM r
WHERE r.client_id IN (SELECT client_id FROM client_profiles WHERE segment_client IS NOT NULL)
  AND EXISTS (SELECT 1 FROM transactions t JOIN temps tp ON t.date_transaction = tp.date_transaction
              WHERE t.client_id = r.client_id)
"""


def min_max_normalize(df: DataFrame, columns: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Add, for each ``input -> output`` in ``columns``, the column
    (x - min) / (max - min) computed over all rows of ``df``, or over those
    with the same ``by`` columns; 0.0 where max - min is not positive or
    undefined; a NULL x stays NULL otherwise.

    All bounds come from one aggregate, a row per group that is broadcast back,
    so no task ever holds every row. ``by`` is for a few groups, such as years,
    and may not be NULL.
    """
    bounds = df.groupBy(*by).agg(
        *[agg(F.col(src)).alias(f"_{name}_{i}") for i, src in enumerate(columns)
          for name, agg in (("lo", F.min), ("hi", F.max))]
    )
    out = df.join(F.broadcast(bounds), list(by)) if by else df.crossJoin(F.broadcast(bounds))
    for i, (src, dst) in enumerate(columns.items()):
        lo, hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        out = out.withColumn(dst, F.when(hi - lo > 0, (F.col(src) - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return out.drop(*[f"_{name}_{i}" for i in range(len(columns)) for name in ("lo", "hi")])


def _with_scores(rows: DataFrame, by: tuple[str, ...] = (), weights: tuple[float, float, float] = SCORE_WEIGHTS,
                 critical_at: float = 70.0, moderate_at: float = 40.0) -> DataFrame:
    """``rows`` with ``risk_score`` and ``risk_band``, relative to all of them or
    to those with the same ``by`` columns."""
    inputs = rows.select(
        "*",
        X.default_ratio("nb_defauts", "nb_transactions").alias("_x1"),
        F.col("taux_defaut_client_pct").cast("double").alias("_x2"),
        (-F.col("score_credit_client")).cast("double").alias("_x3"),
    )
    normed = min_max_normalize(inputs, {"_x1": "_n1", "_x2": "_n2", "_x3": "_n3"}, by)
    w1, w2, w3 = (F.lit(float(w)) for w in weights)
    combined = w1 * F.col("_n1") + w2 * F.col("_n2") + w3 * F.col("_n3")
    scored = normed.withColumn("risk_score", F.lit(100.0) * X.rnd(combined, 3))
    return scored.select(*rows.columns, "risk_score", X.risk_band("risk_score", critical_at, moderate_at).alias("risk_band"))


def score_clients(
    risk: DataFrame,
    weights: tuple[float, float, float] = SCORE_WEIGHTS,
    critical_at: float = 70.0,
    moderate_at: float = 40.0,
    materialize: bool = True,
) -> DataFrame:
    """Add ``risk_score`` (0-100) and ``risk_band`` to client risk rows.

    risk_score = 100 x rnd(w1 x norm(defaults / max(transactions, 1))
    + w2 x norm(default rate) + w3 x norm(-credit score), 3); NULL when a term
    is NULL. A lone client scores 0. A NULL score is in the lowest band.

    The rows are read twice (for the bounds and for the scores), so with
    ``materialize`` they are first checkpointed to the shared checkpoint
    folder: the fact table behind them is aggregated once, not twice.
    """
    if materialize:
        checkpoint_root(risk.sparkSession)
        risk = risk.checkpoint(eager=True)
    return _with_scores(risk.select(*CLIENT_RISK_COLUMNS), (), weights, critical_at, moderate_at)


def _norm_sql(x: str, i: int) -> str:
    return f"(CASE WHEN b.hi{i} - b.lo{i} > 0 THEN ({x} - b.lo{i}) / (b.hi{i} - b.lo{i}) ELSE 0.0 END)"


CLIENT_RISK_SCORES_SQL = f"""
WITH r AS ({ACTIVE_CLIENT_RISK_SQL}),
x AS (
  SELECT r.*,
         CAST(nb_defauts AS DOUBLE) / CAST(CASE WHEN nb_transactions < 1 THEN 1 ELSE nb_transactions END AS DOUBLE) AS x1,
         CAST(taux_defaut_client_pct AS DOUBLE) AS x2,
         CAST(-score_credit_client AS DOUBLE) AS x3
  FROM r
),
b AS (SELECT MIN(x1) lo1, MAX(x1) hi1, MIN(x2) lo2, MAX(x2) hi2, MIN(x3) lo3, MAX(x3) hi3 FROM x),
s AS (
  SELECT x.*, CAST(100 AS DOUBLE) * (round_even((CAST(0.40 AS DOUBLE) * {_norm_sql("x.x1", 1)}
        + CAST(0.35 AS DOUBLE) * {_norm_sql("x.x2", 2)}
        + CAST(0.25 AS DOUBLE) * {_norm_sql("x.x3", 3)}) * CAST(1000 AS DOUBLE), 0) / CAST(1000 AS DOUBLE)) AS risk_score
  FROM x CROSS JOIN b
)
SELECT client_id, segment_client, score_credit_client, flux_net_eur, nb_transactions, nb_defauts,
       taux_defaut_client_pct, profil_flux, risk_score,
       CASE WHEN risk_score >= 70 THEN 'Critique' WHEN risk_score >= 40 THEN 'Modéré' ELSE 'Faible' END AS risk_band
FROM s
"""


def top_risk_clients(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest risk scores, NULL scores last, ties to the smaller
    client id; the eight risk columns and the score, in rank order."""
    return (
        scored.orderBy(F.desc_nulls_last("risk_score"), F.asc("client_id"))
        .limit(k)
        .select(*CLIENT_RISK_COLUMNS, "risk_score")
    )


TOP_RISK_CLIENTS_SQL = f"""
WITH s AS ({CLIENT_RISK_SCORES_SQL})
SELECT client_id, segment_client, score_credit_client, flux_net_eur, nb_transactions, nb_defauts,
       taux_defaut_client_pct, profil_flux, risk_score
FROM s ORDER BY risk_score DESC NULLS LAST, client_id LIMIT 10
"""


def risk_band_counts(scored: DataFrame) -> DataFrame:
    """Clients per risk band, always the three bands, 0 when empty.

    One aggregate counts all three bands; the row is then split into three.
    """
    band = F.col("risk_band")
    counts = scored.agg(*[X.count_true(band == F.lit(b)).alias(f"_{i}") for i, b in enumerate(X.BAND_ORDER)])
    rows = F.array(
        *[F.struct(F.lit(b).alias("risk_band"), F.col(f"_{i}").alias("nb_clients")) for i, b in enumerate(X.BAND_ORDER)]
    )
    return counts.select(F.inline(rows))


RISK_BAND_COUNTS_SQL = f"""
WITH s AS ({CLIENT_RISK_SCORES_SQL})
SELECT 'Faible' AS risk_band, COUNT_IF(risk_band = 'Faible') AS nb_clients FROM s
UNION ALL SELECT 'Modéré', COUNT_IF(risk_band = 'Modéré') FROM s
UNION ALL SELECT 'Critique', COUNT_IF(risk_band = 'Critique') FROM s
"""


def score_default_correlation(risk: DataFrame) -> DataFrame:
    """Pearson correlation across clients between credit score and default
    rate; clients without a score are left out. NULL with fewer than two
    clients or a constant input; clamped to [-1, 1] against rounding."""
    used = risk.where(F.col("score_credit_client").isNotNull()).select(
        F.col("score_credit_client").cast("double").alias("s"),
        F.col("taux_defaut_client_pct").cast("double").alias("r"),
    )
    stats = used.agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.covar_pop("s", "r").alias("_cov"),
        (F.stddev_pop("s") * F.stddev_pop("r")).alias("_spread"),
        ((F.min("s") < F.max("s")) & (F.min("r") < F.max("r"))).alias("_vary"),
    )
    pearson = F.when(F.col("_vary"), F.try_divide("_cov", "_spread"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return stats.select("n_clients", F.when(pearson.isNotNull(), bounded).alias("pearson"))


# Stands for the band of a client outside a year's population.
ABSENT = "Absent"


def yearly_risk_bands(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """``client_id``, ``annee`` and ``risk_band`` of every client with a segment
    and a transaction in that calendar year. Figures are those of the year, and
    scores are relative to its clients. Transactions are added up per client and
    year before they meet the client table."""
    days = star.temps.select("date_transaction", "annee")
    dated = small_dimension_join(star.transactions, days, "date_transaction", policy, star.fits_broadcast("temps", policy.broadcast_max_rows))
    totals = dated.where(F.col("client_id").isNotNull()).groupBy("client_id", "annee").agg(
        F.count(F.lit(1)).alias("nb_transactions"), X.count_true(X.is_default()).alias("nb_defauts")
    )
    clients = star.clients.where(F.col("segment_client").isNotNull()).select("client_id", "score_credit_client")
    fits = star.fits_broadcast("clients", policy.broadcast_max_rows)
    rows = lookup_join(totals, clients, "client_id", policy, dim_fits_broadcast=fits, salt=False)
    rows = rows.withColumn("taux_defaut_client_pct", X.pct("nb_defauts", "nb_transactions", 2))
    checkpoint_root(rows.sparkSession)
    return _with_scores(rows.checkpoint(eager=True), ("annee",)).select("client_id", "annee", "risk_band")


def risk_band_migration(bands: DataFrame, temps: DataFrame) -> DataFrame:
    """How many clients moved from each risk band to each other between two
    calendar years that follow each other, with their share of those who had the
    same band before. ``Absent`` is the band of a client who appeared or left.

    ``bands`` is the output of :func:`yearly_risk_bands`. Each row counts as the
    band of its own year and as the earlier band of the next, and both meet in one
    group per client and year, so no self-join is needed.
    """
    years = temps.select("annee").distinct()
    compared = years.join(years.select((F.col("annee") + 1).alias("annee")), "annee", "left_semi")
    no_band = F.lit(None).cast("string")
    sides = bands.select("client_id", "annee", no_band.alias("band_from"), F.col("risk_band").alias("band_to")).union(
        bands.select("client_id", F.col("annee") + 1, "risk_band", no_band)
    )
    moves = sides.groupBy("client_id", "annee").agg(
        *[F.coalesce(F.max(side), F.lit(ABSENT)).alias(side) for side in ("band_from", "band_to")]
    )
    counts = moves.join(compared, "annee", "left_semi").groupBy("annee", "band_from", "band_to").agg(F.count(F.lit(1)).alias("nb_clients"))
    before = F.sum("nb_clients").over(Window.partitionBy("annee", "band_from"))
    return counts.select("annee", "band_from", "band_to", "nb_clients", X.pct("nb_clients", before, 2).alias("share_pct"))


RISK_BAND_MIGRATION_SQL = f"""
WITH x AS (
  SELECT t.client_id, tp.annee, COUNT(*) AS n, COUNT_IF({DEFAULT_SQL}) AS d, MAX(-c.score_credit_client) AS s
  FROM transactions t JOIN temps tp ON t.date_transaction = tp.date_transaction
  JOIN client_profiles c ON t.client_id = c.client_id
  WHERE c.segment_client IS NOT NULL GROUP BY t.client_id, tp.annee
),
y AS (SELECT client_id, annee, CAST(d AS DOUBLE) / CAST(n AS DOUBLE) AS x1, {pct_sql("d", "n", 2)} AS x2, CAST(s AS DOUBLE) AS x3 FROM x),
b AS (SELECT annee, MIN(x1) lo1, MAX(x1) hi1, MIN(x2) lo2, MAX(x2) hi2, MIN(x3) lo3, MAX(x3) hi3 FROM y GROUP BY annee),
s AS (
  SELECT y.client_id, y.annee, 100 * (round_even((CAST(0.40 AS DOUBLE) * {_norm_sql("y.x1", 1)}
       + CAST(0.35 AS DOUBLE) * {_norm_sql("y.x2", 2)} + CAST(0.25 AS DOUBLE) * {_norm_sql("y.x3", 3)}) * 1000, 0) / 1000) AS score
  FROM y JOIN b ON y.annee = b.annee
),
r AS (SELECT client_id, annee, CASE WHEN score >= 70 THEN 'Critique' WHEN score >= 40 THEN 'Modéré' ELSE 'Faible' END AS band FROM s),
m AS (
  SELECT COALESCE(t.annee, f.annee + 1) AS annee, COALESCE(f.band, 'Absent') AS band_from, COALESCE(t.band, 'Absent') AS band_to
  FROM r t FULL OUTER JOIN r f ON t.client_id = f.client_id AND t.annee = f.annee + 1
),
c AS (
  SELECT annee, band_from, band_to, COUNT(*) AS nb_clients FROM m
  WHERE annee IN (SELECT annee FROM temps) AND annee - 1 IN (SELECT annee FROM temps) GROUP BY annee, band_from, band_to
)
SELECT annee, band_from, band_to, nb_clients,
       {pct_sql("nb_clients", "SUM(nb_clients) OVER (PARTITION BY annee, band_from)", 2)} AS share_pct
FROM c
"""
