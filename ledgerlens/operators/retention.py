"""Client retention: how many of the clients first seen in a quarter stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.functions.sqltext import pct_sql
from ledgerlens.operators.enrich import ENRICHED_TRANSACTIONS_SQL
from ledgerlens.session import checkpoint_root


def client_retention(activity: DataFrame) -> DataFrame:
    """Per cohort (the clients whose first quarter it is) and calendar quarter
    from then to the last with any activity: clients of the cohort, those
    active in that quarter, and their percentage. Quiet quarters show 0.

    ``activity`` has ``client_id``, ``annee`` and ``trimestre``, any number of
    rows each. A client's quarters are gathered into one short list, which gives
    its cohort and its activity without joining clients to themselves. The counts,
    a few hundred rows, are checkpointed and then spread over the whole calendar.
    """
    quarter = F.col("annee") * 4 + F.col("trimestre") - 1
    clients = activity.groupBy("client_id").agg(F.collect_set(quarter).alias("_active"))
    seen = clients.select(F.array_min("_active").alias("_cohort"), F.explode("_active").alias("_quarter"))
    checkpoint_root(activity.sparkSession)
    counts = seen.groupBy("_cohort", "_quarter").agg(F.count(F.lit(1)).alias("active_clients")).checkpoint(eager=True)

    last = counts.agg(F.max("_quarter").alias("_last"))
    cohorts = counts.where("_cohort = _quarter").select("_cohort", F.col("active_clients").alias("cohort_clients"))
    calendar = cohorts.crossJoin(F.broadcast(last)).withColumn("_quarter", F.explode(F.sequence("_cohort", "_last")))
    active = F.coalesce("active_clients", F.lit(0).cast("bigint"))
    return calendar.join(counts, ["_cohort", "_quarter"], "left").select(
        F.floor(F.col("_cohort") / 4).cast("int").alias("cohort_annee"),
        (F.col("_cohort") % 4 + 1).cast("int").alias("cohort_trimestre"),
        (F.col("_quarter") - F.col("_cohort")).cast("int").alias("quarters_since"),
        "cohort_clients",
        active.alias("active_clients"),
        X.pct(active, "cohort_clients", 2).alias("retention_pct"),
    )


CLIENT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT client_id, annee * 4 + trimestre - 1 AS q FROM ({ENRICHED_TRANSACTIONS_SQL})),
f AS (SELECT client_id, MIN(q) AS cohort FROM a GROUP BY client_id),
n AS (SELECT cohort, COUNT(*) AS cohort_clients FROM f GROUP BY cohort),
grid AS (SELECT cohort, cohort_clients, UNNEST(range(cohort, (SELECT MAX(q) FROM a) + 1)) AS q FROM n),
c AS (SELECT f.cohort, a.q, COUNT(*) AS active_clients FROM a JOIN f ON a.client_id = f.client_id GROUP BY f.cohort, a.q)
SELECT CAST(g.cohort // 4 AS INTEGER) AS cohort_annee, CAST(g.cohort % 4 + 1 AS INTEGER) AS cohort_trimestre,
       CAST(g.q - g.cohort AS INTEGER) AS quarters_since, g.cohort_clients, COALESCE(c.active_clients, 0) AS active_clients,
       {pct_sql("COALESCE(c.active_clients, 0)", "g.cohort_clients", 2)} AS retention_pct
FROM grid g LEFT JOIN c ON g.cohort = c.cohort AND g.q = c.q
"""
